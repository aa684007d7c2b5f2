"""Hard negatives, token alignment and the quality model: against brute force, exact round trips and held-out labels.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from unitflow.llm import alignment, hard_negatives, quality
from unitflow.session import Scratch


def _vectors(seed, width=12, count=700):
    """Clusters of vectors with exact copies, long and short ones, ties, and rows that can't take part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(9, width))
    rows = []
    for i in range(count):
        v = (centres[i % 9] + draw.normal(size=width) * 0.4) * (5 if i % 31 == 0 else 0.3)
        rows.append([i, int(draw.integers(0, 3)), v.tolist()])
    rows[11][2] = rows[23][2] = rows[50][2]
    rows[60][2] = [0.0] * width
    rows[61][2] = rows[61][2][:4]
    rows[62][2] = []
    odd = [(900, None, [1.0] * width), (901, 1, None), (902, 1, [math.nan] * width), (903, 1, [1.0, None]), (904, 1, [math.inf, 1.0]),
           (None, 1, [1.0] * width), (905, 1, [1e30] * width)]
    return [tuple(r) for r in rows], odd


def _mined(rows, every, positives=5, negatives=5):
    width = max(len(v) for _, _, v in rows)
    q = {i: np.array([math.floor(256 * x) for x in np.float32(v).astype(float)] + [0] * (width - len(v)), dtype=object) for i, _, v in rows}
    label = {i: y for i, y, _ in rows}
    out = set()
    for a in (i for i in q if i % every == 0):
        scores = sorted(((-int(q[a] @ q[i]), i) for i in q if i != a))
        for p, positive in [(-s, i) for s, i in scores if label[i] == label[a]][:positives]:
            inside = [(-s, i) for s, i in scores if label[i] != label[a] and 80 * p <= -100 * s <= 100 * p]
            out |= {(a, positive, k + 1, i, p, s) for k, (s, i) in enumerate(inside[:negatives])}
    return out


@pytest.mark.parametrize("block", [60, 32_768])
def test_hard_negatives_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows, odd = _vectors(block)
    table = spark.createDataFrame(rows + odd + [rows[5]], "vec_id long, label int, embedding array<float>").withColumn("norm", F.lit("x"))
    found = hard_negatives.mine(table.repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == _mined(rows, 10)
    assert len(found) == len({tuple(r) for r in found})


def test_bounds_hold_and_spare_clustered_vectors():
    rows, _ = _vectors(3)
    q = np.floor(256 * np.array([v for _, _, v in rows if len(v) == 12]))
    norm = np.linalg.norm(q, axis=1)
    angles = np.arccos(np.clip(q @ hard_negatives.directions(q, 8).T / np.maximum(norm, 1)[:, None], -1, 1))
    block = hard_negatives.Block(np.arange(len(q)), np.zeros(len(q)), q, norm, np.cos(angles), np.sin(angles))
    spared = 0
    for k in range(0, len(q), 40):
        low, high = block.bounds(block, k)
        scores = q @ q[k]
        assert (low <= scores).all() and (scores <= high).all()
        spared += (high < 0.8 * norm[k] ** 2).mean() / len(range(0, len(q), 40))
    assert spared > 0.3


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(none, F.col("vec_id") % 10 == 0).count() == 0


TEXTS = [None, "", " ", "a", "a ", " a  b ", "one two  three\n four", "don't stop,  É l'été né à   Zürich", "  b   c é  d", "　 x",
         "lower▁one eighth block", "日本語 テキスト 🙂 ok", "<|endoftext|> <s> </s> <0x41> <unk>", "tab\tand\r\nline \x00 end", "word " * 3000,
         "É" * 500 + " " * 70 + "=" * 90, "the same text twice", "the same text twice", "x  y  z\x85 w"]


def _plain(text, a, b):
    """Groups of ids by comparing every end with every other."""
    letters = alignment.byte_level_letters()
    if not text:
        return [], [], []
    found = a.encode(" " + text, add_special_tokens=False)
    one = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]
    two = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
           for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if not all(b"".join(t for _, t in side) == (" " + text).encode() for side in (one, two)):
        return [], [], []
    groups, ends = [([], [])], [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (one, two)]
    at = [0, 0]
    while one or two:
        side = 0 if at[0] <= at[1] else 1
        i, t = (one, two)[side].pop(0)
        groups[-1][side].append(i)
        at[side] += len(t)
        if at[0] == at[1] and at[0] in ends[0] & ends[1]:
            groups.append(([], []))
    groups.pop()
    return [i for x, _ in groups for i in x], [i for _, y in groups for i in y], groups


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))


def test_alignment_equals_comparing_all_ends(spark, tokenizers, tmp_folder):
    draw = random.Random(2)
    alphabet = [" ", " ", "  ", "\n", "a", "bc", "Ther", "é", " ", " ", "ing", ".", "'s", "12", "日", "-", "ß", "à "]
    texts = TEXTS + ["".join(draw.choices(alphabet, k=draw.randint(1, 60))) for _ in range(400)]
    want, counts = [], Counter()
    for t in texts:
        a, b, groups = _plain(t, *tokenizers)
        want.append((len(a), len(b), groups))
        counts.update((x[-1], y[-1]) for x, y in groups)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("x")).repartition(3).write.parquet(
        f"{tmp_folder}/documents.parquet")
    found = {r.doc_id: r for r in alignment.align_documents(spark, tmp_folder).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, groups) in enumerate(want):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        links = [(x[-1], y[-1]) for x, y in groups]
        assert tuple(found[i]) == (i, n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
                                   sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else ""), repr(texts[i])


def test_alignment_survives_forgotten_units(tokenizers):
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE))
    small, large = (alignment.PairEncoder(*files, most_units=n) for n in (5, 10**6))
    for k in range(0, len(TEXTS), 4):
        texts = pa.array(TEXTS[k:k + 4])
        assert alignment.aligned(texts, small) == alignment.aligned(texts, large)


def test_no_texts_to_align(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align(none, os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE), Scratch(spark, "test"))
    assert alignment.with_counts(found, alignment.link_counts(found)).count() == 0


def test_quality_of_held_out_rows(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    rows = quality.score_documents(spark, base).filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").select(
        "quality", "score", "predicted").toPandas()
    good, rank = rows.quality == 1, rows.score.rank()
    assert (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / good.sum() / (~good).sum() > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.97


def test_gradient_equals_differences():
    draw = np.random.default_rng(1)
    first, label = np.array([0, 3, 4, 9]), np.array([1, 0, 1], np.float32)
    x, model = draw.random((9, quality.FEATURES)), quality.Model.fresh(2)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        p = model.probability(x, first)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, slope in model.gradient(x, first, label).items():
        weight = model.weights[name]
        at = tuple(draw.integers(0, n) for n in weight.shape)
        old = weight[at]
        weight[at] = old + 1e-4
        up = loss()
        weight[at] = old - 1e-4
        assert slope[at] == pytest.approx((up - loss()) / 2e-4, abs=1e-5), name
        weight[at] = old


def test_quality_of_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (3, " \n"), (None, "good words here"), (4, "x" * 50_000), (5, "a b " * 9000)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score(docs, quality.fit(docs, none)).collect()] == [0.5] * len(rows)
    some = spark.createDataFrame([(1, 0), (4, 0), (5, 1), (3, 1), (99, 1), (2, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, some)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert quality.score(docs.limit(0), quality.Model()).count() == 0
