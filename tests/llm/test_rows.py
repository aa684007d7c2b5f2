"""Operators that decide or rewrite row by row: against plain Python, exact round trips and held-out labels.

All texts, credentials and personal values are made up for the tests.
"""

import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from unitflow.llm import mixing, pseudonyms, secrets, sharding, token_files, toxicity
from unitflow.session import Scratch

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, an extra column that is named like an internal one, and repeated rows."""
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(["a", "Bé", "c.", "1,5", "don't"], k=draw.randint(1, 60))),
             draw.choice(["x", "y", "y", "y", None]), "S") for i in range(400)]
    rows += [(500, None, "x", None), (501, "", "empty", None), (502, " \t\n", None, None), rows[7], rows[7],
             (503, "a<|endoftext|>b <|ENDOFTEXT|> İ x́", "x", None), (504, "word " * 20_000, "long", None), (None, "no id", "x", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), Scratch(spark, "test").path("ids")
    token_files.write(docs, folder, path)
    plain = Tokenizer.from_file(path)
    rows = token_files.read(spark, folder).orderBy("place").collect()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    want = Counter((r.doc_id, tuple([*plain.encode(r.text or "", add_special_tokens=False).ids, 1])) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == want
    found, at = {r.start: r for r in token_files.index(spark, folder).collect()}, 0
    for r in rows:
        assert (found[at].doc_id, found[at].n_tokens) == (r.doc_id, len(r.ids))
        assert found[at].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += len(r.ids)


def test_targets_are_met_and_capped(spark, docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken, size = defaultdict(int), defaultdict(int)
    for rows, total in ((mixed, taken), (docs, size)):
        for r in rows.collect():
            total[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    plan = mixing.targets(mixing.cyclic_weights(mixing.source_sizes(
        docs.select("source", mixing.word_count(F.col("text")).alias("size"))))).collect()
    assert [p.source for p in sorted(plan, key=lambda p: (p.source is None, p.source or ""))] == ["empty", "long", "x", "y", None]
    assert {p.source: p.source_size for p in plan} == {**size, "empty": 0}
    assert sum(p.target for p in plan) == pytest.approx(1.5 * sum(size.values()))
    rest = {round(p.target / p.weight, 6) for p in plan if p.target < 2 * p.source_size - 1e-6}
    assert len(rest) <= 1 and all(p.target <= 2 * p.source_size + 1e-6 for p in plan)
    for p in plan:
        if p.source != "long":  # a single document cannot be taken in part
            assert abs(taken[p.source] - p.target) <= 0.15 * p.source_size + 1
    assert Counter(mixed.collect()) == Counter(mixing.mix(docs.repartition(7)).collect())


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(bytes([i % 250, i // 250]), 50 + i % 900) for i in range(4000)] + [(b"copies", 60)] * 500 + [(b"giant", 900_000)]
    out = sharding.shard(spark.createDataFrame(rows, "digest binary, size long"), 6, 64).collect()
    assert len(out) == len(rows)
    where, load = defaultdict(set), Counter()
    for r in out:
        where[bytes(r.digest)].add(r.shard)
        load[r.shard] += r["size"]
    assert all(len(s) == 1 for s in where.values())
    giant = where[b"giant"].pop()
    rest = [n for s, n in load.items() if s != giant]
    assert len(rest) == 5 and max(rest) - min(rest) <= 0.001 * sum(rest)
    assert sharding.assign([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_secrets_equal_plain_matching_and_link_parts(spark):
    key, token = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [None, "", f"password = 'hunter22' {key}", "token = token: abcdef", "secret=abc", f"é {token} {token}x",
             "API_KEY:" + "Z" * 6 + " apikey:12345", f"{key} {'k' * 40}", "k" * 40, f"{key} {'. ' * 150} {'k' * 40}",
             "see 10.0.0.1 now", f"10.0.0.1 passwd={token}", "AKIA" + "A" * 15, "a" * 23, "Password" + " " * 500 + "=x" * 9]
    rows = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assign = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        t = text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert rows[i].base == ",".join(f"{secrets.BASE[k]}:{a}:{b}" for a, k, b in sorted(found)), t
        assert set(filter(None, rows[i].base.split(","))) <= set(rows[i].spans.split(","))
    linked = {i for i, r in rows.items() if r.base != r.spans}
    assert linked == {7, 11}  # a bare key far from an identifier, and a lone address, are not reported


def test_parts_link_across_long_neighbours(spark):
    key, bare = "AKIA" + "Q7" * 8, "k" * 40  # made up for the test
    texts = [f"token={'x' * 900} http://a.example/", f"http://a.example/{'p/' * 450} token=abcdef1",
             f"{'. ' * 90}{key}{' ' * 200}{bare}", f"{'. ' * 90}{key}{' ' * 201}{bare}",
             f"token=abcdef1{' ' * 201}10.0.0.1{' ' * 201}token=abcdef1"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.base != r.spans} == {0, 1, 2}


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    values = ["4111 1111 1111 1111", "4111111111111112", "1999-02-28", "2001-02-30", "10.20.30.40", "10.20.30.400",
              "+1 (212) 555-0100", "ann.lee7@mail.example.com", None, "", "plain text 12"]
    df = spark.createDataFrame([(i, None if v is None else f"x {v} y {v}", "t") for i, v in enumerate(values)], "doc_id long, text string, n string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "k").collect()}
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", t)))
    for i, v in enumerate(values):
        if i in (1, 3, 5, 8, 9, 10):  # fail their check, or hold nothing personal
            assert out[i].n_replaced == 0 and out[i].text == (None if v is None else f"x {v} y {v}")
            continue
        one, two = out[i].text[2:].split(" y ")
        assert one == two != v and out[i].n_replaced == 2
        assert i == 4 or shape(one) == shape(v)
    assert all(int(p) < 256 for p in out[4].text.split()[1].split("."))
    cards = spark.range(3000).select(F.lpad("id", 4, "0").alias("v"))
    assert cards.select(pseudonyms.permute_text(F.col("v"), "k")).distinct().count() == 3000


def test_usual_forms_get_pseudonyms(spark):
    card = "4111111111111111"  # this and all values below are made up for the test
    values = ["(212) 555-0100", "212-555-0100", "212.555.0100", "+1 212 555 0100", "+44 20 7946 0958", "+442079460958", "020 7946 0958",
              "(020) 7946 0958", "2001/02/28", "12/31/2001", "31/12/2001", "31.12.2001", "1/5/2001", "12/31/99", "January 5, 2001", "5 Jan 2001"]
    among = ["4111 1111 1111 1111 123", f"12 {card}", f"99{card}", f"{card} {card[:4]}-1111-1111-1111", f"7 {card} 2001-02-28"]
    kept = ["2001/02/30", "31/31/2001", "4111 1111 1111 1112", "1.2.3", "pages 120-135", "12345678901234567", "3/4 of 5", "0.12345678901"]
    texts = [f"see {v}, then" for v in values + among + kept]
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    out = {texts[r.doc_id][4:-6]: (r.n_replaced, r.text[4:-6]) for r in rows}
    assert {v: out[v][0] for v in out} == {v: 1 for v in values} | dict(zip(among, (1, 1, 1, 2, 2), strict=True)) | {v: 0 for v in kept}
    assert all(card not in re.sub("[ -]", "", out[v][1]) for v in among)
    assert out["2001/02/28"][1].replace("/", "-") == out["7 4111111111111111 2001-02-28"][1][-10:]
    days = spark.range(36525).selectExpr("date_format(date_add(date'2000-01-01', cast(id as int)), 'MM/dd/yy') as v")
    assert days.select(pseudonyms._date(F.col("v"), "k")).distinct().count() == 36525


def _slow_segments(scores):
    """Maximal scoring segments by their definition: the best one, then those left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=None)
    if best is None or best[0] <= 0:
        return []
    _, _, _, a, b = best
    return (_slow_segments(scores[:a]) + [(a, b - 1, best[0])]
            + [(x + b, y + b, s) for x, y, s in _slow_segments(scores[b:])])


def test_segments_equal_their_definition():
    draw = random.Random(9)
    for _ in range(300):
        gain = np.array([draw.choice([0, 0, 0, 0, 1.3, 2.9, 0.7]) for _ in range(draw.randint(0, 14))])
        at = np.flatnonzero(gain)
        got = toxicity.segments(at, gain[at], drift=-1.01)
        want = _slow_segments([g or -1.01 for g in gain.tolist()])
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in want], json.dumps(gain.tolist())


def test_toxicity_of_held_out_rows(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    scored = toxicity.score_documents(spark, base).filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    rows = scored.select("toxic", "score").toPandas()
    rank, toxic = rows.score.rank(), rows.toxic == 1
    auc = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / toxic.sum() / (~toxic).sum()
    assert auc > 0.93


def test_toxicity_without_labels_or_text(spark, docs):
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scored = toxicity.score(docs, model)
    assert scored.columns == [*docs.columns, "score"]
    assert scored.count() == docs.count() and scored.filter("score <> 0").count() == 0


def test_long_texts_with_many_matches_and_long_addresses(spark):
    import time

    token = "0123456789abcdef" * 2  # made up for the test
    texts = [f"{token} " * n for n in (100, 5000, 40_000)] + ["a@b" + ".c" * 300_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.time()
    found = {r.doc_id: r for r in secrets.find_secrets(rows.filter("doc_id < 3")).collect()}
    for i, n in enumerate((100, 5000, 40_000)):
        assert found[i].base == ",".join(f"{secrets.BASE[2]}:{33 * k}:{33 * k + 32}" for k in range(n))
    assert pseudonyms.pseudonymise(rows.filter("doc_id = 3"), "k").first().n_replaced == 1
    assert time.time() - began < 60


def test_segments_take_time_in_proportion():
    import time

    def seconds(n):
        began = time.process_time()
        toxicity.segments(np.arange(0, 400 * n, 400), np.full(n, 1.0))
        return time.process_time() - began

    seconds(1000)
    assert seconds(80_000) < 2
