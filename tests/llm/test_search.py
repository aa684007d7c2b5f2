"""Near duplicates, benchmark passages, repeated passages and fingerprints against brute force.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter

import pytest

from unitflow.llm import decontamination, near_duplicates, repeated_text
from unitflow.llm.components import components
from unitflow.llm.fingerprints import RADIUS, distance, fingerprint, near, near_classes
from unitflow.session import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(seed=5):
    """Random texts, edited copies with 1 to 20 changed words, exact copies, and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéo", k=draw.randint(1, 6))) for _ in range(400)]
    rows = [draw.choices(vocabulary, k=draw.randint(20, 220)) for _ in range(25)]
    for base in rows[:8]:
        for changed in (1, 1, 2, 3, 5, 8, 20):
            copy = list(base)
            for _ in range(changed):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append(copy)
    texts = [" ".join(r) for r in rows] + [" ".join(rows[0]), " ".join(rows[0]).upper()]
    return texts + [None, "", "  \n ", "one", "One", "one two", "one two three", "É one", "é one", "x" * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[1], None, None, None)], SCHEMA).repartition(4)


def _grams(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return frozenset(tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(docs, n, percent):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = [_grams(r.text, n) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r.doc_id for r, h in zip(rows, group, strict=True) if h == g) for g in group}
    want = Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicates.groups(docs.filter("doc_id is not null"), n, percent)
    assert Counter((r.doc_id, r.size, r.group_id) for r in found.collect()) == want


def test_one_of_each_group_stays(docs):
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and 3 in ids and ids.count(3) == 1
    assert len(ids) < docs.count() - 20


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.groups(none).count() == 0
    assert decontamination.contamination(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
    assert repeated_text.repeated_passages(none).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain, star = [(k, k + 1) for k in range(1, 40)], [(100, k) for k in range(101, 130)]
    ring = [(200 + k, 200 + (k + 1) % 7) for k in range(7)]
    found = components(spark.createDataFrame(chain + star + ring, "a long, b long"), Scratch(spark, "test"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)} | {k: 200 for k in range(200, 207)}


def test_contamination_equals_all_windows(spark, docs):
    texts = [r.text for r in docs.orderBy("doc_id").collect() if r.text]
    items = [(0, " ".join(texts[4].split()[3:25])), (1, "ONE, two!"), (2, None), (3, "..."), (4, " ".join(texts[4].split()[3:25])),
             (5, "never seen in any text at all, not once anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(t):
        return word.findall((t or "").translate(_LOWER))

    windows = [(i, w[k:k + 10]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))]
    want = Counter()
    for r in docs.collect():
        own, hit, from_items = words(r.text), set(), set()
        for i, w in windows:
            for k in range(len(own) - len(w) + 1):
                if own[k:k + len(w)] == w:
                    hit.update(range(k, k + len(w)))
                    from_items.add(i)
        want[(r.doc_id, len(own), len(hit), tuple(sorted(from_items)))] += 1
    found = decontamination.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in found) == want
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for k, n in want.items() if not k[2])


def test_words_are_equal_wherever_they_stand(spark):
    text = "ΟΔΟΣ.Α one two three four five six seven eight"  # the last letter of ΟΔΟΣ has two lower-case forms
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(1, text.replace(".", " "))], "item_id long, text string")
    assert decontamination.contamination(docs, items).first().n_hit == 10


def test_close_terms(spark):
    index = spark.createDataFrame([(1, 1, 0, 7), (1, 1, 9, 8), (2, 2, 0, 7), (2, 2, 3, 8), (2, 2, 4, 8), (3, 3, 5, 8), (3, 3, 3, 7)],
                                  "doc_key long, doc_id long, place int, term_id long")
    pairs = spark.createDataFrame([(7, 8)], "first_id long, second_id long")
    assert {(r.doc_id, r.least) for r in decontamination.close_terms(index, pairs, 4).collect()} == {(2, 3), (3, 2)}


def test_repeated_passages_survive_insertions(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(3000)]
    passage = " ".join(draw.choices(words, k=60))
    rows = [(i, " ".join(draw.choices(words, k=80))) for i in range(30)]
    rows += [(100 + i, f"{' '.join(draw.choices(words, k=17 + i))} {passage} {' '.join(draw.choices(words, k=40))}") for i in range(12)]
    rows += [(200, None), (201, ""), (202, rows[0][1])]
    found = repeated_text.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {*range(101, 112), 202}
    for r in found:
        text = dict(rows)[r.doc_id].encode()[r.start:r.end].decode()
        assert text in dict(rows)[r.first_doc_id]


def test_repeated_passages_reach_their_true_borders(spark):
    draw = random.Random(8)

    def letters(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    shared = [letters(250) for _ in range(300)]
    rows = [(i, f"{letters(150)}<{t}>{letters(90)}") for i, t in enumerate(shared)]
    rows += [(1000 + i, f"{letters(70)}[{t}]{letters(160)}") for i, t in enumerate(shared)]
    found = repeated_text.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((r.start, r.end, r.first_doc_id) == (71, 321, r.doc_id - 1000) for r in found)
    assert len(found) >= 294  # a passage without two cuts has no chunk of its own


def test_repeated_rows_and_rows_without_id_are_told_apart(spark):
    draw = random.Random(4)
    a, b = ("".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=900)) for _ in range(2))
    rows = [(1, a), (2, a), (2, a), (3, b), (3, b), (None, a), (None, b), (None, b)]
    found = repeated_text.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.start, r.end, r.first_doc_id) for r in found) == {
        (2, 0, 900, 1): 2, (3, 0, 900, 3): 1, (None, 0, 900, 1): 1, (None, 0, 900, 3): 2}


def test_texts_without_their_repeats(spark):
    draw = random.Random(12)

    def letters(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyzéо ", k=n))

    shared, own = letters(600), [letters(200) for _ in range(6)]
    rows = [(1, f"{own[0]}<{shared}>{own[1]}", 7), (2, f"{own[2]}[{shared}]{own[3]}", 8), (3, own[4], 9), (3, own[4], 9),
            (4, own[4], 10), (5, None, 11), (6, "", 12), (None, f"{own[5]}({shared}", 13)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id long")
    got = {r.row_id: (r.doc_id, r.text) for r in repeated_text.without_repeats(docs).collect()}
    assert repeated_text.without_repeats(docs).count() == 7
    assert got == {7: rows[0][:2], 8: (2, f"{own[2]}[]{own[3]}"), 9: (3, own[4]), 10: (4, ""), 11: (5, None), 12: (6, ""),
                   13: (None, f"{own[5]}(")}


def test_all_repeats_of_a_length_are_found_by_brute_force(spark):
    """Every run of 250 bytes that an earlier text holds is reported, and nothing else is."""
    draw = random.Random(21)
    texts = ["".join(draw.choices("abcdefghij ", k=700)) for _ in range(30)]
    for _ in range(60):
        a, b = draw.sample(texts[:30], 2)
        at, n = draw.randrange(300), draw.randrange(250, 400)
        texts.append(b[:draw.randrange(1, 300)] + a[at:at + n] + "".join(draw.choices("abcdefghij ", k=100)))
    found = repeated_text.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    reported = {}
    for r in found:
        assert any(texts[r.doc_id][k:k + 24] in t for t in texts[:r.doc_id] for k in (r.start, r.end - 24))
        reported.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    repeated, missed = 0, 0
    for i, text in enumerate(texts):
        earlier = "\n".join(texts[:i])
        for k in range(0, len(text) - 249, 10):
            if text[k:k + 250] in earlier:
                repeated += 1
                missed += not set(range(k, k + 250)) <= reported.get(i, set())
    assert repeated > 200 and missed <= 0.03 * repeated


@pytest.mark.parametrize("radius", [0, 1, 3, 19, 40])
def test_near_fingerprints_equal_all_pairs_at_any_radius(spark, radius):
    draw = random.Random(radius)
    bits = [draw.getrandbits(128) for _ in range(20)]
    bits += [b ^ sum(1 << k for k in draw.sample(range(128), n)) for b in bits for n in (1, 2, radius, radius + 1, radius // 2)]
    rows = spark.createDataFrame([(f"{b:032x}",) for b in bits], "fingerprint string")
    want = {(a, b, (a ^ b).bit_count()) for a in bits for b in bits if (a ^ b).bit_count() <= radius}
    found = near(rows, rows, radius).collect()
    assert len(found) == len(want)
    assert {(int(r.fingerprint, 16), int(r.near_fingerprint, 16), r.distance) for r in found} == want


def test_classes_near_the_asked_ones(spark):
    prints = {1: "0" * 32, 2: "0" * 32, 3: "0" * 31 + "1", 4: "f" * 32, 5: "0" * 31 + "1", 6: "f" * 32}
    rows = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint string")
    found = near_classes(rows, rows.doc_id.isin(2, 3, 5), 1).collect()
    assert {(r.class_id, r.asked_id, r.n_near, tuple(r.near_ids or ())) for r in found} == {
        (1, 2, 4, (1, 3)), (3, 3, 4, (1, 3)), (4, None, None, ())}


def test_edited_copies_are_near(spark):
    draw = random.Random(11)
    rows = []
    for i in range(200):
        text = [str(draw.randrange(10**6)) for _ in range(400)]
        rows.append((i, " ".join(text)))
        for at in (50, 150, 250, 350):  # 20 of 396 runs of five words change, which leaves a similarity of 0.9
            text[at] = "changed"
        rows.append((i, " ".join(text)))
    prints = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", fingerprint("text").alias("fingerprint"))
    pairs = near(prints, prints).filter("fingerprint < near_fingerprint").count()
    assert 180 <= pairs <= 200


def test_near_fingerprints_equal_all_pairs(spark, docs):
    rows = docs.select("doc_id", fingerprint("text").alias("fingerprint"))
    by_text = {}
    for t, f in docs.select("text", fingerprint("text")).collect():
        assert by_text.setdefault(t or "", f) == f and len(f) == 32
    bits = [int(f, 16) for f in {r.fingerprint for r in rows.collect()}]
    want = {(a, b) for a in bits for b in bits if (a ^ b).bit_count() <= RADIUS}
    assert {(int(r.fingerprint, 16), int(r.near_fingerprint, 16)) for r in near(rows, rows).collect()} == want
    pair = spark.createDataFrame([("f" * 32, "7" + "f" * 30 + "0")], "a string, b string")
    assert pair.select(distance(pair.a, pair.b)).first()[0] == 5
