"""Consecutive numbering across tasks, against a plain sort."""

from pyspark.sql import functions as F

from unitflow.operators.ids import number_rows


def test_numbering_matches_a_sort_with_hot_keys_and_nulls(spark):
    # One hot key holds most rows; null keys form their own group.
    rows = [(1 if i % 10 < 7 else (None if i % 10 == 7 else i % 5), i * 7 % 1009, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, id bigint").repartition(5)
    got = {r["id"]: r["rn"] for r in number_rows(df, ["o", "id"], by=["k"], start=10, ranges=6).collect()}
    want = {}
    groups = {}
    for k, o, i in rows:
        groups.setdefault(k, []).append((o, i))
    for k, items in groups.items():
        for n, (_, i) in enumerate(sorted(items)):
            want[i] = 10 + n
    assert got == want


def test_global_numbering(spark):
    df = spark.range(0, 2000).select((F.col("id") * 13 % 2000).alias("seq"))
    got = sorted((r["seq"], r["rn"]) for r in number_rows(df, ["seq"], start=1).collect())
    assert got == [(i, i + 1) for i in range(2000)]


def test_running_total_matches_a_loop(spark):
    from unitflow.operators.ids import running_total

    # Mostly one hot key, values of both signs.
    rows = [(0 if i % 4 else i % 3, i, (i * 7) % 5 - 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, d bigint").repartition(3)
    got = {(r.k, r.seq): r.total for r in running_total(df, "d", ["seq"], by=["k"], ranges=5).collect()}
    want, acc = {}, {}
    for k, seq, d in sorted(rows, key=lambda x: (x[0], x[1])):
        acc[k] = acc.get(k, 0) + d
        want[(k, seq)] = acc[k]
    assert got == want


def test_offsets_are_sent_to_the_rows(spark):
    from unitflow.operators.ids import running_total

    df = spark.range(0, 3000).select((F.col("id") % 700).alias("k"), "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for numbered in (number_rows(df, ["id"], by=["k"], ranges=6), running_total(df, "id", ["id"], by=["k"], ranges=6)):
            assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
            assert numbered.count() == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
