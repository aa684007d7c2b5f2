"""Scalar business rules: markup, production cost, labels, defaults."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from unitflow.functions import columns as C


def test_markup_rounds_at_every_hop(spark):
    df = spark.createDataFrame([(Decimal("610.00"),)], "c decimal(18,2)")
    got = []
    for _ in range(5):
        df = df.select(C.markup(F.col("c")).alias("c"))
        got.append(df.first()["c"])
    assert got == [Decimal(x) for x in ("658.80", "711.50", "768.42", "829.89", "896.28")]


def test_markup_cases(spark):
    df = spark.createDataFrame([(Decimal("100.00"),), (Decimal("308.00"),), (None,)], "c decimal(7,2)")
    assert [r[0] for r in df.select(C.markup(F.col("c"))).collect()] == [Decimal("108.00"), Decimal("332.64"), None]


def test_production_cost_half_up_and_missing(spark):
    df = spark.createDataFrame(
        [(Decimal("10.10"), Decimal("0.05")), (Decimal("100.10"), Decimal("0.05")), (None, Decimal("0.05")),
         (Decimal("10.10"), None)], "c decimal(7,2), t decimal(3,2)")
    got = [r[0] for r in df.select(C.production_cost(F.col("c"), F.col("t"))).collect()]
    assert got == [Decimal("10.61"), Decimal("105.11"), Decimal("0.00"), Decimal("0.00")]


def test_serial_label_is_unpadded(spark):
    # A factory name and times made up for the test.
    df = spark.createDataFrame(
        [("Mexico Plant", dt.datetime(2021, 1, 5, 3, 4, 5)), ("Mexico Plant", dt.datetime(2021, 1, 1, 11, 4, 5)),
         ("Mexico Plant", dt.datetime(2021, 1, 11, 1, 4, 5)), (None, dt.datetime(2021, 1, 5, 3, 4, 5))],
        "n string, ts timestamp_ntz")
    got = [r[0] for r in df.select(C.serial_label(F.col("n"), F.col("ts"))).collect()]
    assert got[0] == "ME131121721015345"
    assert got[1] == got[2]  # different moments, same label
    assert got[3] is None


def test_unit_serial_key(spark):
    df = spark.createDataFrame([("mexico Plant", 12, 3)], "n string, w bigint, u bigint")
    assert df.select(C.unit_serial(F.col("n"), F.col("w"), F.col("u"))).first()[0] == "ME0000000000120000003"


def test_sold_label(spark):
    df = spark.createDataFrame([(False,), (True,), (None,)], "s boolean")
    assert [r[0] for r in df.select(C.sold_label(F.col("s"))).collect()] == ["NO", "YES", "YES"]


def test_draws_are_repeatable_and_in_range(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("seq"))
    a = df.select(C.anonymous_customer(F.lit(0), F.col("seq")).alias("c")).collect()
    b = df.repartition(7).select("seq", C.anonymous_customer(F.lit(0), F.col("seq")).alias("c")).collect()
    values = [r["c"] for r in a]
    assert min(values) == 1 and max(values) == 9
    assert dict(enumerate(values)) == {r["seq"]: r["c"] for r in b}
    loc = [r[0] for r in df.select(C.return_location(F.lit(0), F.col("seq"))).collect()]
    assert min(loc) >= 8000 and max(loc) <= 12000
    assert df.select(C.return_location(F.lit(None).cast("bigint"), F.col("seq"))).first()[0] is None


def test_return_reason(spark):
    df = spark.createDataFrame([(None,), ("x" * 40,), ("Late",)], "r string")
    got = [r[0] for r in df.select(C.return_reason(F.col("r"))).collect()]
    assert got == ["Factory Deffect", "x" * 30, "Late"]
