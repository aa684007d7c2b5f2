"""Consecutive numbering that scales: identity columns and sequences.

``row_number()`` over a window without ``partitionBy`` (or with a hot key)
runs in a single task.  Here rows are first range-partitioned on the grouping
and ordering columns, so Spark's sampled range bounds split a large group over
many tasks; each range numbers its own rows, and a small table of per-range
counts gives every range the offset of the ranges before it.  Ranges follow the
order of the groups, so at most one group goes on from one range into the next:
there is at most one offset per range, and they are sent to the rows, not the rows to them.

Range bounds come from sampling, and a sample of shuffled input can differ
between two evaluations, so the range of every row is written once to the
scratch folder and both the counts and the numbering read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitflow.session import Scratch


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _with_offsets(local: DataFrame, sizes: DataFrame, by: list[str]) -> DataFrame:
    """Add ``_off``, what the group has in earlier ranges; ``sizes`` has ``_cnt`` per range and group."""
    before = Window.partitionBy(*by).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_rng").alias("_orng"), *[F.col(c).alias(f"_o_{c}") for c in by],
                           F.sum("_cnt").over(before).alias("_before")).filter("_before is not null")
    cond = F.col("_rng") == F.col("_orng")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return local.join(F.broadcast(offsets), cond, "left").withColumn("_off", F.coalesce("_before", F.lit(0))).drop(
        "_orng", "_before", *[f"_o_{c}" for c in by])


def running_total(
    df: DataFrame,
    value: str | Column,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "total",
    ranges: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over the group's rows up to and
    including this one, in ``order``; a large group is split over tasks."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(by)
    order_cols = _cols(order)
    val = F.col(value) if isinstance(value, str) else value
    ranged = df.withColumn("_val", val).repartitionByRange(n, *[F.col(c) for c in by], *order_cols).withColumn(
        "_rng", F.spark_partition_id())
    ranged = (scratch or Scratch(spark, "ids")).write(ranged, "ranged")
    upto = Window.partitionBy("_rng", *by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_loc", F.sum("_val").over(upto))
    sums = ranged.groupBy("_rng", *by).agg(F.sum("_val").alias("_cnt"))
    return _with_offsets(local, sums, by).withColumn(name, F.col("_off") + F.col("_loc")).drop("_rng", "_loc", "_off", "_val")


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    start: int | Column = 1,
    name: str = "rn",
    ranges: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... within each ``by`` group in ``order``.

    ``order`` must be a total order within a group (ties make the numbering
    depend on the run).  Null group keys form their own group.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = list(by)
    order_cols = _cols(order)
    range_keys = [F.col(c) for c in by] + [
        o for o in order_cols
    ]
    ranged = df.repartitionByRange(n, *range_keys).withColumn("_rng", F.spark_partition_id())
    ranged = (scratch or Scratch(spark, "ids")).write(ranged, "ranged")
    local = ranged.withColumn(
        "_loc", F.row_number().over(Window.partitionBy("_rng", *by).orderBy(*order_cols))
    )
    counts = ranged.groupBy("_rng", *by).agg(F.count(F.lit(1)).alias("_cnt"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return _with_offsets(local, counts, by).withColumn(
        name, (start_col + F.col("_off") + F.col("_loc") - F.lit(1)).cast("bigint")
    ).drop("_rng", "_loc", "_off")


def nth_rows(df: DataFrame, order: Sequence[str | Column], positions: Sequence[int], ranges: int | None = None,
             scratch: Scratch | None = None) -> DataFrame:
    """The rows at the given positions (from 1) of ``df`` in ``order``, with their position ``n``.

    Rows are dealt into ranges and counted; only ranges that hold a position are
    read again and sorted.  Positions past the last row give no row.
    """
    spark = df.sparkSession
    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    dealt = df.repartitionByRange(count, *order_cols).withColumn("_rng", F.spark_partition_id())
    sc = scratch or Scratch(spark, "nth")
    target = sc.path("ranges")
    dealt.write.partitionBy("_rng").parquet(target)
    dealt = spark.read.schema(dealt.schema).parquet(target)
    asked, before = [], 0
    for r in sorted(dealt.groupBy("_rng").count().collect()):  # one row per range
        asked += [(r["_rng"], n - before, n) for n in positions if before < n <= before + r["count"]]
        before += r["count"]
    if not asked:
        return df.limit(0).withColumn("n", F.lit(0).cast("bigint"))
    held = dealt.filter(F.col("_rng").isin(sorted({a[0] for a in asked}))).withColumn(
        "_at", F.row_number().over(Window.partitionBy("_rng").orderBy(*order_cols)))
    return held.join(F.broadcast(spark.createDataFrame(asked, "_rng int, _at int, n bigint")), ["_rng", "_at"]).drop("_rng", "_at")
