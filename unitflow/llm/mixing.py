"""Mix sources of documents to target weights.

Each source gets a share of the mix by its weight, up to a number of repeats of
its own words; what a full source cannot take goes to the others by weight.  A
source's target over its size is its repetition rate: every document is taken
floor(rate) times, and once more with the rate's fraction as probability.  The
draw is a hash of seed, id and text, so a rerun takes the same documents.

Defined cases: a null or empty text has size 0; a null source is a source of its
own; equal rows draw alike; a source of size 0 has target 0 and keeps its rows
out of the mix; an empty table gives an empty mix.  Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitflow.session import Scratch

TOTAL = 1.5
MOST_REPEATS = 2.0
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_sizes(docs: DataFrame, size: str = "size") -> DataFrame:
    """(source, source_size): one row per source."""
    return docs.groupBy("source").agg(F.sum(size).cast("long").alias("source_size"))


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, by code point with null last, the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*map(F.lit, weights))
    return sizes.withColumn("weight", F.element_at(values, (place % len(weights) + 1).cast("int")))


def targets(sizes: DataFrame, total: float = TOTAL, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words each source gives to the mix, to (source, source_size, weight).

    In order of limit over weight, sources are full as long as the words left,
    shared by the weights left, still exceed the limit.  The first share that
    does not holds for all later sources.  The table has one row per source, so
    its running sums are a single small task.
    """
    limit = F.col("source_size") * F.lit(most_repeats)
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    left = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy().orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = sizes.withColumn("limit", limit).withColumn(
        "share",
        (F.sum("source_size").over(whole) * F.lit(total) - F.coalesce(F.sum("limit").over(left), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(left), F.lit(0.0))))
    full = F.col("share") * F.col("weight") >= F.col("limit")
    level = F.min_by(F.when(~full, F.col("share")), F.when(~full, F.col("limit") / F.col("weight"))).over(whole)
    return shares.withColumn(
        "target", F.when(full, F.col("limit")).otherwise(F.least("limit", F.col("weight") * level))
    ).select("source", "source_size", "weight", F.col("target").cast("double").alias("target"))


def copies(rate: Column, seed: int, *keys: str) -> Column:
    """floor(rate), plus one where the keys' hash falls below the rate's fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add the source's size and target and the document's number of ``copies``."""
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "copies", copies(rate, seed, "doc_id", "draw"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
        most_repeats: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    sizes = source_sizes(docs.select("source", word_count(F.col("text")).alias("size")))
    plan = targets(cyclic_weights(sizes, weights), total, most_repeats)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", F.xxhash64("text").alias("draw"))
    taken = with_copies(rows, plan, seed).filter(F.col("copies") > 0)
    return taken.select(F.explode(F.array_repeat("_row", F.col("copies"))).alias("_row")).select("_row.*")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of ``documents`` gives to the mix: sizes, its source's target, and the words taken."""
    sized = Scratch(spark, "mix").write(spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("draw")), "sizes")
    plan = targets(cyclic_weights(source_sizes(sized)))
    return with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
