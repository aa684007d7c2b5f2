"""Deal documents into shards of near equal bytes, keeping equal texts together.

Longest processing time first: groups go by falling size to the shard that holds
least, found through a heap.  Only groups of at least a small part of a shard
can unbalance it, and there are at most ``shards * pieces`` of those, so they are
placed one by one.  Smaller groups are first bundled by hash into as many bundles, which
are placed the same way.  The driver thus sees a bounded list at any corpus size.

Defined cases: null counts as the empty text; a group larger than a shard's
share has its shard to itself as far as possible; repeated rows are documents of
their own in one group; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.operators.ids import number_rows
from unitflow.session import Scratch

SHARDS = 24
PIECES = 256
ROW_BYTES = 8


def assign(sizes: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """Longest first, each to the shard with the least so far; ties by key and shard number."""
    heap = [(0, k) for k in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda x: (-x[1], str(x[0]))):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard(docs: DataFrame, shards: int = SHARDS, pieces: int = PIECES) -> DataFrame:
    """Add ``shard`` to rows with a ``digest`` of what stays together and a ``size``."""
    spark = docs.sparkSession
    bundles = shards * pieces
    bundle = F.pmod(F.xxhash64("digest"), F.lit(bundles)).cast("int")
    total = docs.agg(F.sum("size")).first()[0] or 0
    groups = docs.groupBy("digest").agg(F.sum("size").alias("size"))
    # At most `bundles` groups can reach this size.
    is_large = F.col("size") * bundles >= F.lit(total)
    items = groups.groupBy(
        F.when(is_large, F.col("digest")).alias("digest"), F.when(~is_large, bundle).alias("bundle")
    ).agg(F.sum("size").alias("size")).collect()
    placed = assign([((r["digest"], r["bundle"]), r["size"]) for r in items], shards)
    large = spark.createDataFrame([(bytes(d), s) for (d, b), s in placed.items() if b is None],
                                  "digest binary, large_shard int")
    small = spark.createDataFrame([(b, s) for (d, b), s in placed.items() if b is not None],
                                  "bundle int, small_shard int")
    return docs.withColumn("bundle", bundle).join(F.broadcast(large), "digest", "left").join(
        F.broadcast(small), "bundle", "left").withColumn(
        "shard", F.coalesce("large_shard", "small_shard")).drop("bundle", "large_shard", "small_shard")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and the place in it of each of ``documents``."""
    text = F.coalesce("text", F.lit(""))
    scratch = Scratch(spark, "shards")
    rows = scratch.write(spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest")), "sizes")
    placed = number_rows(shard(rows), ["doc_id", "digest"], by=["shard"], start=0, name="slot", scratch=scratch)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
