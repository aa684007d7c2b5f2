"""Group near-duplicate texts by an exact Jaccard join on word n-grams.

Two texts are linked when the n-grams they share are at least ``percent`` of all
they have.  The join is exact.  It rests on an order of all n-grams, rarest
first: linked texts share an n-gram among the first few of both.

1. Texts with equal n-gram sets are one node, however many copies there are.
2. A fixed part of all n-grams, those with the lowest hashes, comes first in the
   order and is counted; it is a little larger than the longest prefix, so only
   that part is moved.  N-grams of a single text fill prefixes but join nothing.
3. Each prefix n-gram has two leaders: the text in which the fewest rarer ones
   come before it, usually the original of a group of edited copies, and one by
   hash.  Texts are first compared with their leaders alone.
4. What still lacks a link is joined on prefix n-grams, but only across groups
   already found, and within the limits that lengths, places in the order and
   128-way parities of the whole sets allow.  Each pair left is verified once.

Defined cases: a text with fewer words than an n-gram has all its words as one;
a text without words, or null, is linked with nothing; repeated rows and equal
texts are in one group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.llm import words
from unitflow.llm.components import components
from unitflow.session import Scratch

#: Part of all n-grams that is counted and comes first, over the longest prefix's part of a text.
COUNTED = 1.5
PARITIES = 4


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, ascending."""
    words.forget()
    starts, flat = words.split(words.folded(texts))
    starts, found = words.shingles(starts, words.hashes(flat), n)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        yield np.unique(found[a:b])


def _node(grams: np.ndarray) -> int | None:
    """A digest of the set; none for an empty one."""
    return xxhash.xxh3_64_intdigest(grams.data) - (1 << 63) if len(grams) else None


def _parities(grams: np.ndarray) -> np.ndarray:
    """Which of 256 classes hold an odd number of n-grams."""
    odd = np.bincount((grams & np.uint64(64 * PARITIES - 1)).astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _counted_part(percent: int) -> int:
    """Hashes whose upper 53 bits are below this are counted and come first."""
    return int(min(1.0, COUNTED * (100 - percent) / 100) * 2**53)


def document_key() -> Column:
    """The id, or the text's hash where there is none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def row_key() -> Column:
    """Tells rows of different ids or texts apart."""
    return F.xxhash64("doc_id", "text")


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, key, row, size, node, counted, first, parity): per row the number of its n-grams,
    a digest of the set, and the n-grams from which its prefix is taken."""
    below = np.uint64(min(_counted_part(percent) << 11, 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.slices(batch, "text", 4 << 20):
                size, node, counted, first, parity = [], [], [], [], []
                for grams in _sets(block.column("text"), n):
                    counted.append(int(np.searchsorted(grams, below)))
                    size.append(len(grams))
                    node.append(_node(grams))
                    first.append(grams[:max(counted[-1], _prefix(len(grams), percent))].view(np.int64))
                    parity.append(_parities(grams))
                ends = np.cumsum([0, *map(len, first)])
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id"), block.column("key"), block.column("row"), pa.array(size, pa.int64()),
                    pa.array(node, pa.int64()), pa.array(counted, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *first]))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * PARITIES, pa.int32()),
                                             pa.array(np.concatenate([np.zeros(0, np.int64), *parity])))],
                    names=["doc_id", "key", "row", "size", "node", "counted", "first", "parity"])

    return docs.select("doc_id", document_key().alias("key"), row_key().alias("row"), "text").mapInArrow(
        run, "doc_id long, key long, row long, size long, node long, counted long, first array<long>, parity array<long>")


def _prefix(size: int, percent: int) -> int:
    """So many n-grams, first in the order, hold one that any linked text shares."""
    return size - -(-size * percent // 100) + 1 if size else 0


def prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """(gram, node, size, place, parity): prefix n-grams that several nodes have,
    with their place in the node's order."""
    grams = nodes.select("node", F.explode("first").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("uses")).filter("uses > 1")
    # The counted part comes first, by rising use; the rest, which only short prefixes need, stays in order of hash.
    counted = F.shiftrightunsigned("gram", 11) < F.lit(_counted_part(percent))
    order = F.struct((~counted).alias("late"), F.when(counted, F.col("uses")).otherwise(0).alias("uses"), "gram")
    mine = grams.join(shared, "gram").groupBy("node").agg(
        F.sort_array(F.collect_list(order)).alias("shared"), F.count_if(counted).alias("n_shared"))
    # Counted n-grams that no other node has come before all others.
    alone = F.col("counted") - F.col("n_shared")
    longest = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    each = nodes.join(mine, "node").filter(longest > alone).select(
        "node", "size", "parity", "first", alone.alias("alone"), longest.alias("longest"),
        F.posexplode(F.slice("shared", F.lit(1), (longest - alone).cast("int"))).alias("at", "s"))
    place = F.when(F.col("s.late"), F.array_position("first", F.col("s.gram")) - 1).otherwise(F.col("alone") + F.col("at"))
    return each.select(F.col("s.gram").alias("gram"), "node", "size", place.alias("place"), "parity", "longest").filter(
        "place < longest").drop("longest")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether sizes, places and parities leave room for a link."""
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = F.lit(0)
    for k in range(PARITIES):
        differ = differ + F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k]))
    needed = (size + other) * percent / (100 + percent)
    return ((F.least(size, other) * 100 >= F.greatest(size, other) * percent)
            & (F.least(size - F.col(f"{a}.place"), other - F.col(f"{b}.place")) + F.least(F.col(f"{a}.place"), F.col(f"{b}.place"))
               >= needed)
            & (differ <= size + other - 2 * needed))


def _whole_sets(docs: DataFrame, keys: DataFrame, n: int) -> DataFrame:
    """(node, grams) of the documents with these keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.slices(batch, "text", 4 << 20):
                grams = list(_sets(block.column("text"), n))
                ends = np.cumsum([0, *map(len, grams)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(map(_node, grams), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(
                        [np.zeros(0, np.uint64), *grams]).view(np.int64)))], names=["node", "grams"])

    return docs.select(document_key().alias("key"), "text").join(keys, "key", "left_semi").select("text").mapInArrow(
        run, "node long, grams array<long>").dropDuplicates(["node"])


def _verified(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) that are linked.  Only texts in a pair are read again."""
    pairs = scratch.write(pairs, "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    keys = scratch.write(nodes.select("node", "key").join(asked, "node").select("key").distinct().orderBy("key"), "asked")
    sets = scratch.write(_whole_sets(docs, keys, n), "sets")
    met = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    both = F.size(F.array_intersect("x", "y"))
    return met.withColumn("both", both).filter(
        F.col("both") * 100 >= (F.size("x") + F.size("y") - F.col("both")) * percent).select("a", "b")


def groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, key, row, size, group_id): for each row its number of distinct n-grams
    and the smallest id among the documents it is joined to by links."""
    scratch = Scratch(docs.sparkSession, "near")
    rows = scratch.write(signatures(docs, n, percent), "signatures")
    nodes = rows.filter("size > 0").groupBy("node").agg(
        F.min(F.struct("key", "size", "counted", "first", "parity")).alias("s")).select("node", "s.*")
    nodes = scratch.write(nodes, "nodes")
    prefix = scratch.write(prefixes(nodes, percent), "prefixes")

    who = F.struct("place", "size", "node", "parity")
    leads = prefix.groupBy("gram").agg(F.array(F.min(who), F.min_by(who, F.xxhash64("gram", "node"))).alias("l")).select(
        "gram", F.explode("l").alias("l")).select("gram", "l.*")
    star = prefix.alias("p").join(leads.alias("l"), "gram").filter(
        (F.col("p.node") != F.col("l.node")) & _possible("p", "l", percent)).select(
        F.col("p.node").alias("a"), F.col("l.node").alias("b")).distinct()
    near_leader = scratch.write(_verified(docs, star, nodes, n, percent, scratch), "leaders")
    found = scratch.write(components(near_leader, scratch), "found")

    known = prefix.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = scratch.write(known, "known")
    apart = known.alias("x").join(known.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node"))
                                  & (F.col("x.component") != F.col("y.component")) & _possible("x", "y", percent)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_verified(docs, apart, nodes, n, percent, scratch))
    whole = scratch.write(components(links, scratch), "components")
    label = F.coalesce("component", "node")
    least = rows.filter("size > 0").join(whole, "node", "left").groupBy(label.alias("component")).agg(
        F.min("key").alias("group_id"))
    return rows.join(whole, "node", "left").withColumn("component", label).join(least, "component", "left").select(
        "doc_id", "key", "row", "size", F.coalesce("group_id", "key").alias("group_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one of the lowest
    id stays, once.  Texts without words stay."""
    scratch = Scratch(docs.sparkSession, "kept")
    rows = scratch.write(groups(docs, n, percent).filter("size > 0").select("key", "row", "group_id"), "groups")
    kept = rows.groupBy("group_id").agg(F.min(F.struct("key", "row")).alias("kept"))
    other = rows.join(kept, "group_id").filter(F.struct("key", "row") != F.col("kept")).select("row")
    again = rows.groupBy("row").count().filter("count > 1").select("row")
    other = scratch.write(other.union(again).distinct(), "other")
    first = scratch.write(again.join(kept.select("kept.row"), "row"), "again")
    keyed = docs.select(F.struct("*").alias("document"), row_key().alias("row"))
    return keyed.join(other, "row", "left_anti").unionByName(
        keyed.join(first, "row", "left_semi").dropDuplicates(["row"])).select("document.*")


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each of ``documents``: nine tenths of all three-word runs in common."""
    return groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 90).select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("group_id").alias("component_id"))
