"""SimHash fingerprints of whole texts, and a search for all near ones.

A text's terms are its runs of five words; a term weighs as often as it occurs.
Each term's 128-bit hash votes on every bit, for where it has a one and against
where it has a zero.  The share of bits on which two fingerprints agree estimates
the cosine between the texts' terms.

Near means within the distance that stands for texts which share four fifths of
their terms.  The distance is an estimate with a standard deviation of about four
bits, so of the pairs that share just so many about half are within it, and of
those that share nine tenths nearly all.

Near fingerprints are found exactly: with one block of bits for every two of the
radius, two fingerprints within it differ on at most one bit of some block.  There
is one table for each block, keyed by its bits; a fingerprint is looked up by its
own bits and by those with one of them flipped.

Defined cases: null counts as the empty text, whose fingerprint is all zeros;
shorter texts are one term; equal texts have equal fingerprints; repeated rows
count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from unitflow.llm import words

BITS = 128
WORDS = 5
SIMILARITY = 0.8
_BYTES = BITS // 8
_HALF = 64
#: For each byte, its eight bits as eight byte-wide counters of one 64-bit number.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]
#: So many ones fit a byte-wide counter.
_RUN = 255


def radius_of(similarity: float) -> int:
    """On how many bits two texts of one length differ that share so much of all their terms (Jaccard)."""
    return int(BITS / math.pi * math.acos(2 * similarity / (1 + similarity)))


RADIUS = radius_of(SIMILARITY)


def _sum_runs(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows from each start to the next; 0 where there are none."""
    out = np.zeros((len(starts) - 1, rows.shape[1]), np.int64)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(rows, starts[full], axis=0, dtype=rows.dtype if rows.dtype == np.uint64 else np.int64)
    return out


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text in hexadecimal digits."""
    starts, flat = words.split(words.folded(texts))
    starts, low = words.shingles(starts, words.hashes(flat), WORDS)
    terms = np.stack([low, words.mix(low ^ np.uint64(0xA5A5A5A5A5A5A5A5))], axis=1)
    counts = np.diff(starts)
    runs = -(-counts // _RUN)  # a text's terms, in runs that the counters can hold
    first = np.concatenate([[0], np.cumsum(runs)])
    edges = np.repeat(starts[:-1] - first[:-1] * _RUN, runs) + np.arange(first[-1]) * _RUN
    lanes = _LANES[terms.view(np.uint8).reshape(-1, _BYTES)]
    sums = _sum_runs(lanes, np.append(edges, starts[-1])).astype(np.uint64)
    ones = _sum_runs(sums.view(np.uint8).reshape(-1, BITS).astype(np.int64), first)
    bits = np.packbits(2 * ones > counts[:, None], axis=1)
    return [row.tobytes().hex() for row in bits]


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """A column's fingerprints."""
    whole = pa.RecordBatch.from_arrays([pa.array(text, pa.large_string())], names=["text"])
    return pd.Series([f for part in words.slices(whole, "text", 2 << 20) for f in fingerprints(part.column("text"))],
                     dtype=object)


def _halves(fp: Column) -> list[Column]:
    return [F.conv(F.substring(fp, 1 + 16 * k, 16), 16, -10).cast("long") for k in range(BITS // 64)]


def distance(a: Column, b: Column) -> Column:
    """On how many bits two fingerprints differ."""
    x, y = _halves(a), _halves(b)
    return sum((F.bit_count(p.bitwiseXOR(q)) for p, q in zip(x[1:], y[1:], strict=True)),
               F.bit_count(x[0].bitwiseXOR(y[0])))


def likeness(a: Column, b: Column) -> Column:
    """The cosine that two fingerprints' distance stands for, 0 at least."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(np.pi / BITS)))


def _blocks(radius: int) -> list[tuple[int, int, int]]:
    """(half, shift, width) of so many blocks that one of them has at most one of ``radius`` differences."""
    n = radius // 2 + 1
    out = []
    for half, count in enumerate((n - n // 2, n // 2)):
        edges = [_HALF * k // max(count, 1) for k in range(count + 1)]
        out += [(half, a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return out


def near(queries: DataFrame, all_rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, near_fingerprint, distance, n): for each fingerprint of
    ``queries`` every one of ``all_rows`` within ``radius``, with its number of rows.

    Equal fingerprints are one entry on either side, so groups of copies do not
    multiply.
    """
    blocks = _blocks(radius)

    def keys(halves: list[Column]) -> list[Column]:
        return [F.shiftrightunsigned(halves[h], shift).bitwiseAND(F.lit((1 << width) - 1 if width < _HALF else -1))
                for h, shift, width in blocks]

    def entry(table: int, key: Column) -> Column:
        return F.struct(F.lit(table).alias("table"), key.alias("key"))

    a, b = [F.col("a0"), F.col("a1")], [F.col("b0"), F.col("b1")]
    left = queries.select("fingerprint").distinct().select(
        "fingerprint", *[h.alias(f"a{k}") for k, h in enumerate(_halves(F.col("fingerprint")))])
    left = left.select("*", F.explode(F.array(*[
        entry(t, key.bitwiseXOR(F.lit(flip).cast("long")))
        for t, (key, (_, _, width)) in enumerate(zip(keys(a), blocks, strict=True))
        for flip in (0, *[1 << k if k < _HALF - 1 else -1 << k for k in range(width)])])).alias("at")).select(
        "fingerprint", "a0", "a1", "at.*")
    right = all_rows.groupBy("fingerprint").agg(F.count("*").alias("n")).withColumnRenamed("fingerprint", "near_fingerprint")
    right = right.select("*", *[h.alias(f"b{k}") for k, h in enumerate(_halves(F.col("near_fingerprint")))])
    right = right.select("*", F.explode(F.array(*[entry(t, key) for t, key in enumerate(keys(b))])).alias("at")).select(
        "near_fingerprint", "n", "b0", "b1", "at.*")
    apart = F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))
    # Each fingerprint is many entries here, which size estimates leave out: never broadcast them.
    return left.join(right.hint("merge"), ["table", "key"]).filter(apart <= radius).select(
        "fingerprint", "near_fingerprint", apart.alias("distance"), "n").distinct()


def near_classes(rows: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, class_id, asked_id, n_near, near_ids): documents of one fingerprint are a class, named by its lowest id.

    ``asked_id`` is the lowest document of the class for which ``asked`` holds.
    Classes that have one also get how many documents are near, and the classes
    these are in, their own included; copies are not paired with each other.
    """
    classes = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), F.min(F.when(asked, F.col("doc_id"))).alias("asked_id"))
    names = classes.select(F.col("fingerprint").alias("near_fingerprint"), F.col("class_id").alias("near_id"))
    found = near(classes.filter("asked_id is not null"), rows, radius).join(names, "near_fingerprint").groupBy("fingerprint").agg(
        F.sum("n").alias("n_near"), F.sort_array(F.collect_list("near_id")).alias("near_ids"))
    return classes.join(found, "fingerprint", "left")
