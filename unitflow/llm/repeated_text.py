"""Find passages that occur again, by content-defined chunks.

A gear rolling hash over the last 32 bytes cuts a text wherever its top bits are
zero, so an insertion moves the cuts near it and no others.  Chunks are compared
by a digest of their bytes and the window before them, so short ones do not meet by chance.
A passage is a run of neighbouring chunks that all occurred before:
in a document of a lower id, or earlier in the same one.  It is extended on both
sides as far as its bytes equal those around its first occurrence.  Passages of
fewer than ``least_bytes`` are then common phrases and stay.

Defined cases: null counts as the empty text, which has no chunks; of repeated
rows the first keeps its text; a null id comes last, and rows without one are told apart; an empty table gives an
empty result.  Texts are read and returned whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from unitflow.llm import words
from unitflow.session import Scratch

#: A cut wherever so many top bits are zero: a chunk has about 2^5 bytes.
CUT_BITS = 5
WINDOW = 32
#: Common single lines stay below this.
LEAST_BYTES = 100
_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: sum of gear[byte] << age over the last 32 bytes, by doubling the window."""
    total = _GEAR[data]
    for k in (1, 2, 4, 8, 16):
        total[k:] = total[k:] + (total[:-k] << np.uint32(k))
    return total


def cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ends of chunks in texts that lie one after the other: content cuts at
    least a window after the text's start, and each text's end."""
    at = np.flatnonzero(rolling_hash(data) >> np.uint32(32 - CUT_BITS) == 0) + 1 if len(data) else np.zeros(0, np.int64)
    text = np.searchsorted(starts, at, side="right") - 1
    at = at[at - starts[text] >= WINDOW]
    return np.union1d(at, starts[1:][np.diff(starts) > 0])


def chunks(rows: DataFrame) -> DataFrame:
    """(row_id, doc_id, start, size, before, after, digest): the chunks of each
    text, in bytes, with the sizes of their neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", 4 << 20):
                texts = pa.concat_arrays([pc.fill_null(part.column("text").cast(pa.large_string()), "")])
                _, offsets, data = texts.buffers()
                starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
                data = memoryview(data or b"")[starts[0]:starts[-1]]
                starts = starts - starts[0]
                ends = cuts(np.frombuffer(data, np.uint8), starts)
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
                text = np.searchsorted(starts, begins, side="right") - 1
                context = np.maximum(begins - WINDOW, starts[text])
                digest = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(context.tolist(), ends.tolist(), strict=True)),
                                     np.uint64, len(ends)).view(np.int64)
                size, same = (ends - begins).astype(np.int32), text[1:] == text[:-1]
                before, after = np.zeros_like(size), np.zeros_like(size)
                before[1:], after[:-1] = size[:-1] * same, size[1:] * same
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id").take(pa.array(text)), part.column("doc_id").take(pa.array(text)),
                     pa.array((begins - starts[text]).astype(np.int32)), *map(pa.array, (size, before, after, digest))],
                    names=["row_id", "doc_id", "start", "size", "before", "after", "digest"])

    return rows.select("row_id", "doc_id", "text").mapInArrow(
        run, "row_id long, doc_id long, start int, size int, before int, after int, digest long")


@F.pandas_udf(IntegerType())
def _shared(a: pd.Series, b: pd.Series, left: pd.Series) -> pd.Series:
    """How many bytes two slices share, from their ends if they lie left of a passage, else from their beginnings."""
    return pd.Series([len(os.path.commonprefix([x[::-1], y[::-1]] if back else [x, y]))
                      for x, y, back in zip(map(bytes, a), map(bytes, b), left, strict=True)], dtype="int32")


def extended(runs: DataFrame, rows: DataFrame, scratch: Scratch) -> DataFrame:
    """The runs with ``start`` and ``end`` moved out as far as the bytes equal those around the first occurrence.

    A run can grow by its neighbouring chunk and a window at most: with more equal
    bytes, both texts would have the same cut there and the chunk would be in the run.
    """
    sides = F.array(*[F.struct(F.lit(side == "left").alias("left"), F.col(at).alias("at"), F.col(side).alias("first"))
                      for side, at in (("left", "start"), ("right", "end"))])
    borders = runs.select("row_id", "run", F.explode(sides).alias("b")).select(
        "row_id", "run", "b.left", "b.at", "b.first.first_row", "b.first.first_at", "b.first.length")
    asked = borders.select("row_id", "left", "at", "length").unionByName(
        borders.select(F.col("first_row").alias("row_id"), "left", F.col("first_at").alias("at"), "length")).groupBy(
        "row_id", "left", "at").agg(F.max("length").alias("length"))
    places = asked.groupBy("row_id").agg(F.collect_list(F.struct("left", "at", "length")).alias("places"))
    begin = F.when(F.col("left"), F.greatest(F.col("at") - F.col("length"), F.lit(0))).otherwise(F.col("at"))
    size = F.when(F.col("left"), F.col("at") - begin).otherwise(F.col("length"))
    slices = scratch.write(rows.join(places, "row_id").select("row_id", F.col("text").cast("binary").alias("data"), "places").select(
        "row_id", "data", F.explode("places").alias("p")).select("row_id", "data", "p.*").select(
        "row_id", "left", "at", F.substring("data", begin + 1, size).alias("bytes")), "slices")
    other = slices.select(F.col("row_id").alias("first_row"), "left", F.col("at").alias("first_at"), F.col("bytes").alias("first_bytes"))
    grown = borders.join(slices, ["row_id", "left", "at"]).join(other, ["first_row", "left", "first_at"]).select(
        "row_id", "run", "left", _shared("bytes", "first_bytes", "left").alias("more")).groupBy("row_id", "run").agg(
        F.sum(F.when(F.col("left"), F.col("more"))).cast("int").alias("more_left"),
        F.sum(F.when(~F.col("left"), F.col("more"))).cast("int").alias("more_right"))
    return runs.join(grown, ["row_id", "run"]).withColumn("start", F.col("start") - F.col("more_left")).withColumn(
        "end", F.col("end") + F.col("more_right"))


def _row_id() -> Column:
    """A key of each row from its id and text, so that no copy of the texts has to be written for one."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _whole_copies(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Of rows that are equal in id and text, all but one as one passage each, numbered by ``copy``."""
    many = rows.groupBy("row_id", "doc_id").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end")).filter("n > 1")
    earlier = passages.groupBy("row_id").agg(F.min("first_doc_id").alias("earlier"))
    step = 10_000  # arrays stay short, however many copies there are
    hops = F.explode(F.sequence(F.lit(1), F.col("n") - 1, F.lit(step))).alias("hop")
    return many.join(earlier, "row_id", "left").select("*", hops).select("*", F.explode(
        F.sequence("hop", F.least(F.col("hop") + step, F.col("n")) - 1)).alias("copy")).select(
        "row_id", "copy", "doc_id", F.lit(0).alias("start"), "end", F.least("doc_id", "earlier").alias("first_doc_id"))


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES, scratch: Scratch | None = None) -> DataFrame:
    """(row_id, copy, doc_id, start, end, first_doc_id): each passage that occurred before, in
    bytes, with the lowest document that its chunks were first seen in.

    ``row_id`` is a hash of id and text; rows that are equal in both differ in ``copy``.
    Digests are counted alone first, so only chunks that occur again are kept with their places.
    """
    scratch = scratch or Scratch(docs.sparkSession, "chunks")
    rows = docs.select(_row_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    twice = chunks(rows).groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    found = scratch.write(chunks(rows).join(twice, "digest"), "chunks")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id", "start")
    first = found.groupBy("digest").agg(F.min(order).alias("first"))
    again = found.join(first, "digest").filter(order > F.col("first"))
    row = Window.partitionBy("row_id").orderBy("start")
    # Equal rows share a key, so their chunks come in groups of one start.
    opens = F.when(F.col("start").isin(F.lag("start").over(row), F.lag(F.col("start") + F.col("size")).over(row)), 0).otherwise(1)
    runs = again.withColumn("opens", opens).withColumn("run", F.sum("opens").over(row))

    def border(at: Column, neighbour: str) -> Column:
        return F.struct(F.col("first.row_id").alias("first_row"), at.alias("first_at"), (F.col(neighbour) + WINDOW).alias("length"))

    runs = scratch.write(runs.groupBy("row_id", "doc_id", "run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"),
        F.min("first.doc_id").alias("first_doc_id"),
        F.min_by(border(F.col("first.start"), "before"), "start").alias("left"),
        F.max_by(border(F.col("first.start") + F.col("size"), "after"), "start").alias("right")), "runs")
    # Extended runs can meet; those that do are one passage.
    before = row.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.when(F.col("start") <= F.max("end").over(before), 0).otherwise(1)
    passages = extended(runs, rows, scratch).withColumn("apart", apart).withColumn(
        "passage", F.sum("apart").over(row.rowsBetween(Window.unboundedPreceding, 0)))
    passages = scratch.write(passages.groupBy("row_id", "doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id")).select(
        "row_id", F.lit(0).cast("long").alias("copy"), "doc_id", "start", "end", "first_doc_id"), "passages")
    return passages.unionByName(_whole_copies(rows, passages)).filter(F.col("end") - F.col("start") >= least_bytes)


@F.pandas_udf(StringType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without the given byte ranges; a character that lies only partly in one stays."""

    def cut(data: bytes, places: list) -> str:
        kept, at = [], 0
        for start, end in sorted((p["start"], p["end"]) for p in places):
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
            kept.append(data[at:start])
            at = end
        return b"".join([*kept, data[at:]]).decode()

    return pd.Series([t if p is None else cut(t.encode(), p) for t, p in zip(text, spans, strict=True)], dtype=object)


def without_repeats(docs: DataFrame, least_bytes: int = LEAST_BYTES, scratch: Scratch | None = None) -> DataFrame:
    """``docs`` with every repeated passage cut out of its text, so that only the first occurrence stays.

    Of rows that are equal in id and text one stays.  A text that repeats others as
    a whole becomes empty; null stays null.  Other columns are kept as they are.
    """
    spans = repeated_passages(docs, least_bytes, scratch).filter("copy = 0").groupBy("row_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(_row_id().alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    whole = rows.dropDuplicates(["row_id"]).join(spans, "row_id", "left")
    return whole.select(*[_without("row.text", "spans").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` that repeat passages of earlier ones: how many bytes, where, and from which documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return repeated_passages(docs).groupBy("row_id", "copy", "doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("repeated_bytes"),
        F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id"))).alias("passages")).drop("row_id", "copy")
