"""Mine hard negatives: rows of another label that score almost as high as a positive.

Vectors become integers, so scores are exact.  Each vector is stored with its
norm and its angles to a few reference directions.  By the triangle inequality
the angle between two vectors lies between the difference and the sum of their
angles to any reference.  That gives an interval for their cosine and, times the
norms, bounds for their score.  Only rows whose bounds overlap the window that an
anchor asks for are scored.  How many that spares depends on the data: vectors in
tight clusters are mostly skipped, evenly spread ones hardly at all.

Anchors are a stated share of all rows.  Both sides are dealt into blocks of
bounded size, and every block of anchors meets every block of rows in a group of
its own, so no task holds more than one block of each.  Each group reports a few
rows per anchor, and a second step picks the best of those.

Defined cases: rows with a null id, label or vector, or with a null or non-finite
component, take no part; nor do vectors so long that scores may not fit a long.
Of rows with the same id the least by label and vector counts.
Shorter vectors are filled up with zeros.  An anchor without positives, or a
positive without negatives in its window, gives no rows; so does an empty table.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitflow.session import Scratch

SCALE = 256
REFERENCES = 8
#: Rows from which the reference directions are chosen.
MOST_SAMPLED = 2000
#: Rows and anchors of one block at most, on average.
BLOCK = 32_768
#: Rows of a block at least, where there are tasks to spare.
LEAST_BLOCK = 2048
#: Norms below this have products that fit a long.
_LONGEST = float(2**31)


def integer_vectors(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector, filled up with zeros."""
    lists = lists.cast(pa.list_(pa.float64()))
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy())
    return out


def directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors far from each other: each is the sampled one least like those before it."""
    length = np.linalg.norm(sample, axis=1)
    unit = sample[length > 0] / length[length > 0, None]
    if not len(unit):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    nearest = unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def measured(vectors: DataFrame, scratch: Scratch, scale: int = SCALE, references: int = REFERENCES) -> DataFrame:
    """(vec_id, label, q, norm, angles): integer vectors with their angles to the reference directions."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", "label", "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r")).select(
        F.col("vec_id").cast("long"), F.col("r.label").cast("long").alias("label"), "r.embedding")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MOST_SAMPLED).select(
        F.col("embedding").cast("array<double>")).toArrow().column(0).combine_chunks()
    width = (rows.agg(F.max(F.size("embedding"))).first()[0] or 0) if len(sample) else 0
    towards = directions(integer_vectors(sample, width, scale), references) if width else np.zeros((1, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = integer_vectors(batch.column("embedding"), width, scale)
            norm = np.linalg.norm(q, axis=1)
            kept = norm < _LONGEST
            q, norm = q[kept], norm[kept]
            angles = np.arccos(np.clip(q @ towards.T / np.maximum(norm, 1)[:, None], -1, 1))

            def lists(values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))

            chosen = batch.filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays(
                [chosen.column("vec_id"), chosen.column("label"), lists(q.astype(np.int32)), pa.array(norm), lists(angles)],
                names=["vec_id", "label", "q", "norm", "angles"])

    return scratch.write(rows.mapInArrow(run, "vec_id long, label long, q array<int>, norm double, angles array<double>"), "measured")


@dataclass(frozen=True)
class Block:
    """Vectors of one side of a group."""

    ids: np.ndarray
    labels: np.ndarray
    q: np.ndarray
    norm: np.ndarray
    cos: np.ndarray
    sin: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, exact: type) -> Block:
        n = table.num_rows

        def matrix(name: str) -> np.ndarray:
            return table.column(name).combine_chunks().flatten().to_numpy().reshape(n, -1)

        angles = matrix("angles")
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), matrix("q").astype(exact),
                   table.column("norm").to_numpy(), np.cos(angles), np.sin(angles))

    def bounds(self, other: Block, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores of these vectors with vector ``k`` of ``other``, widened for rounding."""
        along, across = self.cos * other.cos[k], self.sin * other.sin[k]
        length = self.norm * other.norm[k]
        slack = 1 + 1e-6 * length
        return (along - across).max(axis=1) * length - slack, (along + across).min(axis=1) * length + slack

    def scores(self, rows: np.ndarray, other: Block, k: int) -> np.ndarray:
        """Integer products of some of these vectors with vector ``k`` of ``other``."""
        chosen = self.q if len(rows) == len(self.q) else self.q[rows]
        return (chosen @ other.q[k]).astype(np.int64)


def number_type(anchors: pa.Table, rows: pa.Table) -> type:
    """The fastest number type in which all products of the two sides are exact."""
    most = max(anchors.column("norm").to_numpy().max(), 1) * max(rows.column("norm").to_numpy().max(), 1)
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _positives(anchors: Block, rows: Block, k: int, count: int) -> Iterator[tuple[int, int]]:
    """The best rows for an anchor: those that may beat the ones with the best bounds."""
    _, high = rows.bounds(anchors, k)
    high = np.where(rows.ids == anchors.ids[k], -np.inf, high)
    first = np.flatnonzero(high > -np.inf)
    if len(first) > count:
        first = np.argpartition(high, -count)[-count:]
        least = rows.scores(first, anchors, k).min()
        first = np.flatnonzero(high >= least)
    scores = rows.scores(first, anchors, k)
    first, scores = first[rows.ids[first] != anchors.ids[k]], scores[rows.ids[first] != anchors.ids[k]]
    for at in best(scores, rows.ids[first], count):
        yield int(rows.ids[first[at]]), int(scores[at])


def in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str], run: Callable[[pa.Table, pa.Table], pa.Table],
              schema: str, n_anchors: int, n_rows: int) -> DataFrame:
    """Apply ``run`` to every block of anchors with every block of rows that has the same ``keys``."""
    tasks = anchors.sparkSession.sparkContext.defaultParallelism
    a = -(-n_anchors // BLOCK)
    b = max(-(-n_rows // BLOCK), min(tasks, n_rows // LEAST_BLOCK), 1)

    def dealt(side: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        return side.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own))).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    at = [*keys, "anchor_block", "row_block"]
    left = dealt(anchors, max(a, 1), b, ("anchor_block", "row_block")).groupBy(*at)
    right = dealt(rows, b, max(a, 1), ("row_block", "anchor_block")).groupBy(*at)
    empty = pa.table({"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}).cast(
        pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")]))
    names = [c.split()[0] for c in schema.split(", ")]
    return left.cogroup(right).applyInArrow(
        lambda x, y: run(x, y) if x.num_rows and y.num_rows else empty.select(names), schema)


def _table(names: list[str], found: list[tuple]) -> pa.Table:
    columns = zip(*found, strict=True) if found else [[] for _ in names]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})


def _first(found: DataFrame, by: list[str], score: str, row_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
         scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``anchor`` holds; their positives the
    ``positives`` best other rows of the same label.  For each, the best
    ``negatives`` rows of other labels follow whose score is at least ``least``
    and at most ``most`` hundredths of the positive's.
    """
    scratch = Scratch(vectors.sparkSession, "negatives")
    rows = measured(vectors, scratch, scale)
    anchors = rows.filter(anchor)
    n_rows, n_anchors = rows.count(), anchors.count()

    def same_label(x: pa.Table, y: pa.Table) -> pa.Table:
        exact = number_type(x, y)
        a, b = Block.of(x, exact), Block.of(y, exact)
        return _table(["anchor_id", "positive_id", "positive_score"],
                      [(int(a.ids[k]), *p) for k in range(len(a.ids)) for p in _positives(a, b, k, positives)])

    found = in_blocks(anchors, rows, ["label"], same_label, "anchor_id long, positive_id long, positive_score long", n_anchors, n_rows)
    chosen = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    asking = scratch.write(anchors.join(windows, "vec_id"), "positives")

    def other_label(x: pa.Table, y: pa.Table) -> pa.Table:
        exact = number_type(x, y)
        a, b = Block.of(x, exact), Block.of(y, exact)
        out = []
        for k, mine in enumerate(x.column("positives").to_pylist()):
            # The window of each positive, in whole scores; it is empty below zero.
            asked = [(p["positive_id"], s, -(-least * s // 100), most * s // 100) for p in mine if (s := p["positive_score"]) >= 0]
            if not asked:
                continue
            low, high = b.bounds(a, k)
            near = np.flatnonzero((b.labels != a.labels[k]) & (high >= min(w[2] for w in asked)) & (low <= max(w[3] for w in asked)))
            scores, ids = b.scores(near, a, k), b.ids[near]
            for positive, score, bottom, top in asked:
                inside = np.flatnonzero((scores <= top) & (scores >= bottom))
                out += [(int(a.ids[k]), positive, score, int(ids[i]), int(scores[i]))
                        for i in inside[best(scores[inside], ids[inside], negatives)]]
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], out)

    found = in_blocks(asking, rows, [], other_label,
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", n_anchors, n_rows)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
