"""Find toxic passages and score documents by the best of them.

A word's weight is its log-odds between toxic and clean labelled texts under a
Dirichlet prior, less its uncertainty.  Words share evidence with words of the
same beginning, so inflections not seen in training count too.  A linear scan over a
text finds every maximal scoring segment: a passage that gains nothing by being
cut or extended.  By chance alone, the best segment of a clean text of n words
follows an extreme-value law whose mean grows with log n.  Its location and
scale are fitted on clean texts, which makes passages of short and long texts
comparable, and a logistic step turns the standardised excess into a probability.

The model is fitted on a bounded sample of labelled rows (``most_labelled``), which
also bounds its word forms.  Every text is scanned whole.

Defined cases: a null or empty text has no passage and the lowest score; labels
of unknown documents are ignored; without both labels every text scores 0;
repeated rows are scored alike.  Extra columns of the input pass through
``score`` untouched, but for one named ``score``, which is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.llm import words

#: Lengths of the word beginnings that are weighed beside whole words.
BEGINNINGS = (6, 4)
MOST_LABELLED = 40_000
#: Texts of either label that each form is taken to be in before any is read.
PRIOR = 0.5
#: Standard errors taken off the log-odds, so that rare forms weigh little.
CAUTION = 2.5
#: Added for each word without weight, so that segments end where toxic words thin out.
DRIFT = -0.02
EULER = 0.5772156649
#: Bytes of text that are scanned together.
SLICE = 2 << 20


@dataclass(frozen=True)
class Model:
    """Weights of word forms, the law of clean texts' best segments, and the cut between the classes."""

    weights: dict[str, float]
    location: float = 0.0
    scale: float = 1.0
    cut: float = 1e9

    def probability(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        excess = (best - np.log(np.maximum(n_words, 1)) - self.location) / self.scale
        return np.where(best > 0, 1 / (1 + np.exp(-np.clip(excess - self.cut, -30, 30))), 0.0)


def forms(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a mark no word has."""
    return [word, *[f"{word[:n]}-" for n in BEGINNINGS if len(word) > n]]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Where each text starts, each word's code, and the distinct words."""
    starts, flat = words.split(words.folded(texts, words.ALNUM))
    coded = flat.dictionary_encode()
    return starts, coded.indices.to_numpy(), coded.dictionary.to_pylist()


def segments(at: np.ndarray, gain: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, last, score), in linear time.

    ``at`` and ``gain`` are the places and weights of the words above zero; each
    word between them adds ``drift``.  A segment is kept with the sum before it
    and after it.  A new one joins back to the last segment that starts lower,
    if that one also ends lower; all segments between are swallowed.  Each segment
    links to the last one that starts lower, so none is passed twice.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, 0
    for place, weight in zip(at.tolist(), gain.tolist(), strict=True):
        total += drift * (place - before)
        before = place + 1
        first, low, total = place, total, total + weight
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            (first, _, low, _, back), kept = found[lower], lower
            del found[kept:]
            lower = back
        found.append((first, place, low, total, lower))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _scan(texts: pa.Array, weights: dict[str, float]) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    words.forget()
    starts, codes, distinct = _words(texts)
    own = np.fromiter((max(weights.get(f, 0.0) for f in forms(w)) for w in distinct), float, len(distinct))
    gains = own[codes] if len(codes) else np.zeros(0)
    hits = np.flatnonzero(gains)
    edges = np.searchsorted(hits, starts)
    for k, n in enumerate(np.diff(starts)):
        mine = hits[edges[k]:edges[k + 1]]
        yield int(n), segments(mine - starts[k], gains[mine])


_SEGMENTS = "n_words long, passages array<struct<first:long,last:long,score:double>>"


def passages(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add each text's ``n_words`` and its maximal scoring ``passages`` (word places and score); text is dropped."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", SLICE):
                found = list(_scan(part.column("text"), weights))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in kept], pa.array([n for n, _ in found], pa.int64()),
                     pa.array([[dict(zip(("first", "last", "score"), s, strict=True)) for s in x] for _, x in found],
                              kind)], names=[*[f.name for f in kept], "n_words", "passages"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], _SEGMENTS])
    return docs.mapInArrow(run, schema)


def form_counts(labelled: DataFrame) -> DataFrame:
    """(form, toxic, clean): texts of either label in (text, toxic) rows that each word form is in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", SLICE):
                words.forget()
                starts, codes, distinct = _words(part.column("text"))
                label = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
                text = np.repeat(np.arange(len(label)), np.diff(starts))
                for form in (lambda w: w, *[lambda w, n=n: f"{w[:n]}-" if len(w) > n else None for n in BEGINNINGS]):
                    own = pa.array(map(form, distinct), pa.string()).dictionary_encode()
                    size = len(own.dictionary)
                    code = pc.fill_null(own.indices, size).to_numpy()[codes]
                    pairs = np.unique(text[code < size] * np.int64(size) + code[code < size]) if size else np.zeros(0, int)
                    toxic = label[pairs // max(size, 1)]
                    yield pa.RecordBatch.from_arrays(
                        [own.dictionary, *[pa.array(np.bincount(pairs[x] % max(size, 1), minlength=size), pa.int64())
                                           for x in (toxic, ~toxic)]], names=["form", "toxic", "clean"])

    return labelled.select("text", "toxic").mapInArrow(run, "form string, toxic long, clean long").groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def form_weights(labelled: DataFrame) -> dict[str, float]:
    """Cautious log-odds of the forms that lean to toxic texts."""
    texts = {bool(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return {}
    toxic, clean = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(toxic / (texts[True] + PRIOR)) - F.log(clean / (texts[False] + PRIOR))
    weight = odds - CAUTION * F.sqrt(1 / toxic + 1 / clean)
    rows = form_counts(labelled).select("form", weight.alias("weight")).filter("weight > 0.5").collect()
    return {r["form"]: float(r["weight"]) for r in rows}


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Model:
    """Learn weights and calibration from (doc_id, toxic) rows of ``labels``.

    At most ``most_labelled`` labels are used, chosen by the hash of their id, so
    that the sample is small enough to meet the texts without moving them.  Of
    equal texts one is read, so that copies don't pass for evidence.
    """
    sample = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    single = docs.select("doc_id", F.xxhash64("text").alias("h")).join(F.broadcast(sample), "doc_id").groupBy("h").agg(
        F.min_by("toxic", "doc_id").alias("toxic"), F.min("doc_id").alias("doc_id")).drop("h")
    known = docs.select("doc_id", "text").join(F.broadcast(single), "doc_id").select("text", "toxic")
    weights = form_weights(known)
    if not weights:
        return Model({})
    best = F.coalesce(F.array_max("passages.score"), F.lit(0.0))
    seen = passages(known, weights).select("toxic", best.alias("best"), F.greatest("n_words", F.lit(1)).alias("n"))
    bins = seen.select("toxic", F.round(F.col("best") - F.log("n"), 1).alias("excess")).groupBy("toxic", "excess").count()
    rows = bins.collect()  # one row per tenth of a unit
    clean = np.array([(r["excess"], r["count"]) for r in rows if not r["toxic"]] or [(0.0, 1)])
    mean = np.average(clean[:, 0], weights=clean[:, 1])
    scale = max(0.3, np.sqrt(np.average((clean[:, 0] - mean) ** 2, weights=clean[:, 1]) * 6) / np.pi)
    location = mean - EULER * scale
    points = sorted(((r["excess"] - location) / scale, bool(r["toxic"]), r["count"]) for r in rows)
    return Model(weights, float(location), float(scale), _cut(points))


def _cut(points: list[tuple[float, bool, int]]) -> float:
    """The excess that splits the labels with the fewest errors, midway between its neighbours."""
    below, wrong, best, at = float("-inf"), sum(n for _, toxic, n in points if not toxic), None, 0.0
    for excess, toxic, n in [*points, (points[-1][0] + 1, True, 0)]:
        if excess > below and (best is None or wrong < best):
            best, at = wrong, (excess + (below if below > float("-inf") else excess)) / 2
        wrong += n if toxic else -n
        below = excess
    return float(at)


def probability(text: Column, model: Model) -> Column:
    """The probability that a text is toxic.  Only the texts go to Python, and only numbers come back."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in words.slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", SLICE):
            found = [(n, max((s for _, _, s in x), default=0.0)) for n, x in _scan(part.column("text"), model.weights)]
            n, best = np.array(found).T
            out.append(model.probability(best, n))
        return pa.array(np.concatenate(out))

    return run(text)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, to the columns of ``docs``."""
    return docs.withColumn("score", probability(F.col("text"), model))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each of ``documents``, with a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
