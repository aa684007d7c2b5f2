"""Score the quality of documents by attention over their passages.

A document is a bag of passages with one label for all of them.  Each passage is
encoded by the kinds of characters that follow each other in it, its words (hashed
into buckets) and how often it repeats them.  A small network turns that into a
hidden vector, and a gated attention, learned from document labels alone, weighs
the passages: a few bad ones can decide about a long text.  The weighted sum of
hidden vectors gives the score.

The network is fitted on a bounded sample of labelled documents (``most_labelled``)
and, of each, on at most ``most_passages`` passages spread evenly over the text.
Every text is scored over all its passages.

Defined cases: a null or empty text is one empty passage; labels of unknown
documents are ignored; without both labels every text scores 0.5; repeated rows
are scored alike; an empty table gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.llm import words

PASSAGE_BYTES = 320
MOST_LABELLED = 6000
MOST_PASSAGES = 32
BUCKETS = 96
HIDDEN, GATES = 24, 12
ROUNDS, BATCH, RATE, DECAY = 24, 64, 0.01, 1e-4


def _kinds() -> np.ndarray:
    """Eight kinds of bytes: blank, line end, lower case, upper case, digit, stop, other sign, beyond ASCII."""
    kind = np.full(256, 6, np.uint8)
    kind[[32, 9]], kind[[10, 13]] = 0, 1
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 2, 3, 4, 7
    kind[list(b".,;:'-")] = 5
    return kind


KIND = _kinds()
FEATURES = 64 + BUCKETS + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's passages begin (one more entry than texts), and the features of all passages."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-np.diff(at) // PASSAGE_BYTES)))])
    n = int(first[-1])
    out = np.zeros((n, FEATURES), np.float32)
    if not len(data):
        return first, out
    own = np.repeat(first[:-1], np.diff(at)) + (np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))) // PASSAGE_BYTES
    kind = KIND[data]
    inside = own[1:] == own[:-1]
    pairs = np.bincount((own[1:] * 64 + kind[:-1] * np.int64(8) + kind[1:])[inside], minlength=n * 64).reshape(n, 64)
    out[:, :64] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))

    _, flat = words.split(texts)
    blank = np.isin(data, (9, 10, 11, 12, 13, 32))
    opens = ~blank
    opens[1:] &= blank[:-1]
    opens[at[:-1][np.diff(at) > 0]] = ~blank[at[:-1][np.diff(at) > 0]]
    word, owner = words.hashes(flat), own[opens]
    count = np.bincount(owner, minlength=n)
    most = np.maximum(count, 1)
    buckets = np.bincount(owner * BUCKETS + (word % np.uint64(BUCKETS)).astype(np.int64), minlength=n * BUCKETS).reshape(n, BUCKETS)
    out[:, 64:64 + BUCKETS] = np.sqrt(buckets / most[:, None])
    again = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((word, owner))
    same = (word[order][1:] == word[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out[:, -4] = np.log1p(count) / 5
    out[:, -3] = np.bincount(owner[1:][again], minlength=n) / most
    out[:, -2] = np.bincount(owner[order][1:][same], minlength=n) / most
    out[:, -1] = np.bincount(own[~blank], minlength=n) / most / 20
    return first, out


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Gated attention over passages: encoder, the two gates, attention and score weights."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int) -> Model:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "content": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
                  "attend": (GATES,), "score": (HIDDEN,), "base": (1,)}
        return cls({k: (draw.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "base") else np.zeros(s)).astype(np.float32)
                    for k, s in shapes.items()})

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Hidden vectors, both gates, attention and the bags' sums and scores."""
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(hidden @ w["content"]), _squash(hidden @ w["gate"])
        worth = np.exp(np.clip((content * gate) @ w["attend"], -30, 30))
        attention = worth / np.repeat(np.add.reduceat(worth, first[:-1]), np.diff(first))
        bag = np.add.reduceat(attention[:, None] * hidden, first[:-1], axis=0)
        return {"hidden": hidden, "content": content, "gate": gate, "attention": attention, "bag": bag, "score": bag @ w["score"] + w["base"]}

    def gradient(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the bags."""
        w, s = self.weights, self.forward(x, first)
        hidden, content, gate, attention = s["hidden"], s["content"], s["gate"], s["attention"]
        miss = ((_squash(s["score"]) - label) / len(label)).astype(np.float32)
        to_bag = np.repeat(miss, np.diff(first))[:, None] * w["score"]
        pull = (hidden * to_bag).sum(axis=1)
        worth = attention * (pull - np.repeat(np.add.reduceat(attention * pull, first[:-1]), np.diff(first)))
        both = worth[:, None] * w["attend"]
        to_content, to_gate = both * gate * (1 - content**2), both * content * gate * (1 - gate)
        to_hidden = (attention[:, None] * to_bag + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - hidden**2)
        return {"encode": x.T @ to_hidden, "shift": to_hidden.sum(axis=0), "content": hidden.T @ to_content, "gate": hidden.T @ to_gate,
                "attend": (content * gate).T @ worth, "score": s["bag"].T @ miss, "base": miss.sum(keepdims=True)}

    def probability(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(first) - 1, 0.5)
        return _squash(self.forward(x, first)["score"]).astype(np.float64)


def train(bags: list[np.ndarray], label: np.ndarray, seed: int = 7) -> Model:
    """Fit a model to bags of passages by Adam over shuffled batches, at a rate that falls to zero."""
    model, draw = Model.fresh(seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    steps = ROUNDS * -(-len(bags) // BATCH)
    step = 0
    for _ in range(ROUNDS):
        order = draw.permutation(len(bags))
        for k in range(0, len(order), BATCH):
            step += 1
            chosen = order[k:k + BATCH]
            first = np.cumsum([0, *(len(bags[i]) for i in chosen)])
            slope = model.gradient(np.concatenate([bags[i] for i in chosen]), first, label[chosen])
            for name, weight in model.weights.items():
                g = slope[name] + DECAY * weight
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                rate = RATE * (1 - step / (steps + 1)) / (1 - 0.9**step)
                weight -= (rate * mean[name] / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def labelled_bags(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, most_passages: int = MOST_PASSAGES) -> DataFrame:
    """(doc_id, label, passages): features of a bounded sample of labelled documents, one of each text."""
    sample = labels.filter("doc_id is not null and quality is not null").select("doc_id", F.col("quality").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", 2 << 20):
                first, x = passages(part.column("text"))
                kept = [np.unique(np.linspace(a, b - 1, min(b - a, most_passages)).astype(np.int64))
                        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), part.column("h"), pa.array([x[k].tobytes() for k in kept], pa.binary())],
                    names=["doc_id", "label", "h", "passages"])

    rows = known.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), F.xxhash64("text").alias("h"), "text").mapInArrow(
        run, "doc_id long, label int, h long, passages binary")
    return rows.groupBy("h").agg(F.min(F.struct("doc_id", "label", "passages")).alias("r")).select("r.*")


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, most_passages: int = MOST_PASSAGES) -> Model:
    """Learn from (doc_id, quality) rows of ``labels``."""
    rows = labelled_bags(docs, labels, most_labelled, most_passages).toArrow().sort_by("doc_id")
    label = rows.column("label").to_numpy().astype(np.float32)
    if len(np.unique(label)) < 2:
        return Model()
    return train([np.frombuffer(p.as_buffer(), np.float32).reshape(-1, FEATURES) for p in rows.column("passages")], label)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): the probability that each document is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", 2 << 20):
                first, x = passages(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.probability(x, first))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each of ``documents``, with a model that has not seen the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
