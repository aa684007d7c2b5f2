"""Align the tokens of two tokenizers over the same text.

One tokenizer (A) is byte-level, the other (B) has pieces with byte fallback.
Both cut the same bytes, so their tokens are compared by where they end: a
dictionary from end to token index is made for A, and the ends of B that it holds
are common.  Common ends cut both id lists into groups, and the two tokens that end
together at a group's end are linked.  How often each pair of ids is linked in the
whole corpus shows which token of A stands for a token of B.

Neither tokenizer joins characters across a space that follows a word, so texts
are encoded in units that begin at such spaces, each distinct unit once.  Units
are told apart by a 64-bit hash: among ten million of them, two share one with a
chance of about three in a million.

The table of pairs is bounded by the two vocabularies, not by the corpus: of two
tokens that end together one is the end of the other, so there are fewer pairs
than bytes in both vocabularies.  It may therefore go to every task.

Defined cases: a null or empty text has no tokens, nor has one whose tokens do
not give back its bytes; repeated rows count as often as they occur; an empty
table gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.llm import words
from unitflow.session import Scratch

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct units that a task remembers before it starts anew.
MOST_UNITS = 400_000
#: Units that are encoded in one call.
RUN = 100
#: Documents whose links are looked up together.
ROWS = 500
#: Bytes of text that are aligned together.
SLICE = 512 << 10

#: Last bytes of characters that count as white space beyond ASCII, and the bytes before those.
_WIDE_SPACE = np.isin(np.arange(256), [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])
_BEFORE_WIDE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def byte_level_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def with_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins in a buffer of all of them, a space before each, and that buffer.  Null and empty texts stay empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    full = np.diff(at) > 0
    return at + np.concatenate([[0], np.cumsum(full)]), np.insert(data, at[:-1][full], 32)


def unit_starts(starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where units begin: each text, and each space after a character that is no
    white space, unless it is the text's last."""
    if not len(data):
        return np.zeros(0, np.int64)
    before, ahead = np.roll(data, 1), np.roll(data, 2)
    visible = (before > 32) & ~(_WIDE_SPACE[before] & _BEFORE_WIDE[ahead])
    opens = (data == 32) & visible
    opens[starts[1:][np.diff(starts) > 0] - 1] = False
    opens[starts[:-1][np.diff(starts) > 0]] = True
    return np.flatnonzero(opens)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """The array, or one twice as long where ``size`` does not fit: few large moves leave few gaps in memory."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


class Side:
    """Ids of one tokenizer for the units seen so far, with each id's bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.lengths = tokens, np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.ids, self.starts, self.count = np.zeros(1 << 20, np.int32), np.zeros(1 << 18, np.int64), 0

    def gives(self, ids: list[int], unit: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == unit

    def add(self, new: list[list[int]]) -> None:
        flat = np.fromiter((i for ids in new for i in ids), np.int32)
        ends = self.starts[self.count] + np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        self.ids = _with_room(self.ids, int(ends[-1]))
        self.ids[self.starts[self.count]:ends[-1]] = flat
        self.starts = _with_room(self.starts, self.count + len(new) + 1)
        self.starts[self.count + 1:self.count + len(new) + 1] = ends
        self.count += len(new)

    def gather(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given units in a row, and where each unit's begin."""
        first, size = self.starts[units], self.starts[units + 1] - self.starts[units]
        begins = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.arange(begins[-1]) + np.repeat(first - begins[:-1], size)], begins


class PairEncoder:
    """Encodes texts with both tokenizers, each distinct unit once."""

    def __init__(self, byte_file: str, piece_file: str, most_units: int = MOST_UNITS):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        letters, vocabulary = byte_level_letters(), self.a.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(letters.get(c, 0) for c in token)
        pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.most_units = most_units
        self.sides = [Side(tokens), Side(pieces)]
        self._reset()

    def _reset(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.broken = np.zeros(0, bool)
        for side in self.sides:
            side.count = 0

    def _byte_ids(self, units: list[str]) -> list[list[int]]:
        """A's ids of each unit: of many units in a row, cut where each unit's bytes end."""
        out = []
        runs = [units[k:k + RUN] for k in range(0, len(units), RUN)]
        for run, found in zip(runs, self.a.encode_batch_fast(["".join(r) for r in runs], add_special_tokens=False), strict=True):
            ids = found.ids
            ends = np.cumsum(self.sides[0].lengths[ids])
            cut = 1 + np.searchsorted(ends, np.cumsum([len(u.encode()) for u in run]))
            out += [ids[x:y] for x, y in zip([0, *cut.tolist()], cut.tolist(), strict=False)]
        return out

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        ids = self._byte_ids(units), self.b.encode([u[1:] for u in units], num_threads=1)
        same = [all(side.gives(x, u.encode()) for side, x in zip(self.sides, pair, strict=True))
                for u, pair in zip(units, zip(*ids, strict=True), strict=True)]
        places = np.concatenate([self.places, len(self.broken) + np.arange(len(units))])
        for side, new in zip(self.sides, ids, strict=True):
            side.add(new)
        self.broken = np.concatenate([self.broken, ~np.array(same, bool)])
        order = np.argsort(merged := np.concatenate([self.keys, keys]), kind="stable")
        self.keys, self.places = merged[order], places[order]

    def units(self, starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each unit begins in the buffer, and its number among the units known."""
        begins = unit_starts(starts, data)
        flat = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int64)), pa.py_buffer(data))
        keys, first, own = np.unique(words.hashes(flat), return_index=True, return_inverse=True)
        if len(self.keys) > self.most_units:
            self._reset()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == keys[at < len(self.keys)]
        if not known.all():
            self._learn(keys[~known], flat.take(pa.array(first[~known])).to_pylist())
        return begins, self.places[np.searchsorted(self.keys, keys)][own]


def common_ends(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of A and of B that end together, given where the tokens of each end."""
    index_of_end = np.full(size + 1, -1, np.int64)
    index_of_end[a] = np.arange(len(a))
    met = index_of_end[b]
    return met[met >= 0], np.flatnonzero(met >= 0)


def _group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """All groups in a row as text, "a1,a2|b1;a3|b2", and where each group's text ends.

    ``closes`` marks the groups after which no semicolon follows.
    """
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    ids, signs = np.empty(len(a) + len(b), np.int32), np.zeros(len(a) + len(b), np.int8)
    ids[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = a
    ids[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = b
    ends = last_a + last_b + 1
    signs[ends - size_b] = 1
    signs[ends] = np.where(closes, 3, 2)
    sign = pa.array([",", "|", ";", ""]).take(pa.array(signs))
    joined = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), sign, "").cast(pa.large_string())
    _, offsets, data = joined.buffers()
    return np.frombuffer(offsets, np.int64)[1:len(ids) + 1][ends], memoryview(data or b"")


def encoder(byte_file: str, piece_file: str) -> PairEncoder:
    """One pair of tokenizers per Python worker, so its tasks share the units seen."""
    return words.kept(("units", byte_file, piece_file), lambda: PairEncoder(byte_file, piece_file))


def aligned(texts: pa.Array, pair: PairEncoder) -> dict[str, pa.Array]:
    """Per text: numbers of tokens and groups, the groups' digest, and its links as (A id, B id) in one number each."""
    starts, data = with_space(texts)
    begins, units = pair.units(starts, data)
    text = np.searchsorted(starts, begins, side="right") - 1
    lost = np.zeros(len(texts), bool)
    lost[text[pair.broken[units]]] = True
    units, text = units[~lost[text]], text[~lost[text]]
    unit_edges = np.searchsorted(text, np.arange(len(texts) + 1))
    (a, first_a), (b, first_b) = (side.gather(units) for side in pair.sides)
    end_a, end_b = (np.cumsum(side.lengths[x]) for side, x in zip(pair.sides, (a, b), strict=True))
    last_a, last_b = common_ends(end_a, end_b, int(end_a[-1]) if len(end_a) else 0)
    token_edges = first_a[unit_edges]
    groups = np.searchsorted(last_a, token_edges)  # no group spans two texts
    closes = np.zeros(len(last_a), bool)
    closes[groups[1:][np.diff(groups) > 0] - 1] = True
    ends, joined = _group_texts(a, b, last_a, last_b, closes)
    at = np.concatenate([[0], ends])[groups].tolist()
    digests = [hashlib.sha256(joined[x:y]).hexdigest() if y > x else "" for x, y in zip(at[:-1], at[1:], strict=True)]
    links = a[last_a].astype(np.int64) << 32 | b[last_b]
    return {"n_a": pa.array(np.diff(token_edges)), "n_b": pa.array(np.diff(first_b[unit_edges])), "n_groups": pa.array(np.diff(groups)),
            "groups_sha256": pa.array(digests, pa.string()), "links": pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), pa.array(links))}


def align(docs: DataFrame, byte_file: str, piece_file: str, scratch: Scratch) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, links) of each document, written as a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", SLICE):
                found = aligned(part.column("text"), encoder(byte_file, piece_file))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.values()], names=["doc_id", *found])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>")
    target = scratch.path("aligned")
    # Few pairs make up most links, so a large dictionary stores each in about two bytes.
    rows.write.option("parquet.dictionary.page.size", 8 << 20).option("compression", "zstd").parquet(target)
    return docs.sparkSession.read.parquet(target)


def link_counts(aligned_docs: DataFrame) -> DataFrame:
    """(link, n): how often each pair of ids is linked in all documents."""
    return aligned_docs.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def with_counts(aligned_docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum``: links whose pair is the most frequent of its B id, and the sum of all links' counts."""
    table = counts.orderBy("link").toArrow()
    link, n = (table.column(c).to_numpy() for c in ("link", "n"))
    own = link & 0xFFFFFFFF
    most = np.zeros(int(own.max()) + 1 if len(own) else 1, np.int64)
    np.maximum.at(most, own, n)
    best = n == most[own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words.forget()
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            lists = batch.column("links")
            at = np.searchsorted(link, lists.flatten().to_numpy())
            edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, n)]
            names = [c for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(np.diff(edges), pa.int64()), *[pa.array(np.diff(s[edges])) for s in sums]],
                names=[*names, "n_links", "n_best", "count_sum"])

    return aligned_docs.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                        "n_links long, n_best long, count_sum long")


def align_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each of ``documents``.

    ``folder`` holds the tokenizers' files; by default it is what TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = align(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE), Scratch(spark, "aligned"))
    return with_counts(found, link_counts(found)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
