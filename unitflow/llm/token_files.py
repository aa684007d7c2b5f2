"""Token ids of a corpus as ORC files, in document order.

Texts become integer id lists, each closed by an end id, and are written in
ascending document order.  ORC stores the ids as run-length encoded integers in
stripes; a row index and a Bloom filter on the document id let a reader skip
stripes, and several readers can take the stripes of one file in parallel.

Defined cases: a null or empty text is the end id alone; rows of a null id come
first; repeated rows are written as often as they occur; an empty table gives an
empty table.  Extra columns of the input are not written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitflow.llm import words
from unitflow.session import Scratch

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


#: Letters and digits, and the stops that end a word.
_WORD_BYTE = words.ALNUM != 32
_WORD_BYTE[128:] = False
_STOP = np.isin(np.arange(256), list(b".,"))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _apart(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Put a space before a single stop that ends a word, which the tokenizer
    splits off anyway: "word." and "word" then share an entry."""
    _, offsets, data = texts.buffers()
    if data is None or len(data) < 3:
        return texts
    at, text = np.frombuffer(offsets, np.int64)[:len(texts) + 1], np.frombuffer(data, np.uint8)
    stops = 1 + np.flatnonzero(_STOP[text[1:-1]] & _WORD_BYTE[text[:-2]] & _SPACE[text[2:]])
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(at + np.searchsorted(stops, at)), pa.py_buffer(np.insert(text, stops, 32)))


class WordEncoder:
    """Encodes whole texts, each distinct word once.

    The tokenizer lower-cases, drops white space and never joins letters across
    it, so a text's ids are its words' ids in order.  Words seen before come from
    a table that starts anew after ``most_words`` words, which bounds its memory.
    """

    def __init__(self, path: str, end_id: int = END_ID, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id, self.most_words = Tokenizer.from_file(path), end_id, most_words
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _keep(self, new: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def _learn(self, new: list[str]) -> None:
        """Encode new words: those of letters alone in one go, as each of them
        ends with the one token that closes a word; the others one by one."""
        plain = [w for w in new if w.isalpha()]
        if plain:
            runs = self._ids([" ".join(plain[k:k + 200]) for k in range(0, len(plain), 200)])
            ids = np.fromiter((i for run in runs for i in run), np.int64)
            ends = 1 + np.flatnonzero(self.closes[ids])
            if len(ends) == len(plain) and ends[-1] == len(ids):
                self._keep(plain, ids, np.diff(ends, prepend=0))
                new = [w for w in new if not w.isalpha()]
        if new:
            each = self._ids(new)
            self._keep(new, np.fromiter((i for ids in each for i in ids), np.int64),
                       np.fromiter(map(len, each), np.int64, len(each)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, followed by the end id."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are told apart by case
            texts = _apart(words.folded(texts))
        starts, flat = words.split(texts)
        coded = flat.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > self.most_words:
            self._reset()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        first, length = self.starts[at], self.starts[at + 1] - self.starts[at]
        begins = np.concatenate([[0], np.cumsum(length)])
        flat_ids = self.ids[np.arange(begins[-1]) + np.repeat(first - begins[:-1], length)]
        ends = begins[starts[1:]]
        out = np.insert(flat_ids, ends, np.int32(self.end_id))
        offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out, pa.int32()))


def encoder(path: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, so its tasks share the words seen."""
    return words.kept(("words", path, end_id), lambda: WordEncoder(path, end_id))


def encode(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", 2 << 20):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), encoder(tokenizer, end_id).encode(part.column("text"))],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, ids array<int>")


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, stripe_mb: int = 16) -> None:
    """Encode ``docs`` and write them as ORC in ascending document order.

    ``place`` orders all rows: the file's number in its high bits, the row's
    number in the file below.  The text's hash splits a very frequent id.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.xxhash64("text"))
    rows = encode(ordered.sortWithinPartitions("doc_id", F.xxhash64("text")), tokenizer, end_id)
    (rows.withColumn("place", F.monotonically_increasing_id())
     .write.option("orc.stripe.size", stripe_mb << 20).option("orc.compress", "zstd")
     .option("orc.row.index.stride", 1000).option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .orc(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, place, ids) as written; filters on doc_id skip stripes."""
    return spark.read.schema("doc_id long, ids array<int>, place long").orc(path)


def index(spark: SparkSession, path: str, scratch: Scratch | None = None) -> DataFrame:
    """Where each document lies in the whole id stream: (doc_id, start, n_tokens, ids_crc32).

    Each file's rows are summed on their own; only one total per file is
    brought into order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("place"), pa.array(np.diff(at), pa.int64()),
                 pa.array(crc, pa.int64())], names=["doc_id", "place", "n_tokens", "ids_crc32"])

    rows = read(spark, path).select("doc_id", "place", "ids").mapInArrow(
        digest, "doc_id long, place long, n_tokens long, ids_crc32 long")
    rows = (scratch or Scratch(spark, "tokens")).write(
        rows.withColumn("file", F.shiftright("place", 33)), "lengths")
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("own", F.coalesce(F.sum("n_tokens").over(own), F.lit(0))).join(offsets, "file").select(
        "doc_id", (F.col("offset") + F.col("own")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode ``documents``, write them as token files, and index what was written."""
    return encode_table(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)


def encode_table(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the checkpoint folder and index them."""
    scratch = Scratch(spark, "tokens")
    path = scratch.path("ids")
    write(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return index(spark, path, scratch)
