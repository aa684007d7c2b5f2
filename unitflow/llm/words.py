"""Words of whole Arrow batches as 64-bit hashes, without a Python loop over words.

The operators that need word sequences (shingles, fingerprints, log-odds) read
texts in Arrow batches.  A batch's texts share one byte buffer, so folding case
and blanking punctuation is one table look-up over that buffer, splitting is one
Arrow kernel, and word hashes come from running sums over the same buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What this Python worker keeps from task to task: one thing at most.
_KEPT: dict[Hashable, Any] = {}
_ASCII = np.arange(256, dtype=np.uint8)
#: A-Z become a-z; every other byte stays.
LOWER = np.where((_ASCII >= 65) & (_ASCII <= 90), _ASCII + 32, _ASCII).astype(np.uint8)
#: As LOWER, and every ASCII character but letters and digits becomes a space.
ALNUM = np.where(
    (LOWER >= 128) | ((LOWER >= 48) & (LOWER <= 57)) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32
).astype(np.uint8)


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gave for this key in an earlier task of the same worker, or now."""
    if key not in _KEPT:
        forget()
        _KEPT[key] = make()
    return _KEPT[key]


def forget() -> None:
    """Free what an earlier operator kept, as workers live on when it is done."""
    if _KEPT:
        _KEPT.clear()
        pa.default_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``most_bytes`` of text (one row at least).

    What a slice needed goes back to the system after it: workers wait for their next task with little memory.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, len(sizes)], strict=True):
        if b > a:
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()


def folded(texts: pa.Array, table: np.ndarray = LOWER) -> pa.Array:
    """The texts with each byte mapped through ``table``; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    first = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    mapped = table[np.frombuffer(data, np.uint8)[first[0]:first[-1]]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(first - first[0]), pa.py_buffer(mapped))


def split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: where each text's words start (one more
    entry than texts), and all words in order."""
    lists = pc.ascii_split_whitespace(texts)
    flat, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0] if len(starts) else np.zeros(1, np.int64)
    full = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not full.all():  # white space at either end leaves an empty word
        kept = np.concatenate([[0], np.cumsum(full)])
        starts, flat = kept[starts], flat.filter(pa.array(full))
    return starts, flat


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 20
_UP, _DOWN = _powers(_BASE, _STEP), _powers(pow(_BASE, -1, 1 << 64), _STEP)


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, from running sums
    over the shared buffer, so the cost is per byte and not per Python object."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = pa.concat_arrays([words.cast(pa.large_string())])
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    if at[-1] - at[0] > _STEP and len(words) > 1:
        half = len(words) // 2
        return np.concatenate([hashes(words.slice(0, half)), hashes(words.slice(half))])
    text = np.frombuffer(data, np.uint8)[at[0]:at[-1]].astype(np.uint64) + np.uint64(1)
    at = at - at[0]
    up, down = (_UP, _DOWN) if len(text) < _STEP else (
        _powers(_BASE, len(text) + 1), _powers(pow(_BASE, -1, 1 << 64), len(text) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * up[:len(text)], dtype=np.uint64)])
    return mix((sums[at[1:]] - sums[at[:-1]]) * down[at[:-1]])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(starts: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of each text, in order, with their starts.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(starts)
    many = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(many)])
    at = np.arange(out[-1]) + np.repeat(starts[:-1] - out[:-1], many)
    length = np.repeat(np.minimum(counts, n), many)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    with np.errstate(over="ignore"):
        for k in range(n):
            total = mix(total + np.uint64(0x9E3779B97F4A7C15) + np.where(length > k, padded[at + k], np.uint64(0)))
    return out, total
