"""Words of whole batches of texts, as NumPy arrays over the Arrow string buffer.

A word is a longest run of bytes other than space and the control characters 0x09-0x0D.
Splitting and hashing a batch costs a few vector operations, not a Python call per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INV = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Words of ``n_docs`` texts: byte range of each word in ``data``, and each text's slice."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # position of each text's first word; one more entry closes the last text

    @property
    def n_docs(self) -> int:
        return len(self.first) - 1

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), np.diff(self.first))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text of an Arrow string column; a null text has none.

    ``lower`` turns A-Z into a-z first and leaves every other character alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    word = np.empty(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=word[:-1])
    word[-1] = False
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets[:-1]] = True  # a text's first byte never continues the text before it
    begins = word.copy()
    begins[1:] &= ~word[:-1] | opens[1:]
    ends = word[:-1] & (~word[1:] | opens[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to exponent n."""
    while len(_powers[0]) <= n:
        k = len(_powers[0])
        for i, base in enumerate((_BASE, _BASE_INV)):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(base, k, 1 << 64))])
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes have equal hashes wherever they lie."""
    out = np.empty(len(start), np.uint64)
    power, inverse = _power_tables(2 * block)
    at = 0
    while at < len(start):  # exponents count from the first range of a block, to keep the tables small
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + block, "right")))
        size = int(end[to - 1] - base)
        if size > 2 * block:
            power, inverse = _power_tables(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base:base + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        s, e = start[at:to] - base, end[at:to] - base
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = to
    return out


def hash_words(words: Words) -> np.ndarray:
    """64-bit hash of each word."""
    return hash_spans(words.data, words.start, words.end)


def hash_runs(values: np.ndarray, length: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring values; entry i is the run that starts at i."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    f = np.uint64(factor)
    for i in range(length):
        out = out * f + values[i:i + n]
    return mix(out)


def join_words(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in a row with one space after each: the bytes, and each word's byte range in them.

    ``keep`` drops the words where it is False.  The words of one text joined by one space are
    the bytes from its first word's start to its last word's end.
    """
    letters = words.data[~_SPACE[words.data]]
    size = words.end - words.start
    if keep is not None:
        letters = letters[np.repeat(keep, size)]
        size = size[keep]
    end = np.cumsum(size + 1)
    out = np.empty(int(end[-1]) if len(end) else 0, np.uint8)
    gap = np.zeros(len(out), bool)
    gap[end - 1] = True
    out[gap] = 0x20
    out[~gap] = letters
    return out, end - 1 - size, end - 1


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20, max_rows: int = 2000):
    """Cut a batch into runs of rows with a bounded amount of text (one text at least)."""
    texts = batch.column(batch.schema.get_field_index(column))
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0), dtype=np.int64)
    total, at = np.cumsum(sizes), 0
    while at < len(sizes):
        base = total[at] - sizes[at]
        to = int(np.searchsorted(total, base + max_bytes, "right"))
        to = min(max(to, at + 1), at + max_rows)
        yield batch.slice(at, to - at)
        at = to
