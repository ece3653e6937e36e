"""Whole texts as numpy arrays of words, hashes and word n-grams.

Arrow hands a batch of texts over as one byte buffer with row offsets.  The
functions here find the words of that buffer and hash them in a few vectorised
passes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_A, _B, _C = U64(0x9E3779B97F4A7C15), U64(0xD6E8FEB86659FD93), U64(0xFF51AFD7ED558CCD)
_LANE = np.array([(1 << 8 * k) - 1 for k in range(9)], U64)

#: Byte tables for :func:`split_words`: the text as it is, and folded text, in
#: which A-Z are lower case and ASCII punctuation counts as a space.
PLAIN = np.arange(256, dtype=np.uint8)
FOLDED = np.array([ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else 32 if c < 128 else c
                   for c in range(256)], np.uint8)
_SPACE = np.isin(PLAIN, [9, 10, 11, 12, 13, 32])


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data``, and ``first[d]:first[d+1]``
    as the words of row ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends;
    null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one
    longer text; working memory then follows the longest text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def split_words(texts: pa.Array, table: np.ndarray = PLAIN) -> Words:
    """Words are runs of bytes other than ASCII white space."""
    data, at = text_bytes(texts)
    if table is not PLAIN:
        data = table[data]
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[1:-1]  # a word never reaches into the next row
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at))


def mix(h: np.ndarray) -> np.ndarray:
    h = h * _B
    h ^= h >> U64(32)
    h *= _C
    h ^= h >> U64(29)
    return h


def lanes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    eight, size = lanes(data), ends - starts
    h = mix((eight[starts] & _LANE[np.minimum(size, 8)]) ^ (size.astype(U64) * _A))
    more, done = np.flatnonzero(size > 8), 8
    while len(more):
        part = eight[starts[more] + done] & _LANE[np.minimum(size[more] - done, 8)]
        h[more] = mix((h[more] + _A) ^ part)
        done += 8
        more = more[size[more] > done]
    return h


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive hashes, rows not regarded."""
    size = max(0, len(hashes) - n + 1)
    h = hashes[:size].copy()
    for k in range(1, n):
        h *= _A
        h += hashes[k:k + size]
    return mix(h)


def whole(first: np.ndarray, n: int) -> np.ndarray:
    """For each start of ``n`` consecutive words: whether one row holds them all."""
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    size = max(0, len(end) - n + 1)
    return np.arange(size) + n <= end[:size]


def as_long(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))
