"""Words of whole texts as arrays of 64-bit ids.

The operators that compare runs of words (windows, shingles, test passages)
share this step. It works on the UTF-8 bytes of a chunk of texts at once, so
a word costs a few nanoseconds and no Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
#: Byte maps for ``split_words``: A-Z to a-z, and the same with every ASCII
#: byte that is neither a letter nor a digit turned into a space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LOWER_ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_CHUNK_BYTES = 4 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """``ids`` of all words; row r holds words ``offsets[r]`` to ``offsets[r + 1]``.

    Word i is written in ``data`` from byte ``begin[i]``, ``length[i]`` bytes long.
    """

    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    begin: np.ndarray
    length: np.ndarray

    def run_hashes(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``length`` words that start at each word (of any row)."""
        return run_hashes(self.ids, length, seed)

    def starts(self, length: int) -> np.ndarray:
        """Words at which a run of ``length`` words of one row starts."""
        left = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self.ids))
        return np.flatnonzero(left >= length)


def run_hashes(ids: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive ids; one entry per start."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    factor = np.uint64((0xD6E8FEB86659FD93 + 2 * seed * 0x5851F42D4C957F2D) % (1 << 64) | 1)
    h = np.full(n, (length + (seed << 32)) & ((1 << 64) - 1), dtype=np.uint64)
    for k in range(length):
        h *= factor
        h += ids[k:k + n]
    return mix(h)


def split_words(texts: list[bytes | None], table: bytes | None = None) -> Words:
    """Words between ASCII white space of each text, after mapping bytes by ``table``.

    A null text has no words. Ids are equal for equal words; different words
    get different ids but for a chance of 2^-64 per pair (none up to 8 bytes
    of equal length).
    """
    joined = b" " + b" ".join(t or b"" for t in texts) + b" " * 16
    if table is not None:
        joined = joined.translate(table)
    data = np.frombuffer(joined, dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, end = edges[0::2], edges[1::2]
    row_start = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
    return Words(_word_ids(joined, begin, end - begin), np.searchsorted(begin, row_start), data, begin, end - begin)


def _word_ids(joined: bytes, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    eight = np.ndarray(len(joined) - 7, dtype="<u8", buffer=joined, strides=(1,))
    h = mix(mix(eight[begin] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64))
    at, longer = 8, np.flatnonzero(length > 8)
    while len(longer):
        left = np.minimum(length[longer] - at, 8)
        h[longer] = mix(h[longer] * np.uint64(3) + mix(eight[begin[longer] + at] & _KEEP[left]))
        at += 8
        longer = longer[length[longer] > at]
    return h


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                limit: int = _CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text (one row at least)."""
    texts = batch.column(column).cast(pa.binary()).to_pylist()
    first, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t or b"")
        if i > first and size + n > limit:
            yield batch.slice(first, i - first), texts[first:i]
            first, size = i, 0
        size += n
    if first < len(texts):
        yield batch.slice(first), texts[first:]
