"""A bitmap that tells which hashed items may occur more than once.

Each partition sends its items as sorted places of ``SLICES`` slices of the
hash range: gaps of about 20 bits each, and one bit for those it holds twice
or more. A slice is counted as a whole, by 40 bits of the hash, so two
different items among ten billion are taken for one with a chance of about one in a hundred.
Only items counted at least twice then mark the bitmap, two bits each, and
those counted ``COMMON`` times a much smaller one. How many different items there are
does therefore not fill the bitmap; repeated ones alone do.

Every truly repeated item is found. Some single ones pass too, about one in ten when
there are a fifth as many repeated items as bits, and more beyond. The result never
depends on that: users of the sketch group what passes exactly.

The bitmap has a fixed size, ``1 << LOG_BITS`` bits (64 MB) and an eighth of it for common items, whatever the
input, which is what makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

LOG_BITS = 29
#: Count from which an item is called common.
COMMON = 8
_LOG_COMMON = 3
_LOG_SLICES = 9
SLICES = 1 << _LOG_SLICES
_LOG_PLACES = 31
_FLUSH = 1_000_000
_FACTOR, _SECOND_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint32(0x85EBCA6B)
_SLICE_SCHEMA = pa.schema([("slice", pa.int32()), ("n", pa.int32()), ("gaps", pa.binary()), ("twice", pa.binary())])

Hashes = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


def _spots(place: np.ndarray, log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of places inside a slice of ``1 << log_size`` bits."""
    return place >> np.uint32(_LOG_PLACES - log_size), place * _SECOND_FACTOR >> np.uint32(32 - log_size)


def _test(bits: np.ndarray, h: np.ndarray, spots: int) -> np.ndarray:
    key = h * _FACTOR
    log_size = len(bits).bit_length() + 2 - _LOG_SLICES
    start = (key >> np.uint64(64 - _LOG_SLICES)).astype(np.uint32) << np.uint32(log_size)
    place = (key >> np.uint64(64 - _LOG_SLICES - _LOG_PLACES)).astype(np.uint32) & np.uint32((1 << _LOG_PLACES) - 1)
    out = np.ones(len(h), dtype=bool)
    for spot in _spots(place, log_size)[:spots]:
        bit = start + spot
        out &= (bits[bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)
    return out


def is_common(sketch: tuple[np.ndarray, np.ndarray], h: np.ndarray) -> np.ndarray:
    """Whether each hash is estimated to occur very often (a rough guess either way)."""
    return _test(sketch[1], h, 1)


def may_repeat(sketch: tuple[np.ndarray, np.ndarray], h: np.ndarray) -> np.ndarray:
    """Whether each hash is estimated to occur at least twice."""
    return _test(sketch[0], h, 2)


def _partition_sketch(hashes: Hashes):
    def flush(pending: list[np.ndarray]) -> pa.RecordBatch:
        codec = pa.Codec("zstd", compression_level=1)
        keys = np.sort(np.concatenate(pending) * _FACTOR >> np.uint64(64 - _LOG_SLICES - _LOG_PLACES))
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        twice = np.diff(np.r_[first, len(keys)]) > 1
        keys = keys[first]
        cut = np.searchsorted(keys, np.arange(SLICES + 1, dtype=np.uint64) << np.uint64(_LOG_PLACES))
        rows = []
        for s in np.flatnonzero(np.diff(cut)):
            own = (keys[cut[s]:cut[s + 1]] - (np.uint64(s) << np.uint64(_LOG_PLACES))).astype(np.uint32)
            gaps = np.diff(own, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T
            rows.append((int(s), len(own), codec.compress(gaps.tobytes(), asbytes=True),
                         np.packbits(twice[cut[s]:cut[s + 1]]).tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), _SLICE_SCHEMA.types)], schema=_SLICE_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            for h in hashes(batch):
                pending.append(h)
                size += len(h)
                if size >= _FLUSH:
                    yield flush(pending)
                    pending, size = [], 0
        if size:
            yield flush(pending)

    return run


def _merge_slice(log_bits: int):
    def bitmap(log_size: int, *spots: np.ndarray) -> bytes:
        marks = np.zeros(1 << log_size, dtype=bool)
        for spot in spots:
            marks[spot] = True
        return pa.Codec("zstd").compress(np.packbits(marks).tobytes(), asbytes=True)

    def run(parts: pa.Table) -> pa.Table:
        codec, found = pa.Codec("zstd"), []
        for n, gaps, twice in zip(*(parts.column(c) for c in ("n", "gaps", "twice"))):
            n = n.as_py()
            gaps = np.frombuffer(codec.decompress(gaps.as_buffer(), 4 * n), dtype=np.uint8)
            place = np.cumsum(np.ascontiguousarray(gaps.reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)
            found.append(place << np.uint32(1) | np.unpackbits(np.frombuffer(twice.as_buffer(), dtype=np.uint8), count=n))
        found = np.sort(np.concatenate(found))
        place = found >> np.uint32(1)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.add.reduceat((found & np.uint32(1)).astype(np.int64) + 1, first)
        place, log_size = place[first], log_bits - _LOG_SLICES
        return pa.table({
            "slice": parts.column("slice").slice(0, 1),
            "bits": pa.array([bitmap(log_size, *_spots(place[count >= 2], log_size))], pa.binary()),
            "common": pa.array([bitmap(log_size - _LOG_COMMON, _spots(place[count >= COMMON], log_size - _LOG_COMMON)[0])],
                               pa.binary())})
    return run


def repeat_sketch(rows: DataFrame, hashes: Hashes, log_bits: int = LOG_BITS) -> Broadcast:
    """Sketch the items of all ``rows`` and broadcast it for ``may_repeat`` and ``is_common``.

    ``hashes`` turns an Arrow batch into arrays of 64-bit item hashes. No item
    at all gives a sketch in which nothing repeats. ``log_bits`` is at least 15.
    """
    parts = rows.mapInArrow(_partition_sketch(hashes), "slice int, n int, gaps binary, twice binary")
    merged = parts.groupBy("slice").applyInArrow(_merge_slice(log_bits), "slice int, bits binary, common binary")
    bits = np.zeros(1 << log_bits >> 3, dtype=np.uint8)
    common = np.zeros(len(bits) >> _LOG_COMMON, dtype=np.uint8)
    codec = pa.Codec("zstd")
    for batch in merged.toArrow().to_batches():  # one compressed row per slice, 72 MB at most in all
        for s, *parts in zip(*batch.columns):
            for whole, part in zip((bits, common), parts):
                size = len(whole) >> _LOG_SLICES
                own = codec.decompress(part.as_buffer(), size)
                whole[s.as_py() * size:(s.as_py() + 1) * size] = np.frombuffer(own, dtype=np.uint8)
    return rows.sparkSession.sparkContext.broadcast((bits, common))
