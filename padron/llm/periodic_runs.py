"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds at least ``min_exponent`` periods and ``min_length`` words and that
no neighbouring word extends.

Runs are found with a dictionary of basic factors: for every power of two b,
each stretch of b words gets a name, equal for equal stretches, made from the
names of its halves. Inside a run of period q, and for the b with b / 2 < q <= b,
the next occurrence of a stretch lies exactly q words on, so the starts of a run form
an unbroken progression with one distance; its ends are the ends of the run.
A position whose stretch does not recur near enough to belong to any run
drops out before longer stretches are named, so ordinary prose costs little
more than one sort of its words. A found run is confirmed on the words themselves.

Input with odd rows: a null text has no words, no runs and a null text left; an
empty one has an empty text left. Rows that repeat an id are separate
documents, and columns other than id and text are ignored. Every row is worked
on alone, whatever its length, in time proportional to n log n of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.words import mix, split_words, text_chunks

MIN_EXPONENT = 4
MIN_LENGTH = 6
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _progressions(at: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, count, gap) of the longest stretches of consecutive positions with one gap."""
    new = np.r_[True, (at[1:] != at[:-1] + 1) | (gap[1:] != gap[:-1])] if len(at) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return at[first], np.diff(np.r_[first, len(at)]), gap[first]


def find_runs(ids: np.ndarray, offsets: np.ndarray, min_exponent: int = MIN_EXPONENT,
              min_length: int = MIN_LENGTH) -> np.ndarray:
    """Runs of all rows of word ids as columns (first word, length, period), by first word and period.

    Row r holds words ``offsets[r]`` to ``offsets[r + 1]``; first words count from the first row.
    ``min_exponent`` must be at least 3, so that a run is longer than the stretches that find it.
    """
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    end, reach = offsets[1:][row], (lengths // min_exponent)[row]
    at = np.flatnonzero(reach > 0)
    names = mix(ids[at] ^ mix(row[at].astype(np.uint64) + np.uint64(1)))
    named = np.zeros(len(ids), dtype=np.uint64)
    found, size = [np.empty((0, 3), dtype=np.int64)], 1
    while len(at):
        order = np.argsort(names, kind="stable")
        here, there = order[:-1], order[1:]
        gap = at[there] - at[here]
        recurs = (names[here] == names[there]) & (gap <= reach[at[here]])
        here, there, gap = here[recurs], there[recurs], gap[recurs]
        own = (gap > size // 2) & (gap <= size)
        by_place = np.argsort(here[own])
        start, count, period = _progressions(at[here[own][by_place]], gap[own][by_place])
        length = count + period + size - 1
        long = length >= np.maximum(min_length, min_exponent * period)
        found.append(np.stack([start[long], length[long], period[long]], axis=1))
        # Longer stretches: only where both halves recur, fit into the row and could still make a period.
        near = np.zeros(len(at), dtype=bool)
        near[here] = near[there] = True
        at, names = at[near], names[near]
        named[at] = names
        goes_on = (at + 2 * size <= end[at]) & (reach[at] > size)
        goes_on[goes_on] = named[at[goes_on] + size] != 0
        longer = at[goes_on]
        joined = mix(names[goes_on] * np.uint64(3) + mix(named[longer + size]))
        named[at] = 0
        at, names, size = longer, joined, 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Whether each of n words lies in any stretch from ``first`` to before ``last``."""
    depth = np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


def _search(min_exponent: int, min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch):
                words = split_words(texts)
                runs = find_runs(words.ids, words.offsets, min_exponent, min_length)
                bounds = np.searchsorted(runs[:, 0], words.offsets)
                confirmed, left = [], []
                for r, text in enumerate(texts):
                    written, own = (text or b"").split(), runs[bounds[r]:bounds[r + 1]] - [words.offsets[r], 0, 0]
                    if len(own):
                        own = own[[written[s:s + n - q] == written[s + q:s + n] for s, n, q in own.tolist()]]
                        gone = _repeats(own[:, 0] + own[:, 2], own[:, 0] + own[:, 1], len(written))
                        written = [w for w, g in zip(written, gone.tolist()) if not g]
                    confirmed.append(own)
                    left.append(None if text is None else b" ".join(written).decode())
                start, length, period = (pa.array(c) for c in np.concatenate(confirmed).T)
                ends = np.cumsum([0, *map(len, confirmed)], dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(words.offsets)),
                    "runs": pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                        [start, length, period], fields=list(_RUN))),
                    "text": pa.array(left, pa.string())})
    return run


def collapse_periodic_runs(docs: DataFrame, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH, *,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, its runs, and its text with the first period of each run only.

    Runs are ordered by first word (counted from 0), then period. Words are
    what stands between ASCII white space; the text left joins them by one blank.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_search(min_exponent, min_length), SCHEMA)
