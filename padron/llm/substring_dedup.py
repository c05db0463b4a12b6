"""Removal of word sequences that an earlier document already holds.

A window is ``length`` consecutive words of one document. Every word covered
by a window whose word sequence also starts in a document with a smaller id
is removed, so each repeated passage stays in one document only.

1. Every partition sketches its windows; the merged sketch tells
   which windows may occur twice (``sketch``).
2. Only those windows are grouped, by a 64-bit fingerprint of their words
   (two different windows among n agree with a chance of n / 2^64 each). Within a task, a window that an earlier document of the same task
   holds is settled at once, so a passage held by a large share of all
   documents sends one row per task, not one per document.
3. The starts found are gathered per document and the covered words cut out.

Input with odd rows: a null text has no words and stays null; an empty one
stays empty; a null id counts as no document, so its words all stay and
remove nothing elsewhere; rows that repeat id and text are one document; a
repeated id with another text is judged on its own text. Columns other than
the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.sketch import may_repeat, repeat_sketch
from padron.llm.words import mix, split_words, text_chunks

WINDOW_WORDS = 13
_RESOLVE = 2_000_000
#: ``place``: first word of a run of window starts times 2^32, plus their number; negative once settled.
_FOUND = "doc_id long, text_key long, place long, window long"


def _window_hashes(length: int):
    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in text_chunks(batch):
            words = split_words(texts)
            yield words.run_hashes(length)[words.starts(length)]
    return hashes


def _settle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Settle what this task can: windows that an earlier document here holds.

    Those leave as runs of consecutive starts without a fingerprint; of all
    others one row each remains to be grouped with those of other tasks.
    """
    doc, key, at, window = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(window)
    new = np.r_[True, window[order][1:] != window[order][:-1]]
    smallest = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    later = np.empty(len(doc), dtype=bool)
    later[order] = doc[order] > smallest[np.cumsum(new) - 1]
    own, rest = np.flatnonzero(later), np.flatnonzero(~later)
    first = np.flatnonzero(np.r_[True, (np.diff(at[own]) != 1) | (np.diff(doc[own]) != 0)
                                 | (np.diff(key[own]) != 0)][:len(own)])
    run = np.diff(np.r_[first, len(own)])
    rows = np.r_[own[first], rest]
    # Settled runs need no partner; they are spread by document.
    window[own] = mix((doc[own] + (at[own] << 32)).view(np.uint64))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(doc[rows]), "text_key": pa.array(key[rows]),
        "place": pa.array(np.r_[-((at[own[first]] << 32) + run), (at[rest] << 32) + 1]),
        "window": pa.array(window[rows].view(np.int64))})


def _candidates(bits, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for rows, texts in text_chunks(batch):
                words = split_words(texts)
                start = words.starts(length)
                window = words.run_hashes(length)[start]
                kept = np.flatnonzero(may_repeat(bits.value, window))
                start = start[kept]
                row = np.searchsorted(words.offsets, start, side="right") - 1
                doc = rows.column("doc_id").to_numpy(zero_copy_only=False)
                key = rows.column("text_key").to_numpy(zero_copy_only=False)
                parts.append((doc[row], key[row], start - words.offsets[row], window[kept]))
                size += len(kept)
                if size >= _RESOLVE:
                    yield _settle(parts)
                    parts, size = [], 0
        if size:
            yield _settle(parts)
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch):
                n_words, n_removed, kept = [], [], []
                for text, marks in zip(texts, rows.column("marks")):
                    words = (text or b"").split()
                    n_words.append(len(words))
                    if marks.is_valid:
                        edge = np.zeros(len(words) + 1, dtype=np.int32)
                        place = np.abs(marks.values.to_numpy())
                        np.add.at(edge, place >> 32, 1)
                        np.add.at(edge, (place >> 32) + (place & 0xFFFFFFFF) + length - 1, -1)
                        words = list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(None if text is None else b" ".join(words))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})
    return run


def remove_repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS, *, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the remaining words as text.

    Words are separated by ASCII white space and compared as written; the
    remaining ones are joined by one space.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    known = texts.where("doc_id is not null and text is not null")
    bits = repeat_sketch(known.select("text"), _window_hashes(length))
    found = known.mapInArrow(_candidates(bits, length), _FOUND)
    earliest = F.min("doc_id").over(Window.partitionBy("window"))
    marks = (found.withColumn("earliest", earliest)
             .where("place < 0 or doc_id > earliest")
             .groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("marks")))
    return (texts.join(marks, ["doc_id", "text_key"], "left").select("doc_id", "text", "marks")
            .mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, text string"))
