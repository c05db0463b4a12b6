"""Search of test passages in documents (Wu-Manber multi-pattern matching on words).

A test string is ``length`` consecutive words of a benchmark item; an item of
fewer words is one test string. The search moves through a document by the
words at its cursor: a shift table, filled from every block of words in the
test strings, says how far the next possible occurrence is, which for most
text is nearly a whole string. Only where the shift is zero does a bucket, by
the hash of the last block, name the test strings to compare word by word.

The test strings go to the tasks in blocks of about ``ITEM_BYTES`` of text, so
neither the driver nor a task holds more than one. With one block, documents are only
scanned. With more, every block but the last scans them for itself and stores
what it hit; the last one joins that to the documents and adds its own.

Input with odd rows: null and empty texts have no words, match nothing and
hold nothing; a null item id still marks words but is not listed; items that
repeat an id count once. Columns other than ids and texts are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.words import LOWER_ALNUM, Words, mix, run_hashes, split_words, text_chunks
from padron.session import new_work_dir

WINDOW_WORDS = 10
ITEM_BYTES = 8 << 20
_BLOCK = 3
_LOG_SHIFTS = 20
_SEGMENT = 256
#: Stands for a null item id, whose words count but which is not listed.
_NO_ITEM = -(1 << 63)
_RESULT = "doc_id long, text string, n_words long, hits array<struct<first:int,last:int>>, items array<long>"


def _block_hash(ids: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each position ``last``."""
    h = ids[last].copy()
    for k in range(1, size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + ids[last - k]
    return mix(h)


class PassageTable:
    """Test strings of equal length with their shift table and suffix buckets.

    String k is the ``length`` words of ``ids`` from ``starts[k]`` on and stands in the
    items ``items[cut[k]:cut[k + 1]]``.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int):
        self.ids, self.length, self.block = ids, length, min(_BLOCK, length)
        order = np.lexsort((owners, run_hashes(ids, length)[starts]))
        starts, owners = starts[order], owners[order]
        new = np.zeros(len(starts), dtype=bool)
        new[0] = True
        for k in range(length):
            new[1:] |= ids[starts[1:] + k] != ids[starts[:-1] + k]
        pair = new | np.r_[True, owners[1:] != owners[:-1]]
        self.starts, self.items = starts[new], owners[pair]
        self.cut = np.r_[np.flatnonzero(new[pair]), len(self.items)]

        self.log_shifts = min(_LOG_SHIFTS, len(self.starts).bit_length() + 6)
        self.shift = np.full(1 << self.log_shifts, length - self.block + 1, dtype=np.int32)
        for end in range(self.block - 1, length):
            h = _block_hash(ids, self.starts + end, self.block)
            np.minimum.at(self.shift, h >> np.uint64(64 - self.log_shifts), length - 1 - end)
        self.order = np.argsort(h)
        self.suffix = h[self.order]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, test string) of every occurrence inside a row."""
        rows = np.flatnonzero(np.diff(words.offsets) >= self.length)
        begin, end = words.offsets[rows] + self.length - 1, words.offsets[rows + 1]
        # Long rows are searched by several cursors, each over its own last words.
        parts = -(-(end - begin) // _SEGMENT)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(begin, parts) + nth * _SEGMENT
        stop = np.minimum(at + _SEGMENT, np.repeat(end, parts))
        found_at, found = [], []
        while len(at):
            h = _block_hash(words.ids, at, self.block)
            step = self.shift[h >> np.uint64(64 - self.log_shifts)]
            here = np.flatnonzero(step == 0)
            if len(here):
                low = np.searchsorted(self.suffix, h[here])
                many = np.searchsorted(self.suffix, h[here], side="right") - low
                which = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                first = np.repeat(at[here], many) - self.length + 1
                which = self.order[which]
                string = np.arange(self.length)
                same = (words.ids[first[:, None] + string] == self.ids[self.starts[which][:, None] + string]).all(axis=1)
                found_at.append(first[same])
                found.append(which[same])
            at = at + np.maximum(step, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        empty = np.empty(0, dtype=np.int64)
        return np.concatenate([empty, *found_at]), np.concatenate([empty, *found])


def compile_items(ids: np.ndarray, texts: list[bytes | None], length: int) -> list[PassageTable]:
    """The test strings of all items, by length."""
    words = split_words(texts, LOWER_ALNUM)
    size = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(texts)), size)
    tables = []
    for n in np.unique(np.minimum(size, length)).tolist():
        starts = words.starts(n) if n else words.starts(length)[:0]
        if n < length:
            starts = starts[size[owner[starts]] == n]
        if len(starts):
            tables.append(PassageTable(words.ids, starts, ids[owner[starts]], n))
    return tables


def _search(tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch):
                words = split_words(texts, LOWER_ALNUM)
                edge = np.zeros(len(words.ids) + 1, dtype=np.int64)
                items: list[set] = [set(x or ()) for x in rows.column("items").to_pylist()]
                for row, hits in enumerate(rows.column("hits").to_pylist()):
                    for hit in hits or ():
                        edge[words.offsets[row] + hit["first"]] += 1
                        edge[words.offsets[row] + hit["last"] + 1] -= 1
                for table in tables.value:
                    first, which = table.find(words)
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + table.length, -1)
                    row = np.searchsorted(words.offsets, first, side="right") - 1
                    for r, w in zip(row.tolist(), which.tolist()):
                        items[r].update(table.items[table.cut[w]:table.cut[w + 1]].tolist())
                hit = np.r_[False, np.cumsum(edge[:-1]) > 0]
                # A run of hit words ends with its document.
                word_row = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
                new_row = np.r_[True, word_row[1:] != word_row[:-1]][:len(word_row)]
                begins = np.flatnonzero(hit[1:] & (~hit[:-1] | new_row))
                ends = np.flatnonzero(hit[1:] & np.r_[~hit[2:] | new_row[1:], True][:len(word_row)])
                spans = [[] for _ in texts]
                for r, a, b in zip(word_row[begins].tolist(), begins.tolist(), ends.tolist()):
                    base = int(words.offsets[r])
                    spans[r].append({"first": a - base, "last": b - base})
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "text": rows.column("text"),
                    "n_words": pa.array(np.diff(words.offsets)),
                    "hits": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    "items": pa.array([sorted(x - {_NO_ITEM}) for x in items], pa.list_(pa.int64()))})
    return run


def find_test_passages(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, *, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = ITEM_BYTES) -> DataFrame:
    """One row per document: doc_id, text, n_words, hits (first and last word of each covered run), items.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z count as lower case.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tests = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))

    def search(rows: DataFrame, k: int) -> DataFrame:
        # Items are dealt by their text, so a block holds its share of them.
        own = tests.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {k}")).toArrow()
        ids = own["item_id"].fill_null(_NO_ITEM).to_numpy()
        strings = compile_items(ids, own["text"].cast(pa.binary()).to_pylist(), length)
        return rows.mapInArrow(_search(spark.sparkContext.broadcast(strings)), _RESULT)

    none = [F.expr(f"cast(null as {kind})").alias(name)
            for name, kind in (("hits", "array<struct<first:int,last:int>>"), ("items", "array<long>"))]
    if blocks == 1:
        return search(texts.select("*", *none), 0)
    folder = new_work_dir(spark, "test-passages")
    for k in range(blocks - 1):
        hit = search(texts.select("*", *none), k).where(F.size("hits") > 0)
        # Rows that share an id and a text have the same hits.
        hit.select(F.col("doc_id").alias("id"), F.md5("text").alias("digest"), "hits", "items").dropDuplicates(
            ["id", "digest"]).write.parquet(f"{folder}/block={k}")
    # At most one row for each block and document is gathered.
    earlier = spark.read.parquet(folder).groupBy("id", "digest").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.md5("text") == F.col("digest"))
    return search(texts.join(earlier, same, "left").select("doc_id", "text", "hits", "items"), blocks - 1)
