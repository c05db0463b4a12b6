"""Groups of documents whose word shingles are nearly the same.

Two documents link when the Jaccard similarity of their sets of ``words``-word
shingles is at least ``percent`` / 100; a group is what links connect. The
join is exact:

1. Documents with equal sets form one class, stood for by its smallest id.
2. A sketch of fixed size tells which shingles stand in one document only,
   in a few, or in very many. With the sets in this order (then by hash), two
   similar sets share a shingle among their first n - ceil(t n) + 1. Of these
   only repeated ones can be shared, so a document whose text is mostly its
   own sends nothing, and common passages bring no documents together.
3. Documents that share one, at sizes that can link, are joined to the
   smallest of them; the components of this graph are clusters outside which
   no link exists.
4. Inside a cluster, each set is compared with that of the cluster's smallest
   document. What does not link to it is compared with the whole cluster by
   signature trees, in blocks of bounded size. A large group of near copies
   therefore costs one comparison a document.

Input with odd rows: null and empty texts, and texts of white space, have an
empty set and link with nothing; a text of fewer words than a shingle is one
shingle; a null id is returned as a group of its own, without id; rows that
share an id are one document that holds the links of them all. Columns other
than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.operators.components import connected_components
from padron.llm.signature_tree import SignatureTree
from padron.llm.sketch import is_common, may_repeat, repeat_sketch
from padron.llm.words import LOWER, run_hashes, split_words, text_chunks
from padron.session import new_work_dir

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles of all sets in one side of a block (8 bytes each).
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and each text's first entry."""
    split = split_words(texts, LOWER)
    h = run_hashes(split.ids, words)
    h = np.concatenate([h, np.zeros(len(split.ids) - len(h), dtype=np.uint64)])
    keep = np.ones(len(h), dtype=bool)
    for a, b in zip(split.offsets.tolist(), split.offsets[1:].tolist()):
        if b - a >= words:
            end = b - words + 1
            h[a:end].sort()
            keep[a + 1:end] = h[a + 1:end] != h[a:end - 1]
            keep[end:b] = False
        elif b > a:
            h[a] = run_hashes(split.ids[a:b], b - a)[0]
            keep[a + 1:b] = False
    return h[keep], np.r_[0, np.cumsum(keep)][split.offsets]


def _set_hashes(words: int):
    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in text_chunks(batch):
            yield shingle_sets(texts, words)[0]
    return hashes


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch):
                h, cut = shingle_sets(texts, words)
                marks = [hashlib.blake2b(h[a:b], digest_size=16).digest() for a, b in zip(cut, cut[1:])]
                key = np.frombuffer(b"".join(marks), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_shingles": pa.array(np.diff(cut)),
                    "key_a": pa.array(key[:, 0]), "key_b": pa.array(key[:, 1])})
    return run


def _prefixes(bits, words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch):
                h, cut = shingle_sets(texts, words)
                repeated = may_repeat(bits.value, h)
                common = is_common(bits.value, h)
                chosen, prefix, sets = [], [], []
                before = np.r_[0, np.cumsum(repeated)]
                for i, (a, b) in enumerate(zip(cut.tolist(), cut[1:].tolist())):
                    n = b - a
                    length = n - -(-percent * n // 100) + 1 - (n - int(before[b] - before[a]))
                    if n and length > 0:
                        own = h[a:b]
                        chosen.append(i)
                        few, many = repeated[a:b] & ~common[a:b], repeated[a:b] & common[a:b]
                        prefix.append(np.concatenate([own[few], own[many]])[:length].view(np.int64))
                        sets.append(own.view(np.int64))
                if chosen:
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": rows.column("doc_id").take(pa.array(chosen)),
                        "n": pa.array([len(s) for s in sets], pa.int64()),
                        "prefix": _lists(prefix), "shingles": _lists(sets)})
    return run


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


def _block_links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        sets = [s.values.to_numpy() for s in block.column("shingles")]
        label = np.where(block.column("linked").to_numpy(), -1, np.arange(len(ids)))
        left = block.column("left").to_numpy()
        pairs = SignatureTree(sets).links(percent, left, label)
        a, b = ([ids[p[k]] for p in pairs] for k in (0, 1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component): documents that may be connected by links, by shared prefix shingles."""
    # Sizes that differ by less than the threshold fall into equal or neighbouring
    # steps; the factor keeps rounding on the safe side.
    step = math.log(100 / percent) * 1.000001 if percent < 100 else 1e-9
    size = F.floor(F.log("n") / step) if percent < 100 else F.col("n")
    shared = (sets.select("doc_id", size.alias("size"), F.explode("prefix").alias("shingle"))
              .select("doc_id", "shingle", F.explode(F.array("size", F.col("size") + 1)).alias("size")))
    hubs = (shared.groupBy("shingle", "size").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
            .where("hub < last").drop("last"))
    edges = shared.join(hubs, ["shingle", "size"]).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges.where("a != b").distinct())


def _tree_blocks(members: DataFrame, block: int) -> DataFrame:
    """Deal clusters with sets that do not link to the first one into pairs of blocks."""
    own = F.when(~F.col("linked"), F.col("n")).otherwise(0)
    sizes = (members.groupBy("cluster").agg(F.sum(own).alias("open_n"), F.sum("n").alias("all_n"))
             .where("open_n > 0")
             .select("cluster", F.ceil(F.col("open_n") / block).alias("rows"),
                     F.ceil(F.col("all_n") / block).alias("cols")))
    dealt = members.join(sizes, "cluster").select(
        "*", F.expr("pmod(xxhash64(doc_id), rows)").alias("row"), F.expr("pmod(xxhash64(doc_id, 1), cols)").alias("col"))
    columns = ["cluster", "doc_id", "shingles", "linked"]
    # Every set meets all rows of blocks in its own column; open sets also all other columns in their row.
    down = dealt.select(*columns, F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"),
                        F.col("col").alias("j"), "row").withColumn("left", ~F.col("linked") & (F.col("i") == F.col("row")))
    across = (dealt.where("not linked and cols > 1")
              .select(*columns, F.col("row").alias("i"), F.explode(F.sequence(F.lit(0), F.col("cols") - 1)).alias("j"),
                      "col", F.lit(True).alias("left")).where("j != col"))
    return down.drop("row").union(across.drop("col").select(*columns, "i", "j", "left"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, *,
                      id_col: str = "doc_id", text_col: str = "text",
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id its links reach.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "jaccard-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints(words), "doc_id long, n_shingles long, key_a long, key_b long"), "prints")
    classes = (prints.where("n_shingles > 0 and doc_id is not null")
               .groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first")))
    copies = prints.join(classes, ["key_a", "key_b"]).where("doc_id != first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))

    known = texts.where("doc_id is not null and text is not null")
    bits = repeat_sketch(known.select("text"), _set_hashes(words))
    found = known.mapInArrow(_prefixes(bits, words, percent),
                             "doc_id long, n long, prefix array<long>, shingles array<long>")
    firsts = classes.select(F.col("first").alias("doc_id")).distinct()
    sets = stored(found.join(firsts, "doc_id", "left_semi"), "sets")
    bits.destroy()
    del bits, found

    clusters = _clusters(sets, percent)
    clusters = clusters.union(clusters.select("component", "component").distinct())
    members = (sets.drop("prefix").join(clusters.withColumnRenamed("node", "doc_id"), "doc_id")
               .withColumnRenamed("component", "cluster"))
    anchors = members.where("doc_id = cluster").groupBy("cluster").agg(F.first("shingles").alias("anchor"))
    common = F.size(F.array_intersect("shingles", "anchor"))
    members = stored(members.join(anchors, "cluster").withColumn(
        "linked", 100 * common >= percent * (F.col("n") + F.size("anchor") - common)).drop("anchor"), "members")
    direct = members.where("linked and doc_id != cluster").select(F.col("doc_id").alias("a"), F.col("cluster").alias("b"))
    others = (_tree_blocks(members, block_shingles).groupBy("cluster", "i", "j")
              .applyInArrow(_block_links(percent), "a long, b long"))
    groups = connected_components(copies.union(direct).union(others))
    return (prints.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
