"""Words of a corpus that are one typing error away from each other, and the usual form of each.

Two words are near when one inserted, deleted or replaced character makes one
from the other. The vocabulary becomes a trie kept as a table of edges (node,
label, child), and every word walks it as a state (word, rest, node, edits): level
by level, all states of a level are joined with that level's edges. A label
that fits the rest of the word is followed; the first that does not costs the
one edit a state may spend. States that reach the end of a word with one edit
name a neighbour.

A single error leaves the first or the last half of a word as it is. So the
trie holds every word forwards and backwards, and a word starts at the node of its own
first half: the crowded levels near the root are never searched. Labels are
single characters down to ``_SINGLE`` levels, then double in length, so
that very long strings take few levels.

Input with odd rows: null and empty texts have no words; rows that repeat a
document count again; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.words import LOWER, text_chunks
from padron.session import new_work_dir

#: Latin letters with and without accents.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times more frequent a word's usual form is.
RATIO = 5
_SINGLE = 64
_CHUNK_BYTES = 16 << 20


def _count(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{LETTERS}]{{{min_length},}}")
        for batch in batches:
            for _, texts in text_chunks(batch, limit=_CHUNK_BYTES):
                counts: Counter[str] = Counter()
                for text in texts:
                    if text:
                        counts.update(runs.findall(text.translate(LOWER).decode()))
                yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                                  "n": pa.array(counts.values(), pa.int64())})
    return run


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, *,
                text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters in whole texts, A-Z lower-cased, with their occurrences."""
    texts = docs.select(F.col(text_col).alias("text"))
    return (texts.mapInArrow(_count(min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word forwards after '>' and backwards after '<', as paths from the root."""
    return words.select("word", "n", F.explode(F.array(
        F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("path"))


def _word_at(path: Column) -> Column:
    letters = F.substring(path, 2, 1 << 30)
    return F.when(path.startswith(">"), letters).otherwise(F.reverse(letters))


def _start(length: Column) -> Column:
    """The greatest level of the trie within the first half of a path and before its last letter."""
    half = F.greatest(F.lit(1), F.least(1 + F.floor((length - 1) / 2), length - 2))
    return F.when(half <= _SINGLE, half).otherwise(F.pow(F.lit(2), F.floor(F.log2(half)))).cast("int")


def _next_level(depth: Column) -> Column:
    return F.when(depth < _SINGLE, depth + 1).otherwise(2 * depth)


def trie_edges(words: DataFrame) -> DataFrame:
    """(depth, node, label, n, onward): n counts the word that ends with the label, if one does.

    ``onward`` holds the characters that may follow. A node is named by its path.
    """
    # A neighbour may be one shorter, so it may start one level earlier.
    depths = F.sequence(_start(F.length("path") - 1), F.length("path") - 1)
    used = F.filter(depths, lambda d: (d <= _SINGLE) | (d.bitwiseAND(d - 1) == 0))
    steps = _both_ways(words).select("n", "path", F.length("path").alias("length"), F.explode(used).alias("depth"))
    steps = steps.withColumn("end", _next_level(F.col("depth"))).select(
        "depth", F.substring("path", F.lit(1), F.col("depth")).alias("node"),
        F.substring("path", F.col("depth") + 1, F.col("end") - F.col("depth")).alias("label"),
        F.substring("path", F.col("end") + 1, F.lit(1)).alias("next"),
        F.when(F.col("length") <= F.col("end"), F.col("n")).alias("n"))
    return steps.groupBy("depth", "node", "label").agg(
        F.max("n").alias("n"), F.array_join(F.collect_set("next"), "").alias("onward"))


def _moves() -> Column:
    """What is left of a state's word after an edge, with the edits spent: one move if the label fits, else up to three."""
    size, rest, label = F.length("label"), F.col("rest"), F.col("label")

    def move(taken: Column, edits: Column) -> Column:
        return F.struct(F.substring(rest, taken + 1, F.lit(1 << 30)).alias("rest"), edits.alias("edits"))

    def one_edit(taken: Column) -> Column:
        fits = (F.length(rest) >= taken) & (F.levenshtein(F.substring(rest, F.lit(1), taken), label) == 1)
        return F.when(fits, move(taken, F.lit(1)))

    return F.when(F.substring(rest, F.lit(1), size) == label, F.array(move(size, F.col("edits")))).when(
        F.col("edits") == 0, F.array(one_edit(size), one_edit(size + 1), one_edit(size - 1)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of the words (word, n) that are one edit apart."""
    spark, folder = words.sparkSession, new_work_dir(words.sparkSession, "spelling-trie")
    trie_edges(words).write.partitionBy("depth").parquet(f"{folder}/edges")
    edges = spark.read.schema("node string, label string, n long, onward string, depth int").parquet(f"{folder}/edges")
    starts = _both_ways(words).select("word", "path", _start(F.length("path")).alias("depth")).select(
        "word", F.substring("path", F.lit(1), F.col("depth")).alias("node"),
        F.substring("path", F.col("depth") + 1, F.lit(1 << 30)).alias("rest"), F.lit(0).alias("edits"), "depth")
    starts.write.partitionBy("depth").parquet(f"{folder}/starts")
    state = "word string, node string, rest string, edits int"
    starts = spark.read.schema(f"{state}, depth int").parquet(f"{folder}/starts")
    # At most the 64 single levels and one for each doubling of the longest word.
    levels = sorted(r.depth for r in edges.select("depth").distinct().collect())
    reached = spark.createDataFrame([], f"{state}, near_n long, goes_on boolean")
    for depth in levels:
        frontier = reached.where("goes_on").select("word", "node", "rest", "edits").union(
            starts.where(F.col("depth") == depth).drop("depth"))
        stepped = frontier.join(edges.where(F.col("depth") == depth).drop("depth"), "node").select(
            "word", F.concat("node", "label").alias("node"), F.inline(F.filter(_moves(), lambda m: m.isNotNull())),
            "n", "onward")
        ended = ((F.col("edits") == 1) & (F.col("rest") == "")) | ((F.col("edits") == 0) & (F.length("rest") == 1))
        goes_on = F.when(F.col("edits") == 0, F.col("onward") != "").otherwise(
            (F.col("rest") != "") & F.contains("onward", F.substring("rest", 1, 1)))
        stepped = stepped.select("word", "node", "rest", "edits", F.when(ended, F.col("n")).alias("near_n"),
                                 goes_on.alias("goes_on")).where("goes_on or near_n is not null")
        stepped.write.parquet(f"{folder}/reached/{depth}")
        reached = spark.read.schema(f"{state}, near_n long, goes_on boolean").parquet(f"{folder}/reached/{depth}")
    if not levels:
        return reached.select("word", F.col("node").alias("near"), "near_n")
    found = spark.read.schema(f"{state}, near_n long, goes_on boolean").parquet(
        *[f"{folder}/reached/{depth}" for depth in levels])
    return found.where("near_n is not null").select("word", _word_at(F.col("node")).alias("near"), "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words (word, form): the last word that following forms leads to.

    Each round doubles the steps taken, so chains end after a few.
    """
    spark, folder, step = forms.sparkSession, new_work_dir(forms.sparkSession, "spelling-roots"), 0
    links = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        if not links.where("moved").head(1):
            return links.select("word", "root")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step += 1


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per word of (word, n): word, n, n_near, form, form_n and root.

    ``form`` is the most frequent near word (ties: first in code-point order) if
    it is at least ``ratio`` (2 or more) times as frequent as the word, else
    null; ``root`` is where following forms ends, the word itself without a form.
    """
    folder = new_work_dir(words.sparkSession, "spelling-words")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = words.sparkSession.read.schema("word string, n long").parquet(f"{folder}/words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"))
    formed.write.parquet(f"{folder}/forms")
    formed = words.sparkSession.read.schema(formed.schema).parquet(f"{folder}/forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
