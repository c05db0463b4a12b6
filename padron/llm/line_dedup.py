"""Removal of lines that many sites share, such as notices, menus and licences.

A line is boilerplate when it stands in documents of at least ``min_sites``
different sites. It stays in the document with the smallest id and goes from
all others. Lines are compared without outer white space; blank lines stay.

The sites of each line are counted by HyperLogLog sketches, which merge in the
aggregation and take a bounded space however common the line is. Where the
estimate lies so close to the threshold that its error could matter, the
sites of that line are counted exactly. Everything is DataFrame functions.

Input with odd rows: a null text stays null and has no lines; an empty one has
one blank line; a null site counts as one site of its own; a null id never
keeps a line for others and loses no line; rows that repeat id and text are
one document. Columns other than id, text and site are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 5
#: 2^8 registers: a relative error of 6.5 % (one standard deviation).
LOG_REGISTERS = 8
_ERRORS = 4
_BLANKS = " \t\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines at some places, in time proportional to its lines."""
    split = F.struct(_lines(text).alias("lines"), F.array_except(
        F.sequence(F.lit(0), F.size(_lines(text)) - 1), gone).alias("kept"))
    # The one-element array lets both lists be computed once for all lines.
    return F.transform(F.array(split), lambda s: F.array_join(
        F.transform(s["kept"], lambda at: F.get(s["lines"], at)), "\n"))[0]


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, *, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source",
                        carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, the remaining lines as text, and the columns in ``carry``."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(F.concat(F.lit("="), F.col(site_col).cast("string")), F.lit("")).alias("site"),
                        F.struct(F.lit(0), *carry).alias("carried"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    lines = (texts.where("doc_id is not null")
             .select("doc_id", "text_key", "site", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
             .withColumn("line", F.btrim("line", F.lit(_BLANKS))).where("line != ''")
             .select("doc_id", "text_key", "site", "at", F.xxhash64("line").alias("line"),
                     F.hash("line").alias("check")))
    spread = lines.groupBy("line", "check").agg(
        F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)).alias("sites"), F.min("doc_id").alias("keeper"),
        F.max("doc_id").alias("last"))
    spread = spread.where("keeper < last").withColumn("sites", F.hll_sketch_estimate("sites"))
    error = _ERRORS * 1.04 / math.sqrt(1 << LOG_REGISTERS)
    low, high = min_sites * (1 - error), min_sites * (1 + error)
    near = spread.where(F.col("sites").between(math.floor(low), math.ceil(high)))
    exact = (lines.join(near.select("line", "check", "keeper"), ["line", "check"])
             .groupBy("line", "check", "site").agg(F.first("keeper").alias("keeper"))
             .groupBy("line", "check").agg(F.count("*").alias("sites"), F.first("keeper").alias("keeper"))
             .where(F.col("sites") >= min_sites))
    shared = spread.where(F.col("sites") > math.ceil(high)).select("line", "check", "keeper").union(
        exact.select("line", "check", "keeper"))
    gone = (lines.join(shared, ["line", "check"]).where("doc_id != keeper")
            .groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("gone")))
    return texts.join(gone, ["doc_id", "text_key"], "left").select(
        "doc_id", F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("gone"))).alias("text"),
        *[F.col("carried")[c].alias(c) for c in carry])
