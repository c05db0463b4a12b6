"""Raw registry extracts.

An extract is a set of ``;``-separated text files with a header line. The
scan keeps every value as text, under its raw header name, and adds the two
position columns every later step relies on:

* ``src_line``  bigint, 1..N in file order (files by path name, then by
  position inside each file);
* ``source_file``  the file the record came from.

``read_extract_parquet`` reads an extract already landed as Parquet with
those columns; ``read_extract_csv`` scans the delimited files themselves.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.functions.missing import MISSING_TOKENS
from padron.operators.rows import nullify_tokens
from padron.sources.tables import read_table

SOURCE_FILE = "source_file"
POSITION_COLUMNS = ("src_line", SOURCE_FILE)
_ODD_RECORD = "__odd_record"
#: A UTF-8 byte-order mark read as Latin-1.
_ORDER_MARK = "ï»¿"


def read_extract_parquet(spark: SparkSession, folder: str, name: str = "registro") -> DataFrame:
    """A landed extract: position columns plus every raw column as text."""
    return read_table(spark, folder, name)


def raw_scan(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """The extract with missing tokens as null; values otherwise byte for byte."""
    data = [c for c in raw.columns if c not in POSITION_COLUMNS]
    return nullify_tokens(raw, data, tokens)


def _same_headers(reader: DataFrameReader, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files by their header line; only the first line of each file is read."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for uri in sorted(reader.csv(paths).inputFiles()):
        file = unquote(uri)
        groups.setdefault(tuple(reader.csv(file).columns), []).append(file)
    return groups


def _unmarked(column: str, names: set[str]) -> str:
    """The column's name without a byte-order mark, if other files have it so."""
    plain = column.removeprefix(_ORDER_MARK)
    return plain if plain in names else column


def _too_long(record: Column, sep: str, fields: int) -> Column:
    """Whether a record as written has more than ``fields`` fields; separators inside quotes do not count."""
    mark = re.escape(sep)
    unquoted = F.regexp_replace(record, f'(^|{mark})"(?:[^"]|"")*"', "$1")
    return F.size(F.split(unquoted, mark)) > fields


def read_extract_csv(spark: SparkSession, paths: str | Sequence[str], *, sep: str = ";",
                     encoding: str = "ISO-8859-1", multi_line: bool = False) -> DataFrame:
    """Scan delimited extract files: header line, text values, file order kept.

    Dialect: ``sep`` separator, doubled quotes inside quoted fields, short
    records padded with nulls. A record with more fields than its file's header
    fails the job, as does a missing file. Files may order their columns
    differently or lack some: columns are combined by name, and absent ones
    are null. ``multi_line`` allows newlines inside quotes but stops a file from
    being split across tasks, so it is off by default.

    File order: records are numbered by (file, split start, position in the split).
    """
    reader = (spark.read.option("sep", sep).option("header", True).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _ODD_RECORD)
              # With pruned columns, the parser would not see that a record is too long.
              .option("columnPruning", False))
    scans = []
    groups = _same_headers(reader, [paths] if isinstance(paths, str) else list(paths))
    names = {c for header in groups for c in header}
    for header, files in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, _ODD_RECORD]])
        odd = F.col(_ODD_RECORD)
        # Spark refuses to read the odd records alone, so the check names a data column too.
        record = F.coalesce(odd, F.col(f"`{header[0]}`"))
        checked = reader.schema(schema).csv(files).where(
            F.when(odd.isNotNull() & _too_long(record, sep, len(header)),
                   F.raise_error(F.lit("record with more fields than the header")))
            .otherwise(F.lit(True)))
        scans.append(checked.select(F.col("_metadata.file_path").alias(SOURCE_FILE),
                                    F.col("_metadata.file_block_start").alias("__block"),
                                    F.monotonically_increasing_id().alias("__seq"),
                                    *[F.col(f"`{c}`").alias(_unmarked(c, names)) for c in header]))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    data = [F.col(f"`{c}`") for c in whole.columns[3:]]
    return _number_in_splits(whole).select("src_line", SOURCE_FILE, *data)


def _number_in_splits(df: DataFrame) -> DataFrame:
    """Add ``src_line``: counts of the splits before, and the place in the own split."""
    def before(window):
        return F.coalesce(F.sum("__rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    splits = df.groupBy(SOURCE_FILE, "__block").agg(F.count(F.lit(1)).alias("__rows"))
    # One row per file reaches the running sum over files.
    files = splits.groupBy(SOURCE_FILE).agg(F.sum("__rows").alias("__rows")).select(
        SOURCE_FILE, before(Window.orderBy(SOURCE_FILE)).alias("__files_before"))
    offsets = (splits.withColumn("__splits_before", before(Window.partitionBy(SOURCE_FILE).orderBy("__block")))
               .join(files, SOURCE_FILE)
               .select(SOURCE_FILE, "__block", (F.col("__files_before") + F.col("__splits_before")).alias("__offset")))
    rank = F.row_number().over(Window.partitionBy(SOURCE_FILE, "__block").orderBy("__seq"))
    return df.join(offsets, [SOURCE_FILE, "__block"]).withColumn("src_line", (F.col("__offset") + rank).cast("long"))
