"""Compaction of the small files that a long-running ingest leaves.

Every batch of the ingest adds a file or more to each school year it brings. A
compaction reads the files that no earlier one has read and writes their rows
to a store of its own, in few files a year; years that are still small are
merged with what the store holds of them. The rows and the list of files read are published in one
switch, so a stopped compaction leaves no trace, and each record is stored
once however often it runs. The ingest's own folder is only read: the ingest
goes on where it stood, and files that the store has may be archived at leisure.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.sources.versions import Change, current_version, part_bytes, publish_version, read_version
from padron.streaming.registry import FACT_STREAM_COLUMNS

FACTS, FILES = "streamed_facts", "compacted_files"
FILE_BYTES = 256 << 20
#: Stored facts are small, but the task that writes them sorts them by year as whole rows in memory.
TASK_ROWS = 2 << 20


def _landed(spark: SparkSession, output: str) -> tuple[set[str], DataFrame | None]:
    """Files that the ingest has committed, and their rows."""
    try:
        facts = spark.read.parquet(output)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set(), None
    return {unquote(f) for f in facts.inputFiles()}, facts


def compact_facts(spark: SparkSession, output: str, store: str, *, file_bytes: int = FILE_BYTES,
                  task_rows: int = TASK_ROWS) -> DataFrame:
    """Bring the store up to date with the ingest's folder and return all its facts.

    A year is rewritten until it holds ``file_bytes``; from then on new rows
    go to files beside those it has. About ``task_rows`` facts go to one task, however small their files.
    """
    files, facts = _landed(spark, output)
    begun = current_version(spark, store) > 0
    # The driver lists the files of a table in any case to read it.
    done = {r.path for r in read_version(spark, store, FILES).collect()} if begun else set()
    new = sorted(files - done)
    if new:
        rows = spark.read.schema(facts.schema).option("basePath", output).parquet(*new).select(*FACT_STREAM_COLUMNS)
        years = {r.anio_lectivo for r in rows.select("anio_lectivo").distinct().collect()}
        small = [y for y, size in part_bytes(spark, store, FACTS).items() if y in years and size < file_bytes]
        if small:
            merged = F.coalesce(F.col("anio_lectivo").isin([y for y in small if y is not None]), F.lit(None in small))
            rows = rows.unionByName(read_version(spark, store, FACTS).where(merged))
        size = spark.read.format("binaryFile").load(new).agg(F.sum("length")).first()[0] + sum(
            part_bytes(spark, store, FACTS).get(y, 0) for y in small)
        # Ranges cut a large year into several files and leave a small one whole, but for those at a border.
        tasks = max(-(-size // file_bytes), -(-rows.count() // task_rows))
        rows = rows.repartitionByRange(tasks, "anio_lectivo", "src_line")
        publish_version(spark, store, {FACTS: Change(rows, replaced=small),
                                       FILES: Change(spark.createDataFrame([(f,) for f in new], "path string"), replaced=())})
    if not new and not begun:
        raise ValueError(f"{output} holds no facts yet")
    return read_version(spark, store, FACTS)
