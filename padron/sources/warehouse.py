"""Writing the warehouse: ordered appends, overwrites and resumable loads.

Tables are written by column name in their declared column order; the fact
is partitioned by school year, which every report filters on, so report
scans prune to the years they need.

A load writes parents before children. A load that stops between or inside
table writes is resumed by running it again: each finished table leaves a
marker holding the fingerprint of the build it wrote; on a rerun, a table
whose marker matches the build is skipped and any other table is rewritten
whole (overwrite), so no table ends up partial or doubled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.sources.tables import table_path

PARTITION_COLUMNS = {"fact_matricula": ("anio_lectivo",), "streamed_facts": ("anio_lectivo",)}
MARKERS = "_load_markers"


def write_table(df: DataFrame, folder: str, name: str, mode: str,
                columns: Sequence[str] | None = None) -> None:
    """Write ``df`` as table ``name`` of ``folder`` (mode 'append' or 'overwrite')."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static")
    parts = PARTITION_COLUMNS.get(name)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(folder, name))


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """(rows, order-independent content hash) of a table, in one aggregate."""
    # The hash skips nulls, so their places are hashed as well.
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], *[F.col(f"`{c}`").isNull() for c in df.columns])
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0)).alias("h")).first()
    return int(r["n"]), int(r["h"]) % (1 << 63)


def _marker_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{MARKERS}/{name}.parquet"


def read_marker(spark: SparkSession, folder: str, name: str) -> tuple[int, int] | None:
    try:
        r = spark.read.parquet(_marker_path(folder, name)).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (int(r["rows"]), int(r["content_hash"])) if r else None


def write_marker(spark: SparkSession, folder: str, name: str, fp: tuple[int, int]) -> None:
    marker = spark.createDataFrame([fp], "rows long, content_hash long")
    marker.coalesce(1).write.mode("overwrite").parquet(_marker_path(folder, name))


def append_tables(tables: Mapping[str, DataFrame], folder: str, order: Sequence[str],
                  columns: Mapping[str, Sequence[str]]) -> None:
    """Append each table, in ``order``, by column name."""
    for name in order:
        write_table(tables[name], folder, name, "append", columns[name])


def resumable_load(tables: Mapping[str, DataFrame], folder: str, order: Sequence[str],
                   columns: Mapping[str, Sequence[str]]) -> list[str]:
    """Overwrite each table in ``order`` unless its marker matches the build.

    Returns the names of the tables written by this run. ``tables`` should be
    persisted: the fingerprint and the write read them once each.
    """
    written = []
    for name in order:
        df = tables[name].select(*columns[name])
        spark = df.sparkSession
        fp = fingerprint(df)
        if read_marker(spark, folder, name) == fp:
            continue
        # No build has this fingerprint: a stop while writing leaves the table marked as unfinished.
        write_marker(spark, folder, name, (-1, -1))
        write_table(df, folder, name, "overwrite")
        write_marker(spark, folder, name, fp)
        written.append(name)
    return written
