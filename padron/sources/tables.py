"""Reading and writing the warehouse tables and raw extracts stored as Parquet.

A table ``name`` in a folder lives at ``<folder>/<name>.parquet``: a single
file or a folder of part files (partitioned or not). Writers here always
produce the folder form, so the same reader serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; a missing table is an error."""
    path = table_path(folder, name)
    return spark.read.parquet(path)


def read_warehouse(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored (fact_matricula, dim_institucion, dim_ubicacion) tables."""
    return (read_table(spark, folder, "fact_matricula"),
            read_table(spark, folder, "dim_institucion"),
            read_table(spark, folder, "dim_ubicacion"))
