"""Loads that grow or mend a stored warehouse, each published as one version.

* ``store_warehouse``   the first version, from existing tables;
* ``append_new_years``  school years newer than the stored ones;
* ``reload_year``       one school year replaced by what the registry now reports.

Every load reads the newest version and publishes the next in one switch, so
it can be stopped at any point and run again. New locations get ids
after the greatest stored one and schools take their newest attributes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.plans import registry as reg
from padron.plans.etl import location_dim_merge, new_facts, school_dim_upsert
from padron.sources.versions import Change, changed_rows, current_version, publish_version, read_version


def store_warehouse(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> int:
    """Publish whole tables, by their declared columns."""
    columns = {"dim_ubicacion": reg.DIM_LOCATION_COLUMNS, "dim_institucion": reg.DIM_INSTITUTION_COLUMNS,
               "fact_matricula": reg.FACT_COLUMNS}
    return publish_version(spark, root, {t: Change(tables[t].select(*columns[t])) for t in reg.LOAD_ORDER})


def _merged_dimensions(spark: SparkSession, root: str, clean: DataFrame) -> dict[str, Change]:
    stored = read_version(spark, root, "dim_ubicacion")
    locations = location_dim_merge(stored, clean)
    schools = school_dim_upsert(read_version(spark, root, "dim_institucion"), locations, clean)
    new = locations.join(stored.select("id_ubicacion"), "id_ubicacion", "left_anti")
    return {"dim_ubicacion": Change(new.select(*reg.DIM_LOCATION_COLUMNS), replaced=()), "dim_institucion": Change(schools)}


def append_new_years(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    """Add the registry's school years after the newest stored one; returns the new facts.

    Only new facts and locations are written; those stored stay untouched. Run
    again after it has finished, it finds no newer year and adds nothing.
    """
    facts = new_facts(read_version(spark, root, "fact_matricula"), clean).select(*reg.FACT_COLUMNS)
    version = publish_version(spark, root, _merged_dimensions(spark, root, clean) | {
        "fact_matricula": Change(facts, replaced=())})
    return changed_rows(spark, root, "fact_matricula", version)[0]


def reload_year(spark: SparkSession, root: str, clean: DataFrame, period: str) -> DataFrame:
    """Replace the facts of one school year by the registry's records of it; returns all facts.

    New facts are numbered in file order after the greatest id of the other years'.
    Files of other years are not touched, and a second run gives the same ids.
    """
    others = read_version(spark, root, "fact_matricula").where(~F.col("anio_lectivo").eqNullSafe(F.lit(period)))
    last = others.agg(F.max("id_matricula")).first()[0] or 0
    facts = reg.fact_enrolment(clean.where(F.col("anio_lectivo") == period), start=last + 1)
    publish_version(spark, root, _merged_dimensions(spark, root, clean) | {
        "fact_matricula": Change(facts, replaced=(period,))})
    return read_version(spark, root, "fact_matricula")


def _difference(new: DataFrame, old: DataFrame) -> tuple[int, int]:
    """How many rows ``new`` has more than ``old``, and fewer; equal rows count as often as they occur."""
    both = new.withColumn("__n", F.lit(1)).unionByName(old.withColumn("__n", F.lit(-1)))
    rows = both.groupBy(*new.columns).agg(F.sum("__n").alias("n"))
    return rows.agg(F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0))).first()


def describe_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per version and table its rows, those added and removed since the version before, and whether it is the newest.

    Only folders in which two versions differ are compared.
    """
    newest, found = current_version(spark, root), []
    for version in range(1, newest + 1):
        for table in reg.LOAD_ORDER:
            added, removed = _difference(*changed_rows(spark, root, table, version))
            found.append((version, table, read_version(spark, root, table, version).count(), added, removed, version == newest))
    return spark.createDataFrame(found, "version int, table_name string, rows long, added long, removed long, is_current boolean")


# Reference SQL for the facts after the reload of 2023-2024, runnable in DuckDB over the registry and the stored facts.
YEAR_RELOAD_SQL = f"""WITH {reg.BUILD_CTES_SQL},
others AS (SELECT * FROM fact_matricula WHERE anio_lectivo IS DISTINCT FROM '2023-2024 Inicio')
SELECT {", ".join(reg.FACT_COLUMNS)} FROM others
UNION ALL
SELECT (SELECT COALESCE(MAX(id_matricula), 0) FROM others) + row_number() OVER (ORDER BY id_matricula),
       {", ".join(reg.FACT_COLUMNS[1:])}
FROM built_fact WHERE anio_lectivo = '2023-2024 Inicio'"""
