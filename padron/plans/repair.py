"""Repair of a stored warehouse that breaks its own keys, references and text lengths.

Five repairs run in order, each on what the earlier ones leave:

* ``text_too_long``      rows with a text over its declared length are set aside;
* ``repeated_location``  of equal locations the one with the smallest id stays, and schools follow to it;
* ``lost_location``      a school without a stored location takes that of its newest registry record;
* ``no_school``          facts of a school that is not stored are set aside;
* ``repeated_fact``      of facts with one id, one stays.

A repaired warehouse goes through a second repair unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.constraints import text_too_long
from padron.operators.keys import null_safe_lookup
from padron.plans import registry as reg
from padron.sources.tables import read_table, table_path
from padron.sources.warehouse import write_table


def _problem(rows: DataFrame, table: str, problem: str, new_value: Column | None = None) -> DataFrame:
    value = F.lit(None) if new_value is None else new_value
    return rows.select(F.lit(table).alias("table_name"), F.col(reg.PRIMARY_KEYS[table]).cast("string").alias("key_value"),
                       F.lit(problem).alias("problem"), value.cast("string").alias("new_value"))


def _overlong(table: str) -> Column:
    checks = [text_too_long(c, n) for c, kind, n in reg.WAREHOUSE_SPEC[table] if kind == "text"]
    return reduce(lambda a, b: a | b, (F.coalesce(c, F.lit(False)) for c in checks))


def repair_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], clean: DataFrame, target: str) -> DataFrame:
    """Write the repaired tables to ``target`` and return the problems found.

    One row per problem and key: table_name, key_value, problem, and new_value,
    the location id to use instead (null for none). Rows set aside are kept
    whole, with their problem, in ``set_aside_<table>``.
    """
    problems, kept = [], {}
    for table in reg.LOAD_ORDER:
        bad = tables[table].where(_overlong(table))
        kept[table] = tables[table].where(~_overlong(table))
        problems.append(_problem(bad, table, "text_too_long"))
        write_table(bad.withColumn("problem", F.lit("text_too_long")), target, f"set_aside_{table}", "overwrite")

    locations = kept["dim_ubicacion"]
    smallest = locations.groupBy(*reg.LOCATION_COLUMNS).agg(F.min("id_ubicacion").alias("same_as"))
    same_as = null_safe_lookup(locations, smallest, reg.LOCATION_COLUMNS, "same_as").select("id_ubicacion", "same_as")
    moved = same_as.where("id_ubicacion != same_as")
    problems.append(_problem(moved, "dim_ubicacion", "repeated_location", F.col("same_as")))
    write_table(locations.join(moved, "id_ubicacion", "left_anti"), target, "dim_ubicacion", "overwrite",
                reg.DIM_LOCATION_COLUMNS)
    locations = read_table(spark, target, "dim_ubicacion")

    # Schools whose location is stored, under the id that stayed; the others look theirs up.
    schools = kept["dim_institucion"].join(same_as, "id_ubicacion", "left")
    newest = reg.newest_records(clean.where("cod_amie is not null")).select("cod_amie", *reg.LOCATION_COLUMNS)
    lost = schools.where("same_as is null").select("cod_amie").join(newest, "cod_amie", "inner")
    found = null_safe_lookup(lost, locations, reg.LOCATION_COLUMNS, "id_ubicacion").select(
        "cod_amie", F.col("id_ubicacion").alias("found"))
    schools = schools.join(found, "cod_amie", "left")
    problems.append(_problem(schools.where("same_as is null"), "dim_institucion", "lost_location", F.col("found")))
    write_table(schools.withColumn("id_ubicacion", F.coalesce("same_as", "found")), target, "dim_institucion",
                "overwrite", reg.DIM_INSTITUTION_COLUMNS)

    facts = kept["fact_matricula"]
    orphans = facts.where("cod_amie is not null").join(
        read_table(spark, target, "dim_institucion").select("cod_amie"), "cod_amie", "left_anti").select(*facts.columns)
    problems.append(_problem(orphans, "fact_matricula", "no_school").distinct())
    write_table(orphans.withColumn("problem", F.lit("no_school")), target, "set_aside_fact_matricula", "append")
    schooled = facts.join(read_table(spark, target, "dim_institucion").select("cod_amie"), "cod_amie", "left_semi")
    # Without partition folders an empty school year stays one.
    single = (schooled.select(*facts.columns).unionByName(facts.where("cod_amie is null")).groupBy("id_matricula")
              .agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct(*reg.FACT_COLUMNS)).alias("fact")))
    write_table(single, target, "single_facts", "overwrite")
    single = read_table(spark, target, "single_facts")
    problems.append(_problem(single.where("rows > 1"), "fact_matricula", "repeated_fact"))
    single.select("fact.*").write.mode("overwrite").parquet(table_path(target, "fact_matricula"))
    # A fact written twice with too long a text is one problem.
    write_table(reduce(DataFrame.unionByName, problems).distinct(), target, "problems", "overwrite")
    return read_table(spark, target, "problems")


# Reference SQL for the problems, runnable in DuckDB over the registry and the stored tables.
_SAME_PLACE = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in reg.LOCATION_COLUMNS)
WAREHOUSE_REPAIR_SQL = f"""WITH {reg.BUILD_CTES_SQL},
loc AS (SELECT * FROM dim_ubicacion WHERE NOT COALESCE(length(rtrim(provincia)) > 100 OR length(rtrim(canton)) > 100, false)
        AND NOT COALESCE(length(rtrim(parroquia)) > 100, false)
        AND NOT COALESCE(length(rtrim(zona)) > 50, false) AND NOT COALESCE(length(rtrim(regimen_escolar)) > 50, false)),
school AS (SELECT * FROM dim_institucion WHERE NOT COALESCE(length(rtrim(cod_amie)) > 20, false)
           AND NOT COALESCE(length(rtrim(nombre_institucion)) > 255, false) AND NOT COALESCE(length(rtrim(sostenimiento)) > 50, false)
           AND NOT COALESCE(length(rtrim(area)) > 50, false) AND NOT COALESCE(length(rtrim(nivel_educacion)) > 100, false)),
fact AS (SELECT * FROM fact_matricula WHERE NOT COALESCE(length(rtrim(cod_amie)) > 20, false)
         AND NOT COALESCE(length(rtrim(anio_lectivo)) > 50, false)),
twin AS (SELECT a.id_ubicacion, (SELECT MIN(b.id_ubicacion) FROM loc b WHERE {_SAME_PLACE}) AS same_as FROM loc a),
newest AS (SELECT * FROM clean WHERE cod_amie IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY cod_amie ORDER BY anio_lectivo DESC NULLS LAST, src_line) = 1)
SELECT 'dim_ubicacion' AS table_name, CAST(id_ubicacion AS VARCHAR) AS key_value, 'text_too_long' AS problem,
       CAST(NULL AS VARCHAR) AS new_value
FROM dim_ubicacion WHERE id_ubicacion NOT IN (SELECT id_ubicacion FROM loc)
UNION ALL SELECT 'dim_institucion', cod_amie, 'text_too_long', NULL
FROM dim_institucion WHERE cod_amie NOT IN (SELECT cod_amie FROM school)
UNION ALL SELECT DISTINCT 'fact_matricula', CAST(id_matricula AS VARCHAR), 'text_too_long', NULL
FROM fact_matricula WHERE id_matricula NOT IN (SELECT id_matricula FROM fact)
UNION ALL SELECT 'dim_ubicacion', CAST(id_ubicacion AS VARCHAR), 'repeated_location', CAST(same_as AS VARCHAR)
FROM twin WHERE id_ubicacion <> same_as
UNION ALL SELECT 'dim_institucion', s.cod_amie, 'lost_location',
       (SELECT CAST(MIN(b.id_ubicacion) AS VARCHAR) FROM newest a JOIN loc b ON {_SAME_PLACE} WHERE a.cod_amie = s.cod_amie)
FROM school s WHERE s.id_ubicacion IS NULL OR s.id_ubicacion NOT IN (SELECT id_ubicacion FROM loc)
UNION ALL SELECT DISTINCT 'fact_matricula', CAST(id_matricula AS VARCHAR), 'no_school', NULL
FROM fact WHERE cod_amie IS NOT NULL AND cod_amie NOT IN (SELECT cod_amie FROM school)
UNION ALL SELECT 'fact_matricula', CAST(id_matricula AS VARCHAR), 'repeated_fact', NULL
FROM fact WHERE cod_amie IS NULL OR cod_amie IN (SELECT cod_amie FROM school)
GROUP BY id_matricula HAVING COUNT(*) > 1
"""
