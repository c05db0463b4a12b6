"""Which school a record belongs to when its code does not tell.

A school keeps its name and place while codes are misspelt, replaced or left out.

* ``school_groups``   unites all codes under which one school was registered;
* ``recovery_load``   finds the school of records without a code and loads them under it.

Names and places are compared as ``places`` conforms them: case, outer spaces and damaged
encoding make no difference, accents do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.components import connected_components
from padron.plans import registry as reg
from padron.plans.etl import kept_records, overwrite_warehouse, record_reasons, stored_records
from padron.plans.places import conform_text
from padron.sources.tables import read_table
from padron.sources.warehouse import write_table

SITE = ("nombre_institucion", "provincia", "canton", "parroquia")


def site_key() -> Column:
    """A school's conformed name, province, canton and parish; null if any but the parish is missing."""
    *needed, parish = [conform_text(F.col(c)) for c in SITE]
    whole = F.lit(True)
    for part in needed:
        whole = whole & part.isNotNull()
    # Conformed texts are never empty, so an empty one can stand for a missing parish.
    return F.when(whole, F.array(*needed, F.coalesce(parish, F.lit(""))))


def code_links(clean: DataFrame) -> DataFrame:
    """Edges (a, b) from each code to the smallest one that shares its spelling or one of its sites.

    Links run to one code of a group instead of between all of them.
    """
    sites = clean.where(F.col("cod_amie").isNotNull()).select("cod_amie", *SITE).distinct()
    shared = sites.select("cod_amie", F.explode(F.array(F.array(F.upper(F.trim("cod_amie"))), site_key())).alias("shared"))
    shared = shared.where(F.col("shared").isNotNull()).distinct()
    smallest = shared.groupBy("shared").agg(F.min("cod_amie").alias("b"))
    return shared.join(smallest, "shared").select(F.col("cod_amie").alias("a"), "b").where("a != b")


def school_groups(clean: DataFrame) -> DataFrame:
    """Each code with its school's smallest code, number of codes, and first and last school year."""
    codes = clean.where(F.col("cod_amie").isNotNull()).groupBy("cod_amie").agg(
        F.min("anio_lectivo").alias("first"), F.max("anio_lectivo").alias("last"))
    united = connected_components(code_links(clean)).select(F.col("node").alias("cod_amie"), "component")
    codes = codes.join(united, "cod_amie", "left").withColumn("school_id", F.coalesce("component", "cod_amie"))
    schools = codes.groupBy("school_id").agg(F.count(F.lit(1)).alias("codes"), F.min("first").alias("first_year"),
                                             F.max("last").alias("last_year"))
    return codes.join(schools, "school_id").select("cod_amie", "school_id", "codes", "first_year", "last_year")


def find_codes(lost: DataFrame, known: DataFrame) -> DataFrame:
    """``lost`` records with ``candidates``, the number of codes that known records of their site have.

    ``cod_amie`` becomes the code if there is exactly one, else null.
    """
    sites = known.select(F.trim("cod_amie").alias("code"), *SITE).distinct().select("code", site_key().alias("site"))
    codes = sites.where(F.col("site").isNotNull()).distinct().groupBy("site").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("code").alias("code"))
    found = lost.withColumn("site", site_key()).join(codes, "site", "left")
    return found.withColumn("cod_amie", F.when(F.col("candidates") == 1, F.col("code"))).withColumn(
        "candidates", F.coalesce("candidates", F.lit(0))).drop("site", "code")


def recovery_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Build the warehouse at ``target`` from all records that keep its rules, those with a recovered code included.

    Only records whose sole fault is a missing code are looked up. All others, and those
    for which no single code is found, go to the table ``quarantine`` with their
    reasons. A rerun writes the same tables. Returns the records looked up.
    """
    checked = stored_records(record_reasons(reg.clean_text_records(raw)))
    kept = kept_records(checked)
    lost = checked.where(F.col("reasons") == F.array(F.lit("no_code"))).drop("reasons")
    write_table(find_codes(lost, kept), target, "looked_up", "overwrite")
    looked_up = read_table(spark, target, "looked_up")

    recovered = looked_up.where(F.col("cod_amie").isNotNull()).drop("candidates")
    aside = checked.where(F.size("reasons") > 0).select(reg.POSITION, reg.SOURCE_FILE, F.explode("reasons").alias("reason"))
    write_table(aside.join(recovered.select(reg.POSITION), reg.POSITION, "left_anti"), target, "quarantine", "overwrite")
    overwrite_warehouse(kept.unionByName(recovered), target)
    return looked_up.select(reg.POSITION, reg.SOURCE_FILE, "anio_lectivo", "cod_amie", "candidates")
