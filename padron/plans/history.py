"""School history as a warehouse table, and facts that point at the version valid in their year.

The school dimension keeps each school's newest attributes only. Here every run of school
years with unchanged attributes is a version with a key of its own, so a report
can use the attributes a school had at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.constraints import orphan_references
from padron.operators.numbering import number_rows
from padron.plans import registry as reg
from padron.plans.audits import school_versions
from padron.plans.etl import quarantine_build
from padron.sources.tables import read_table
from padron.sources.warehouse import write_table

VERSION_KEY = "id_version"


def versioned_facts(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Facts with the ``id_version`` of their school's version valid in their year; null without a year.

    Versions of a school never overlap, so a fact finds one at most. The
    join is on the school and a range of years: a school with very many facts has
    no more versions than years.
    """
    spans = versions.select(F.col("cod_amie").alias("__school"), "valid_from", "valid_to", VERSION_KEY)
    valid = (F.col("cod_amie") == F.col("__school")) & F.col("anio_lectivo").between(F.col("valid_from"), F.col("valid_to"))
    return facts.join(spans, valid, "left").select(*facts.columns, VERSION_KEY)


def history_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write school versions and facts to ``target`` and return the facts with their version's columns.

    Records that break a warehouse rule go to the table ``quarantine``. The load
    fails if a fact points at a version that was not written.
    """
    quarantined, kept = quarantine_build(raw)
    write_table(quarantined, target, "quarantine", "overwrite")
    # Numbering reads its rows twice, so the versions are worked out before.
    write_table(school_versions(kept), target, "unnumbered_versions", "overwrite")
    found = read_table(spark, target, "unnumbered_versions")
    write_table(number_rows(found, reg.POSITION, VERSION_KEY).drop(reg.POSITION), target, "school_versions", "overwrite")
    versions = read_table(spark, target, "school_versions")
    write_table(versioned_facts(reg.fact_enrolment(kept), versions), target, "facts", "overwrite")
    facts = read_table(spark, target, "facts")
    lost = orphan_references(facts, VERSION_KEY, versions, VERSION_KEY).head(1)
    if lost:
        raise ValueError(f"facts point at a missing school version: {lost[0]}")
    return facts.join(versions.drop("cod_amie"), VERSION_KEY, "left").select(
        *reg.FACT_COLUMNS, VERSION_KEY, *[c for c in versions.columns if c not in ("cod_amie", VERSION_KEY)])
