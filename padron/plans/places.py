"""Places stored once, however their names are written.

Names of provinces, cantons and parishes arrive in different case, with outer spaces
or with damaged encoding, and codes are sometimes missing. Left as they are,
one place becomes several locations and reports split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import looks_like_mojibake, repair_mojibake
from padron.operators.keys import null_safe_lookup
from padron.operators.numbering import number_rows
from padron.plans import registry as reg
from padron.plans.etl import quarantine_build
from padron.sources.tables import read_table
from padron.sources.warehouse import write_table

TEXTS = ("provincia", "canton", "parroquia", "zona", "regimen_escolar")


def conform_text(col: Column) -> Column:
    """Damaged encoding repaired where that succeeds, outer spaces removed, upper case; null if nothing is left.

    Accents and inner spaces still tell names apart.
    """
    sound = F.when(looks_like_mojibake(col), F.coalesce(repair_mojibake(col), col)).otherwise(col)
    return F.nullif(F.upper(F.trim(sound)), F.lit(""))


def _fill_code(places: DataFrame, code: str, names: list[str]) -> DataFrame:
    """Give a zero code the only other code that places of the same names have, if there is exactly one."""
    known = places.where(F.col(code) != 0).groupBy(*names).agg(F.min(code).alias("low"), F.max(code).alias("high"))
    known = known.where("low = high").select(*names, F.col("low").alias("__code"))
    filled = F.when(F.col(code) == 0, F.coalesce("__code", F.lit(0))).otherwise(F.col(code))
    # Plain equality: a null name finds no code.
    return places.join(known, names, "left").withColumn(code, filled).drop("__code")


def written_places(clean: DataFrame) -> DataFrame:
    """Distinct locations as written, with their records and first position."""
    return clean.groupBy(*reg.LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"), F.min(reg.POSITION).alias("first"))


def conform_places(written: DataFrame) -> DataFrame:
    """Each location as written (``w0`` to ``w6``) with its conformed columns, records and first position.

    Missing codes are looked for among all locations, so ``written`` is read several times.
    """
    places = written.select("records", "first", *[F.col(c).alias(f"w{k}") for k, c in enumerate(reg.LOCATION_COLUMNS)],
                            *[(conform_text(F.col(c)) if c in TEXTS else F.col(c)).alias(c) for c in reg.LOCATION_COLUMNS])
    return _fill_code(_fill_code(places, "cod_provincia", ["provincia"]), "cod_canton", ["provincia", "canton"])


def conformed_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Build the warehouse with conformed locations at ``target``.

    Records that break a warehouse rule go to the table ``quarantine``. Returns
    the locations with ``variants``, the spellings that each unites, and ``records``.
    """
    quarantined, kept = quarantine_build(raw)
    write_table(quarantined, target, "quarantine", "overwrite")
    # Stored, the distinct locations are gathered from the records only once.
    write_table(written_places(kept), target, "written_places", "overwrite")
    write_table(conform_places(read_table(spark, target, "written_places")), target, "place_spellings", "overwrite")
    written = read_table(spark, target, "place_spellings")
    united = written.groupBy(*reg.LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("records").alias("records"), F.min("first").alias("first"))
    write_table(number_rows(united, "first", "id_ubicacion"), target, "conformed_places", "overwrite",
                (*reg.DIM_LOCATION_COLUMNS, "variants", "records"))
    places = read_table(spark, target, "conformed_places")
    write_table(places, target, "dim_ubicacion", "overwrite", reg.DIM_LOCATION_COLUMNS)

    ids = null_safe_lookup(written, places, reg.LOCATION_COLUMNS, "id_ubicacion").select(
        "id_ubicacion", *[F.col(f"w{k}").alias(c) for k, c in enumerate(reg.LOCATION_COLUMNS)])
    write_table(reg.dim_institution(kept, ids), target, "dim_institucion", "overwrite", reg.DIM_INSTITUTION_COLUMNS)
    write_table(reg.fact_enrolment(kept), target, "fact_matricula", "overwrite", reg.FACT_COLUMNS)
    return places
