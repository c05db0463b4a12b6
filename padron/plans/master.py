"""One stored record for each school site and year, merged from both extracts.

Offices repeat and correct what they have reported. Stored record by record, a school counts
several times in every sum; here its records of a year become one, in which
the latest correction wins and gaps are filled from the records it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.ratios import guarded_ratio
from padron.plans import registry as reg
from padron.plans.etl import kept_records, overwrite_warehouse, record_reasons, stored_records
from padron.sources.tables import read_table
from padron.sources.warehouse import write_table

#: Added to positions of the second extract, so that they follow all of the first.
_SECOND = 1 << 62
_YEAR_LABEL = r"(?i)\A[0-9]{4}-[0-9]{4} inicio\z"


def _checked(raw: DataFrame) -> DataFrame:
    """Records with trimmed keys and ``reasons``; counts that were not reported are null rather than 0."""
    text = reg.clean_text_records(raw)
    counts = [c for c in reg.COUNT_COLUMNS if c in text.columns]
    text = text.withColumn("given", F.struct(*[F.col(c).isNotNull().alias(c) for c in counts]))
    code, year = [F.nullif(F.trim(c), F.lit("")) for c in ("cod_amie", "anio_lectivo")]
    year = F.when(year.rlike(_YEAR_LABEL), F.concat(F.substring(year, 1, 9), F.lit(" Inicio"))).otherwise(year)
    checked = record_reasons(text, "numbers").withColumns(
        {"cod_amie": F.upper(code), "anio_lectivo": year,
         **{c: F.when(F.col(f"given.{c}"), F.col(c)) for c in counts}}).drop("given")
    lacking = F.array(F.when(F.col("cod_amie").isNull(), F.lit("no_code")), F.when(F.col("anio_lectivo").isNull(), F.lit("no_year")))
    return checked.withColumn("reasons", F.concat("reasons", F.array_compact(lacking)))


def merge_records(records: DataFrame) -> DataFrame:
    """One record per code, year and name (whatever its case and outer spaces), with ``records``, how many it merges.

    ``rank`` orders the records of a site. The first gives every column but the counts;
    each count comes from the first record that has it. Per-sex counts stay null if
    no record comes from an extract that reports them (``per_sex``), other gaps become 0.
    Only the first values are aggregated, so a site with very many records is no burden.
    """
    keys = ("cod_amie", "anio_lectivo")
    whole = [c for c in records.columns if c not in (*keys, *reg.COUNT_COLUMNS, "rank", "per_sex")]
    merged = records.groupBy(*keys, F.upper(F.trim("nombre_institucion")).alias("site")).agg(
        F.min_by(F.struct(*whole), "rank").alias("first"), F.bool_or("per_sex").alias("per_sex"), F.count(F.lit(1)).alias("records"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("rank"))).alias(c) for c in reg.COUNT_COLUMNS])
    filled = [F.coalesce(F.col(c), F.when(F.col("per_sex") | F.lit(c not in reg.OPTIONAL_COUNTS), F.lit(0))).alias(c)
              for c in reg.COUNT_COLUMNS]
    return merged.select(*keys, "first.*", *filled, "records")


def master_load(spark: SparkSession, extracts: dict[str, DataFrame], target: str) -> DataFrame:
    """Merge two extracts, the leading one first, and build the warehouse at ``target`` from the merged records.

    Within an extract later records come first, as corrections are sent last. Records without
    proper numbers, code or year go to the table ``quarantine`` with their reasons. Returns the
    merged records, as kept in the table ``master_records``. A rerun writes the same tables.
    """
    kept, aside = [], []
    for (name, raw), start in zip(extracts.items(), (0, _SECOND), strict=True):
        checked = stored_records(_checked(raw))
        reported = {name for _, name in reg.registry_header_map(raw)}
        aside.append(checked.where(F.size("reasons") > 0).select(
            F.lit(name).alias("extract"), reg.POSITION, reg.SOURCE_FILE, F.explode("reasons").alias("reason")))
        kept.append(kept_records(checked).withColumns({
            "extract": F.lit(name), "position": F.col(reg.POSITION) + F.lit(start), "rank": F.lit(start) - F.col(reg.POSITION),
            "per_sex": F.lit(any(c in reported for c in reg.OPTIONAL_COUNTS))}))
    write_table(aside[0].unionByName(aside[1]), target, "quarantine", "overwrite")
    write_table(merge_records(kept[0].unionByName(kept[1])), target, "master_records", "overwrite")
    master = read_table(spark, target, "master_records")
    overwrite_warehouse(master.drop(reg.POSITION).withColumnRenamed("position", reg.POSITION), target)
    return master.select("extract", reg.POSITION, "cod_amie", "anio_lectivo", "nombre_institucion", *reg.COUNT_COLUMNS,
                         guarded_ratio("total_estudiantes", "total_docentes").alias("ratio_est_docente"), "records")
