"""Job entry points: each takes a session and the folder holding the tables.

The folder holds the raw extracts (``registro``, ``registro_anexo``) and the
stored warehouse (``dim_ubicacion``, ``dim_institucion``, ``fact_matricula``)
as Parquet. Each job returns a lazy DataFrame; jobs that load or stream write
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.ratios import guarded_ratio
from padron.plans import audits, etl, forecast, history, identity, loads, master, places, repair, reports
from padron.streaming import registry as streaming
from padron.streaming import warehouse as warehouse_stream
from padron.plans import registry as reg
from padron.plans.reports import DEFAULT_PERIOD
from padron.operators import constraints, profiling
from padron.operators.keys import latest_per_key, null_safe_lookup
from padron.operators.numbering import number_rows
from padron.session import configure_session, lasting_work_dir, new_work_dir
from padron.sources.extract import raw_scan as _raw_scan
from padron.sources.extract import read_extract_parquet
from padron.sources.tables import read_table, read_warehouse, table_path
from padron.sources.warehouse import write_table

log = logging.getLogger(__name__)


def _extract(spark: SparkSession, folder: str, name: str = "registro") -> DataFrame:
    configure_session(spark)
    return read_extract_parquet(spark, folder, name)


def _clean(spark: SparkSession, folder: str, name: str = "registro") -> DataFrame:
    return reg.clean_registry(_extract(spark, folder, name))


def _stored(spark: SparkSession, folder: str):
    configure_session(spark)
    return read_warehouse(spark, folder)


# ---------------------------------------------------------------- extract


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract, tokens as null, every value as text; ``src_line`` gives the file order."""
    return _raw_scan(_extract(spark, folder))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the records that carry any data."""
    return reg.nonempty_records(_extract(spark, folder)).select("src_line", "source_file")


def normalise_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and warehouse header names of both extracts."""
    rows = []
    for name in ("registro", "registro_anexo"):
        raw = _extract(spark, folder, name)
        for pos, (raw_name, clean_name) in enumerate(reg.registry_header_map(raw), start=1):
            rows.append((name, pos, raw_name, clean_name))
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, clean_name string")


def clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The clean registry: one typed row per non-empty record."""
    return _clean(spark, folder)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and data columns of the raw extract."""
    raw = _extract(spark, folder)
    return profiling.table_shape(raw, len(reg.data_columns(raw)))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per raw column, for columns that have some."""
    raw = _extract(spark, folder)
    return profiling.null_counts(raw, reg.data_columns(raw))


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column's type inferred from all of its values."""
    raw = _extract(spark, folder)
    return profiling.column_profile(raw, reg.data_columns(raw)).select("column_name", "inferred_type")


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: position, inferred type, non-null and missing counts.

    The extract's size and its first five records are logged.
    """
    raw = _extract(spark, folder)
    for row in [*table_shape(spark, folder).collect(), *head_rows(spark, folder).collect()]:
        log.info("%s", row.asDict())
    return profiling.column_profile(raw, reg.data_columns(raw))


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five records of the raw extract in file order."""
    return profiling.head(_raw_scan(_extract(spark, folder)), "src_line", 5)


# ---------------------------------------------------------------- build


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free 1..N numbers of the non-empty records in file order."""
    kept = reg.nonempty_records(_extract(spark, folder)).select("src_line")
    return number_rows(kept, "src_line", "row_id")


def newest_record_per_school(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's newest clean record: code, position and school year."""
    clean = _clean(spark, folder)
    return latest_per_key(clean, "cod_amie", "anio_lectivo", "src_line").select(
        "cod_amie", "src_line", "anio_lectivo")


def key_lookup_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Location id of every clean record, null matching null."""
    clean = _clean(spark, folder)
    located = null_safe_lookup(clean.select("src_line", *reg.LOCATION_COLUMNS),
                               reg.dim_location(clean), reg.LOCATION_COLUMNS, "id_ubicacion")
    return located.select("src_line", "id_ubicacion")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension built from the extract."""
    return reg.dim_location(_clean(spark, folder))


def dim_institution(spark: SparkSession, folder: str) -> DataFrame:
    """The school dimension built from the extract."""
    clean = _clean(spark, folder)
    return reg.dim_institution(clean, reg.dim_location(clean))


def fact_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    """The enrolment fact built from the extract."""
    return reg.fact_enrolment(_clean(spark, folder))


# ---------------------------------------------------------------- reports on the stored warehouse


def teacher_load(spark: SparkSession, folder: str) -> DataFrame:
    """Students per teacher by province, 2023-2024, stored warehouse."""
    return reports.teacher_load(*_stored(spark, folder))


def gender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Female share of students by education type, 2023-2024, stored warehouse."""
    fact, inst, _ = _stored(spark, folder)
    return reports.gender_share(fact, inst)


def enrolment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Active schools and students per year in LOJA since 2015-2016, stored warehouse."""
    return reports.enrolment_trend(*_stored(spark, folder))


def teacher_load_by_canton(spark: SparkSession, folder: str) -> DataFrame:
    return reports.teacher_load_by_canton(*_stored(spark, folder))


def teacher_load_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reports.teacher_load_all_periods(*_stored(spark, folder))


def gender_share_teachers(spark: SparkSession, folder: str) -> DataFrame:
    fact, inst, _ = _stored(spark, folder)
    return reports.gender_share_teachers(fact, inst)


def gender_share_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gender_share_by_province(*_stored(spark, folder))


def gender_share_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    fact, inst, _ = _stored(spark, folder)
    return reports.gender_share_all_periods(fact, inst)


def enrolment_trend_all_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return reports.enrolment_trend_all_provinces(*_stored(spark, folder))


def funding_share(spark: SparkSession, folder: str) -> DataFrame:
    fact, inst, _ = _stored(spark, folder)
    return reports.funding_share(fact, inst)


def area_teacher_load(spark: SparkSession, folder: str) -> DataFrame:
    fact, inst, _ = _stored(spark, folder)
    return reports.area_teacher_load(fact, inst)


def enrolment_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.enrolment_yoy_change(*_stored(spark, folder))


def enrolment_change_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly change in students per province, by schools that continue, open and close."""
    return reports.enrolment_change_sources(*_stored(spark, folder))


def enrolment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Students expected per school in the coming school year, and the last year as it would have been forecast."""
    return forecast.enrolment_forecast(_stored(spark, folder)[0])


def zero_teacher_schools(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zero_teacher_schools(*_stored(spark, folder))


def largest_schools_per_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.largest_schools_per_province(*_stored(spark, folder))


def snowflake_fact_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.snowflake_fact_view(*_stored(spark, folder))


def approx_distinct_schools(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_schools(*_stored(spark, folder))


def approx_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_ratio_quantiles(*_stored(spark, folder))


# ---------------------------------------------------------------- reports straight from the extract


def _facts_and_schools(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """What the reports use of a build: facts without their ids, and schools with their own location columns.

    A school's location is that of its newest record, so no location table is needed.
    """
    clean = _clean(spark, folder)
    return reg.fact_measures(clean), reg.newest_records(clean)


def teacher_load_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Students per teacher by province, built straight from the extract."""
    return reports.teacher_load(*_facts_and_schools(spark, folder))


def gender_share_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Female share by education type, built straight from the extract."""
    return reports.gender_share(*_facts_and_schools(spark, folder))


def enrolment_trend_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Active schools and students per year in LOJA, built straight from the extract."""
    return reports.enrolment_trend(*_facts_and_schools(spark, folder))


def teacher_load_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Students per teacher by the province each record reports."""
    return reports.teacher_load_as_reported(_clean(spark, folder))


# ---------------------------------------------------------------- audits


def school_openings_closures(spark: SparkSession, folder: str) -> DataFrame:
    return audits.school_openings_closures(_clean(spark, folder))


def school_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return audits.school_activity_span(_clean(spark, folder))


def schools_changed_province(spark: SparkSession, folder: str) -> DataFrame:
    return audits.schools_changed_province(_clean(spark, folder))


def schools_renamed(spark: SparkSession, folder: str) -> DataFrame:
    return audits.schools_renamed(_clean(spark, folder))


def repeated_school_years(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_school_years(_clean(spark, folder))


def sex_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.sex_count_mismatch(_extract(spark, folder))


def period_label_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.period_label_check(_clean(spark, folder))


def text_encoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.text_encoding_audit(_extract(spark, folder))


def code_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.code_name_variants(_clean(spark, folder))


def extract_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.extract_file_audit(_extract(spark, folder))


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_corrections(_clean(spark, folder))


def amie_province_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.amie_province_mismatch(_clean(spark, folder))


def school_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return audits.school_history_scd2(_clean(spark, folder))


# ---------------------------------------------------------------- checks of the stored warehouse


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    fact, inst, loc = _stored(spark, folder)
    return {"dim_ubicacion": loc, "dim_institucion": inst, "fact_matricula": fact}


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated primary keys of the stored tables."""
    return constraints.primary_key_report(_tables(spark, folder), reg.PRIMARY_KEYS)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """References of the stored tables without a parent."""
    return constraints.foreign_key_report(_tables(spark, folder), reg.FOREIGN_KEYS)


def check_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per bounded column of the stored tables, the values out of bounds."""
    return constraints.bounds_report(_tables(spark, folder), reg.WAREHOUSE_SPEC)


def append_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of a new build from the extract that already exist in the stored tables."""
    stored, clean = _tables(spark, folder), _clean(spark, folder)
    schools = clean.select("cod_amie").where(F.col("cod_amie").isNotNull()).distinct()
    conflicts = {"dim_institucion": stored["dim_institucion"].join(schools, "cod_amie", "left_semi")}
    # Built ids run from 1 to the number of rows, so no built row is needed to compare them.
    for table, rows in (("dim_ubicacion", reg.distinct_locations(clean)), ("fact_matricula", clean)):
        last = rows.agg(F.count(F.lit(1))).scalar()
        conflicts[table] = stored[table].where(F.col(reg.PRIMARY_KEYS[table]).between(F.lit(1), last))
    parts = [rows.select(F.lit(table).alias("table_name"), F.col(reg.PRIMARY_KEYS[table]).cast("string").alias("key_value"))
             .distinct() for table, rows in conflicts.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stored_ratio_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose ratio disagrees with the ratio rule on their own counts."""
    fact, _, _ = _stored(spark, folder)
    expected = guarded_ratio("total_estudiantes", "total_docentes")
    return (fact.select("id_matricula", F.col("ratio_est_docente").alias("stored"), expected.alias("expected"))
            .where(~F.col("stored").eqNullSafe(F.col("expected"))))


def unused_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored locations no stored school points to."""
    _, inst, loc = _stored(spark, folder)
    used = inst.select("id_ubicacion").where(F.col("id_ubicacion").isNotNull()).distinct()
    return loc.join(used, "id_ubicacion", "left_anti").select("id_ubicacion", "provincia", "canton", "parroquia")


def duplicate_location_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Stored locations repeating another location's seven columns under a larger id."""
    _, _, loc = _stored(spark, folder)
    smallest = F.min("id_ubicacion").over(Window.partitionBy(*reg.LOCATION_COLUMNS))
    return (loc.withColumn("same_as", smallest)
            .where(F.col("id_ubicacion") != F.col("same_as"))
            .select("id_ubicacion", "same_as"))


# ---------------------------------------------------------------- ETL runs (write under the checkpoint folder)


def registry_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and append the warehouse to a new target; returns the violations."""
    raw = _extract(spark, folder)
    run = new_work_dir(spark, "registry-etl")
    return etl.checked_append(spark, raw, f"{run}/warehouse", f"{run}/violations.parquet")


def registry_etl_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine bad records and overwrite the warehouse from the rest; returns the quarantine."""
    raw = _extract(spark, folder)
    return etl.quarantine_load(spark, raw, f"{new_work_dir(spark, 'registry-quarantine')}/warehouse")


def warehouse_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resumable load of the quarantine build; returns the finished fact table."""
    raw = _extract(spark, folder)
    return etl.resumable_quarantine_load(spark, raw, f"{lasting_work_dir(spark, 'registry-resume', folder)}/warehouse")


def registry_etl_two_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Main and supplementary extracts loaded as one warehouse; returns the facts."""
    main = _extract(spark, folder, "registro")
    annex = _extract(spark, folder, "registro_anexo")
    target = f"{new_work_dir(spark, 'registry-two-extracts')}/warehouse"
    return etl.two_extract_load(spark, main, annex, target)


def location_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored locations plus the registry's new ones."""
    stored = _tables(spark, folder)
    return etl.location_dim_merge(stored["dim_ubicacion"], _clean(spark, folder))


def school_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Type-1 merge of the stored school dimension with the registry."""
    stored = _tables(spark, folder)
    clean = _clean(spark, folder)
    merged = etl.location_dim_merge(stored["dim_ubicacion"], clean)
    return etl.school_dim_upsert(stored["dim_institucion"], merged, clean)


def _versioned(spark: SparkSession, folder: str, purpose: str) -> str:
    """A new versioned warehouse whose first version is the stored one."""
    root = new_work_dir(spark, purpose)
    loads.store_warehouse(spark, root, _tables(spark, folder))
    return root


def warehouse_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """New school years appended to the stored warehouse, as its next version; returns the new facts."""
    return loads.append_new_years(spark, _versioned(spark, folder, "incremental-append"), _clean(spark, folder))


def warehouse_year_reload(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One school year of the stored facts replaced by the registry's records of it; returns all facts."""
    return loads.reload_year(spark, _versioned(spark, folder, "year-reload"), _clean(spark, folder), period)


def warehouse_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored warehouse, new years and a reloaded year as three versions; returns what each of them changed."""
    root, run = _versioned(spark, folder, "versions"), new_work_dir(spark, "versions-records")
    # Both loads read the records many times; stored, they are cleaned once.
    write_table(_clean(spark, folder), run, "records", "overwrite")
    clean = read_table(spark, run, "records")
    loads.append_new_years(spark, root, clean)
    loads.reload_year(spark, root, clean, DEFAULT_PERIOD)
    return loads.describe_versions(spark, root)


def school_dim_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with the attributes that their school had in their own year."""
    return history.history_load(spark, _extract(spark, folder), new_work_dir(spark, "school-history"))


def warehouse_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the stored warehouse that a repair mended or set aside."""
    return repair.repair_warehouse(spark, _tables(spark, folder), _clean(spark, folder), new_work_dir(spark, "repair"))


def registry_etl_conformed_places(spark: SparkSession, folder: str) -> DataFrame:
    """Locations of an ETL run that stores each place once, whatever its spelling."""
    return places.conformed_load(spark, _extract(spark, folder), new_work_dir(spark, "conformed-places"))


def enrolment_master_load(spark: SparkSession, folder: str) -> DataFrame:
    """Both extracts loaded with one record per school site and year; returns the merged records."""
    extracts = {name: _extract(spark, folder, name) for name in ("registro", "registro_anexo")}
    return master.master_load(spark, extracts, new_work_dir(spark, "enrolment-master"))


def quarantine_code_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a school code, with the code found by name and place, loaded under it."""
    return identity.recovery_load(spark, _extract(spark, folder), new_work_dir(spark, "code-recovery"))


def school_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each school code with the school that it and other codes stand for."""
    return identity.school_groups(_clean(spark, folder))


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The declared columns of the warehouse tables, created and filled with the stored rows."""
    target = f"{new_work_dir(spark, 'warehouse-tables')}/warehouse"
    return etl.create_tables(spark, _tables(spark, folder), target)


JDBC_URL_SETTING = "spark.padron.jdbc.url"


def registry_jdbc_load(spark: SparkSession, folder: str) -> DataFrame:
    """Records that keep the warehouse rules, built and appended to the database at ``spark.padron.jdbc.url``."""
    raw = _extract(spark, folder)
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url is None:
        raise ValueError(f"set {JDBC_URL_SETTING} to the target database")
    return etl.jdbc_load(spark, raw, url, {}, new_work_dir(spark, "registry-jdbc"))


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, folder: str, name: str = "registro") -> DataFrame:
    schema = _extract(spark, folder, name).schema
    # As a pattern, the path may be a folder of part files or a single file.
    return streaming.read_landing(spark, table_path(folder, f"{{{name}}}"), schema)


def registry_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the extract into a fact folder partitioned by school year; returns what landed."""
    run = lasting_work_dir(spark, "stream-ingest", folder)
    streaming.ingest_facts(_stream(spark, folder), f"{run}/facts", f"{run}/checkpoint")
    return streaming.read_facts(spark, f"{run}/facts")


def stream_enrolment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed totals per school year and reported province."""
    run = lasting_work_dir(spark, "stream-totals", folder)
    streaming.running_totals(_stream(spark, folder), f"{run}/totals", f"{run}/checkpoint")
    return streaming.read_totals(spark, f"{run}/totals")


def stream_school_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed type-1 school table: each school's newest record."""
    run = lasting_work_dir(spark, "stream-schools", folder)
    streaming.school_upserts(_stream(spark, folder), f"{run}/schools", f"{run}/checkpoint")
    return streaming.read_schools(spark, f"{run}/schools")


def stream_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """All three warehouse tables fed by the streamed extract; returns each fact with its school and place."""
    run = lasting_work_dir(spark, "stream-warehouse", folder)
    warehouse_stream.load_warehouse(_stream(spark, folder), f"{run}/warehouse", f"{run}/checkpoint")
    return warehouse_stream.stored_records(spark, f"{run}/warehouse")


def extract_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """School-years in both extracts and how their totals differ.

    Supplementary records without proper numbers are written to a quarantine table of the run.
    """
    set_aside, annex = etl.quarantine_build(_extract(spark, folder, "registro_anexo"), rules="numbers")
    write_table(set_aside, new_work_dir(spark, "reconciliation"), "quarantine", "overwrite")
    return audits.extract_reconciliation(_clean(spark, folder), annex)


# Reference SQL for the checks of the stored warehouse, runnable in DuckDB
# over the stored tables registered as views under their own names.
CHECK_PRIMARY_KEY_SQL = """
SELECT 'dim_ubicacion' AS table_name, CAST(id_ubicacion AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM dim_ubicacion GROUP BY id_ubicacion HAVING COUNT(*) > 1 OR id_ubicacion IS NULL
UNION ALL
SELECT 'dim_institucion', cod_amie, CAST(COUNT(*) AS BIGINT)
FROM dim_institucion GROUP BY cod_amie HAVING COUNT(*) > 1 OR cod_amie IS NULL
UNION ALL
SELECT 'fact_matricula', CAST(id_matricula AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM fact_matricula GROUP BY id_matricula HAVING COUNT(*) > 1 OR id_matricula IS NULL
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'dim_institucion' AS table_name, 'id_ubicacion' AS column_name,
       CAST(i.id_ubicacion AS VARCHAR) AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM dim_institucion i
WHERE i.id_ubicacion IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_ubicacion u WHERE u.id_ubicacion = i.id_ubicacion)
GROUP BY i.id_ubicacion
UNION ALL
SELECT 'fact_matricula', 'cod_amie', f.cod_amie, CAST(COUNT(*) AS BIGINT)
FROM fact_matricula f
WHERE f.cod_amie IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_institucion i WHERE i.cod_amie = f.cod_amie)
GROUP BY f.cod_amie
"""

UNUSED_LOCATIONS_SQL = """
SELECT u.id_ubicacion, u.provincia, u.canton, u.parroquia
FROM dim_ubicacion u
WHERE NOT EXISTS (SELECT 1 FROM dim_institucion i WHERE i.id_ubicacion = u.id_ubicacion)
"""

DUPLICATE_LOCATION_TUPLES_SQL = """
SELECT id_ubicacion, same_as FROM (
  SELECT id_ubicacion,
         MIN(id_ubicacion) OVER (PARTITION BY provincia, cod_provincia, canton, cod_canton, parroquia,
                                              zona, regimen_escolar) AS same_as
  FROM dim_ubicacion)
WHERE id_ubicacion <> same_as
"""

STORED_RATIO_AUDIT_SQL = """
SELECT id_matricula, stored, expected FROM (
  SELECT id_matricula, ratio_est_docente AS stored,
         CAST(CASE WHEN total_docentes > 0
                   THEN round_even(total_estudiantes / total_docentes * 100, 0) / 100 ELSE 0 END
              AS DECIMAL(10,2)) AS expected
  FROM fact_matricula)
WHERE stored IS DISTINCT FROM expected
"""
