"""Registry audits: how schools, labels, files and records behave over time.

All audits run on the clean registry (or the raw extract where the raw text
matters) and are written as aggregations first: a school, a school-year or a
group of identical records that holds a large share of the rows collapses
in the map-side partial aggregate before any shuffle or window sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.missing import MISSING_TOKENS
from padron.functions.numbers import zero_filled_int
from padron.functions.text import is_period_label, looks_like_mojibake, repair_mojibake
from padron.operators.keys import previous_in_group
from padron.plans import registry as reg

YEAR = "anio_lectivo"
SCHOOL = "cod_amie"


def _clean_data_columns(clean: DataFrame) -> list[str]:
    return [c for c in clean.columns if c not in reg.POSITION_COLUMNS]


def _newest_key():
    # Orders records newest first under max(): greatest year, null years
    # last, then smallest file position.
    return F.struct(F.col(YEAR).isNotNull(), F.col(YEAR), -F.col(reg.POSITION))


def _oldest_key():
    # Orders records oldest first under min(): smallest year, null years
    # last, then smallest file position.
    return F.struct(F.col(YEAR).isNull(), F.col(YEAR), F.col(reg.POSITION))


def _school_years(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col(SCHOOL).isNotNull() & F.col(YEAR).isNotNull())
            .groupBy(SCHOOL, YEAR).agg(F.count(F.lit(1)).alias("records")))


def school_openings_closures(clean: DataFrame) -> DataFrame:
    """Per school year: active schools, first appearances and last appearances."""
    years = _school_years(clean)
    spans = years.groupBy(SCHOOL).agg(F.min(YEAR).alias("first"), F.max(YEAR).alias("last"))
    active = years.groupBy(YEAR).agg(F.count(F.lit(1)).alias("active"))
    first = spans.groupBy(F.col("first").alias(YEAR)).agg(F.count(F.lit(1)).alias("first_seen"))
    last = spans.groupBy(F.col("last").alias(YEAR)).agg(F.count(F.lit(1)).alias("last_seen"))
    return (active.join(first, YEAR, "left").join(last, YEAR, "left")
            .select(YEAR, "active", F.coalesce("first_seen", F.lit(0)).alias("first_seen"),
                    F.coalesce("last_seen", F.lit(0)).alias("last_seen"))
            .orderBy(YEAR))


def school_activity_span(clean: DataFrame) -> DataFrame:
    """Per school: first and last year, years reported, records, years missing in between."""
    schools = clean.where(F.col(SCHOOL).isNotNull())
    per_school_year = schools.groupBy(SCHOOL, YEAR).agg(F.count(F.lit(1)).alias("n"))
    spans = per_school_year.groupBy(SCHOOL).agg(
        F.min(YEAR).alias("first_year"), F.max(YEAR).alias("last_year"),
        F.count(YEAR).alias("years_active"), F.sum("n").alias("records"))
    # Position of every distinct year label in text order: one row per label.
    labels = (clean.where(F.col(YEAR).isNotNull()).select(YEAR).distinct()
              .withColumn("pos", F.row_number().over(Window.orderBy(YEAR))))
    first_pos = labels.select(F.col(YEAR).alias("first_year"), F.col("pos").alias("p_first"))
    last_pos = labels.select(F.col(YEAR).alias("last_year"), F.col("pos").alias("p_last"))
    located = spans.join(first_pos, "first_year", "left").join(last_pos, "last_year", "left")
    missing = F.coalesce(F.col("p_last") - F.col("p_first") + 1 - F.col("years_active"), F.lit(0))
    return located.select(SCHOOL, "first_year", "last_year", "years_active",
                          F.col("records").cast("long"), missing.cast("long").alias("missing_years"))


def schools_changed_province(clean: DataFrame) -> DataFrame:
    """Schools reported under two or more non-zero province codes."""
    rows = clean.where(F.col(SCHOOL).isNotNull() & (F.col("cod_provincia") != 0))
    per_code = rows.groupBy(SCHOOL, "cod_provincia").agg(
        F.min(_oldest_key()).alias("oldest"), F.max(_newest_key()).alias("newest"))
    per_school = per_code.groupBy(SCHOOL).agg(
        F.count(F.lit(1)).alias("codes"),
        F.min(F.struct("oldest", "cod_provincia")).alias("o"),
        F.max(F.struct("newest", "cod_provincia")).alias("n"))
    return (per_school.where(F.col("codes") >= 2)
            .select(SCHOOL, "codes", F.col("o.cod_provincia").alias("first_code"),
                    F.col("n.cod_provincia").alias("newest_code")))


def schools_renamed(clean: DataFrame) -> DataFrame:
    """Schools reported under two or more names, with the name the dimension keeps."""
    rows = clean.where(F.col(SCHOOL).isNotNull())
    per_name = rows.groupBy(SCHOOL, "nombre_institucion").agg(F.max(_newest_key()).alias("newest"))
    per_school = per_name.groupBy(SCHOOL).agg(
        F.count("nombre_institucion").alias("names"),
        F.max(F.struct("newest", "nombre_institucion")).alias("n"))
    return (per_school.where(F.col("names") >= 2)
            .select(SCHOOL, "names", F.col("n.nombre_institucion").alias("newest_name")))


def repeated_school_years(clean: DataFrame) -> DataFrame:
    """School-years with two or more records, and whether the repeats are identical."""
    content = F.struct(*[F.col(c) for c in _clean_data_columns(clean)])
    rows = clean.where(F.col(SCHOOL).isNotNull() & F.col(YEAR).isNotNull())
    grouped = rows.groupBy(SCHOOL, YEAR).agg(
        F.count(F.lit(1)).alias("records"), F.min(content).alias("lo"), F.max(content).alias("hi"))
    return (grouped.where(F.col("records") >= 2)
            .select(SCHOOL, YEAR, "records", (F.col("lo") == F.col("hi")).alias("all_identical")))


def sex_count_mismatch(raw: DataFrame) -> DataFrame:
    """Records whose female and male counts do not add up to the total."""
    text = reg.clean_text_records(raw)

    def gap(total, female, male):
        present = F.col(total).isNotNull() & F.col(female).isNotNull() & F.col(male).isNotNull()
        value = zero_filled_int(total) - zero_filled_int(female) - zero_filled_int(male)
        return F.when(present, value)

    cols = text.columns
    students = gap("total_estudiantes", "estudiantes_f", "estudiantes_m") \
        if "estudiantes_f" in cols else F.lit(None).cast("int")
    teachers = gap("total_docentes", "docentes_f", "docentes_m") \
        if "docentes_f" in cols else F.lit(None).cast("int")
    out = text.select(reg.POSITION, SCHOOL, YEAR, students.alias("students_gap"),
                      teachers.alias("teachers_gap"))
    return out.where((F.col("students_gap") != 0) | (F.col("teachers_gap") != 0))


def period_label_check(clean: DataFrame) -> DataFrame:
    """School-year labels that are null or not 'YYYY-YYYY Inicio' with consecutive years."""
    labels = clean.groupBy(YEAR).agg(F.count(F.lit(1)).alias("records"))
    return labels.where(F.col(YEAR).isNull() | ~is_period_label(YEAR))


def text_encoding_audit(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw text values that look like UTF-8 read as Latin-1, with their repair."""
    data = reg.data_columns(raw)
    suspect_any = F.lit(False)
    for c in data:
        suspect_any = suspect_any | F.coalesce(looks_like_mojibake(F.col(f"`{c}`")), F.lit(False))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("bad_value"))
                                for c in data]))
    values = (raw.where(suspect_any).select(cells.alias("cell")).select("cell.*")
              .where(looks_like_mojibake("bad_value") & ~F.col("bad_value").isin(*tokens)))
    return (values.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("records"))
            .select("column_name", "bad_value", repair_mojibake("bad_value").alias("repaired"), "records"))


def code_name_variants(clean: DataFrame) -> DataFrame:
    """Province and canton codes written with more than one name."""
    levels = []
    for level, code, name in (("provincia", "cod_provincia", "provincia"), ("canton", "cod_canton", "canton")):
        counts = (clean.where((F.col(code) != 0) & F.col(name).isNotNull())
                  .groupBy(F.col(code).alias("code"), F.col(name).alias("name"))
                  .agg(F.count(F.lit(1)).alias("records")))
        names = F.count(F.lit(1)).over(Window.partitionBy("code"))
        levels.append(counts.withColumn("__names", names).where(F.col("__names") >= 2)
                      .select(F.lit(level).alias("level"), "code", "name", "records"))
    return levels[0].unionByName(levels[1])


def extract_file_audit(raw: DataFrame) -> DataFrame:
    """Per source file: records, empty and repeated records, schools, year range."""
    all_records = raw.groupBy(reg.SOURCE_FILE).agg(F.count(F.lit(1)).alias("records"))
    clean = reg.clean_registry(raw)
    data = _clean_data_columns(clean)
    # Copies of a record collapse per file first, so a group of identical
    # records is at most one row per file when the earliest copy is found.
    per_file = clean.groupBy(*data, reg.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("copies"), F.min(reg.POSITION).alias("first_here"))
    earliest = F.min("first_here").over(Window.partitionBy(*data))
    original = F.when(F.col("first_here") == F.col("__earliest"), 1).otherwise(0)
    kept = per_file.withColumn("__earliest", earliest).groupBy(reg.SOURCE_FILE).agg(
        F.sum("copies").alias("kept"), F.count_distinct(SCHOOL).alias("schools"),
        F.min(YEAR).alias("first_year"), F.max(YEAR).alias("last_year"),
        F.sum(F.col("copies") - original).alias("repeated_records"))
    return (all_records.join(kept, reg.SOURCE_FILE, "left")
            .select(reg.SOURCE_FILE, "records",
                    (F.col("records") - F.coalesce("kept", F.lit(0))).alias("empty_records"),
                    F.coalesce("schools", F.lit(0)).alias("schools"), "first_year", "last_year",
                    F.coalesce("repeated_records", F.lit(0)).cast("long").alias("repeated_records")))


def late_corrections(clean: DataFrame) -> DataFrame:
    """Records of the corrections file restating a school-year reported earlier."""
    data = _clean_data_columns(clean)
    rows = clean.where(F.col(SCHOOL).isNotNull() & F.col(YEAR).isNotNull()).select(
        reg.POSITION, reg.SOURCE_FILE, *data, F.struct(*[F.col(c) for c in data]).alias("__content"))
    with_prev = previous_in_group(rows, [SCHOOL, YEAR], reg.POSITION, ["__content"], "__prev")
    return (with_prev.where(F.col(reg.SOURCE_FILE).contains("correcciones") & F.col("__prev").isNotNull())
            .select(reg.POSITION, SCHOOL, YEAR,
                    F.col(f"__prev.{reg.POSITION}").alias("earlier_src_line"),
                    (F.col("__content") == F.col("__prev.__content")).alias("identical")))


def amie_province_mismatch(clean: DataFrame) -> DataFrame:
    """Records whose code's two-digit province prefix differs from the reported province code."""
    prefix = F.substring(SCHOOL, 1, 2).cast("int")
    rows = clean.where(F.col(SCHOOL).rlike("^[0-9]{2}") & (F.col("cod_provincia") != 0))
    return (rows.select(reg.POSITION, SCHOOL, YEAR, "cod_provincia", prefix.alias("prefix_code"))
            .where(F.col("prefix_code") != F.col("cod_provincia")))


TRACKED = ("nombre_institucion", "sostenimiento", "area", "nivel_educacion", "provincia", "canton", "parroquia")


def school_versions(clean: DataFrame) -> DataFrame:
    """Type-2 history with ``src_line``, the record that represents the school in the version's first year."""
    rows = clean.where(F.col(SCHOOL).isNotNull() & F.col(YEAR).isNotNull())
    tracked = F.struct(*[F.col(c) for c in TRACKED])
    # The first record of each school-year represents it.
    per_year = rows.groupBy(SCHOOL, YEAR).agg(
        F.min(F.struct(F.col(reg.POSITION), tracked.alias("t"))).alias("r")
    ).select(SCHOOL, YEAR, f"r.{reg.POSITION}", F.col("r.t").alias("t"))
    by_year = Window.partitionBy(SCHOOL).orderBy(YEAR)
    changed = F.when(F.lag("t").over(by_year).eqNullSafe(F.col("t")), 0).otherwise(1)
    runs = (per_year.withColumn("__new", changed)
            .withColumn("__run", F.sum("__new").over(by_year.rowsBetween(Window.unboundedPreceding, 0))))
    spans = runs.groupBy(SCHOOL, "__run").agg(
        F.min(YEAR).alias("valid_from"), F.max(YEAR).alias("valid_to"), F.first("t").alias("t"),
        F.min_by(reg.POSITION, YEAR).alias(reg.POSITION))
    last_year = F.max("valid_to").over(Window.partitionBy(SCHOOL))
    return spans.select(
        reg.POSITION, SCHOOL, "valid_from", "valid_to", (F.col("valid_to") == last_year).alias("is_current"),
        *[F.col(f"t.{c}").alias(c) for c in TRACKED])


def school_history_scd2(clean: DataFrame) -> DataFrame:
    """Type-2 history: one row per run of years with unchanged tracked attributes."""
    return school_versions(clean).drop(reg.POSITION)


def extract_reconciliation(main_clean: DataFrame, annex_clean: DataFrame) -> DataFrame:
    """School-years reported by both extracts, with their differences in totals.

    Both inputs are clean records (the supplementary one with non-numeric
    counts already set aside). Each side is summed per school-year before
    the join, so the join sees one row per pair and side.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return (df.where(F.col(SCHOOL).isNotNull() & F.col(YEAR).isNotNull())
                .groupBy(SCHOOL, YEAR)
                .agg(F.count(F.lit(1)).alias(f"{prefix}_records"),
                     F.sum("total_estudiantes").alias(f"{prefix}_students"),
                     F.sum("total_docentes").alias(f"{prefix}_teachers")))

    both = side(main_clean, "main").join(side(annex_clean, "anexo"), [SCHOOL, YEAR])
    return both.select(
        SCHOOL, YEAR, "main_records", "anexo_records",
        (F.col("anexo_students") - F.col("main_students")).alias("students_diff"),
        (F.col("anexo_teachers") - F.col("main_teachers")).alias("teachers_diff"))


# Reference SQL for the audits, runnable in DuckDB over the raw extract
# registered as ``registro``; the clean records come from the build's
# common table expressions.
def _with_clean(body: str) -> str:
    return f"WITH {reg.BUILD_CTES_SQL}\n{body}"


SCHOOL_OPENINGS_CLOSURES_SQL = f"""WITH {reg.BUILD_CTES_SQL},
sy AS (SELECT DISTINCT cod_amie, anio_lectivo FROM clean
       WHERE cod_amie IS NOT NULL AND anio_lectivo IS NOT NULL),
span AS (SELECT cod_amie, MIN(anio_lectivo) AS f, MAX(anio_lectivo) AS l FROM sy GROUP BY cod_amie)
SELECT y.anio_lectivo, CAST(COUNT(*) AS BIGINT) AS active,
       CAST((SELECT COUNT(*) FROM span WHERE f = y.anio_lectivo) AS BIGINT) AS first_seen,
       CAST((SELECT COUNT(*) FROM span WHERE l = y.anio_lectivo) AS BIGINT) AS last_seen
FROM sy y GROUP BY y.anio_lectivo"""

SCHOOLS_RENAMED_SQL = _with_clean("""
SELECT r.cod_amie, r.names, n.nombre_institucion AS newest_name
FROM (SELECT cod_amie, CAST(COUNT(DISTINCT nombre_institucion) AS BIGINT) AS names FROM clean
      WHERE cod_amie IS NOT NULL GROUP BY cod_amie HAVING COUNT(DISTINCT nombre_institucion) >= 2) r
JOIN (SELECT cod_amie, nombre_institucion,
             row_number() OVER (PARTITION BY cod_amie ORDER BY anio_lectivo DESC NULLS LAST, src_line) AS rn
      FROM clean WHERE cod_amie IS NOT NULL) n ON n.cod_amie = r.cod_amie AND n.rn = 1""")

PERIOD_LABEL_CHECK_SQL = _with_clean("""
SELECT anio_lectivo, CAST(COUNT(*) AS BIGINT) AS records FROM clean
WHERE anio_lectivo IS NULL
   OR NOT regexp_full_match(anio_lectivo, '[0-9]{4}-[0-9]{4} Inicio')
   OR CAST(substr(anio_lectivo, 6, 4) AS INTEGER) <> CAST(substr(anio_lectivo, 1, 4) AS INTEGER) + 1
GROUP BY anio_lectivo""")

AMIE_PROVINCE_MISMATCH_SQL = _with_clean("""
SELECT src_line, cod_amie, anio_lectivo, cod_provincia, CAST(substr(cod_amie, 1, 2) AS INTEGER) AS prefix_code
FROM clean
WHERE regexp_matches(cod_amie, '^[0-9]{2}') AND cod_provincia <> 0
  AND CAST(substr(cod_amie, 1, 2) AS INTEGER) <> cod_provincia""")

LATE_CORRECTIONS_SQL = _with_clean("""
SELECT src_line, cod_amie, anio_lectivo, earlier_src_line, identical FROM (
  SELECT src_line, source_file, cod_amie, anio_lectivo,
         lag(src_line) OVER w AS earlier_src_line,
         lag(row(anio_lectivo, zona, provincia, cod_provincia, canton, cod_canton, parroquia, cod_parroquia,
                 distrito, cod_amie, nombre_institucion, nivel_educacion, sostenimiento, area,
                 regimen_escolar, jornada, docentes_f, docentes_m, total_docentes, estudiantes_f,
                 estudiantes_m, total_estudiantes)) OVER w
           IS NOT DISTINCT FROM
         row(anio_lectivo, zona, provincia, cod_provincia, canton, cod_canton, parroquia, cod_parroquia,
             distrito, cod_amie, nombre_institucion, nivel_educacion, sostenimiento, area,
             regimen_escolar, jornada, docentes_f, docentes_m, total_docentes, estudiantes_f,
             estudiantes_m, total_estudiantes) AS identical
  FROM clean WHERE cod_amie IS NOT NULL AND anio_lectivo IS NOT NULL
  WINDOW w AS (PARTITION BY cod_amie, anio_lectivo ORDER BY src_line))
WHERE source_file LIKE '%correcciones%' AND earlier_src_line IS NOT NULL""")

SCHOOLS_CHANGED_PROVINCE_SQL = _with_clean("""
SELECT cod_amie, codes, first_code, newest_code FROM (
  SELECT cod_amie,
         CAST(COUNT(DISTINCT cod_provincia) OVER (PARTITION BY cod_amie) AS BIGINT) AS codes,
         first_value(cod_provincia) OVER (PARTITION BY cod_amie
             ORDER BY anio_lectivo ASC NULLS LAST, src_line ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_code,
         first_value(cod_provincia) OVER (PARTITION BY cod_amie
             ORDER BY anio_lectivo DESC NULLS LAST, src_line ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS newest_code,
         row_number() OVER (PARTITION BY cod_amie ORDER BY src_line) AS rn
  FROM clean WHERE cod_amie IS NOT NULL AND cod_provincia <> 0)
WHERE rn = 1 AND codes >= 2""")

CODE_NAME_VARIANTS_SQL = _with_clean("""
SELECT level, code, name, records FROM (
  SELECT level, code, name, records, COUNT(*) OVER (PARTITION BY level, code) AS names FROM (
    SELECT 'provincia' AS level, cod_provincia AS code, provincia AS name, CAST(COUNT(*) AS BIGINT) AS records
    FROM clean WHERE cod_provincia <> 0 AND provincia IS NOT NULL GROUP BY cod_provincia, provincia
    UNION ALL
    SELECT 'canton', cod_canton, canton, CAST(COUNT(*) AS BIGINT)
    FROM clean WHERE cod_canton <> 0 AND canton IS NOT NULL GROUP BY cod_canton, canton))
WHERE names >= 2""")

REPEATED_SCHOOL_YEARS_SQL = _with_clean("""
SELECT cod_amie, anio_lectivo, CAST(COUNT(*) AS BIGINT) AS records,
       COUNT(DISTINCT row(zona, provincia, cod_provincia, canton, cod_canton, parroquia, cod_parroquia,
                          distrito, nombre_institucion, nivel_educacion, sostenimiento, area,
                          regimen_escolar, jornada, docentes_f, docentes_m, total_docentes, estudiantes_f,
                          estudiantes_m, total_estudiantes)) = 1 AS all_identical
FROM clean WHERE cod_amie IS NOT NULL AND anio_lectivo IS NOT NULL
GROUP BY cod_amie, anio_lectivo HAVING COUNT(*) >= 2""")
