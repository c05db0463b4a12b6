"""The school-registry configuration: cleaning and the warehouse build.

Only this module and ``reports`` know the registry's Spanish column names,
which are the data contract of the warehouse:

* ``clean_registry``   raw extract → one typed row per non-empty record;
* ``dim_location``     distinct seven-column locations numbered by first
  appearance;
* ``dim_institution``  each school's newest attributes and location id;
* ``fact_enrolment``   one row per clean record with a gap-free id, six
  counts and the stored students-per-teacher ratio.

Raw extracts carry two position columns besides the data: ``src_line``
(bigint, unique, increasing in file order) and ``source_file``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.missing import MISSING_TOKENS
from padron.functions.numbers import zero_filled_int
from padron.functions.ratios import guarded_ratio
from padron.operators.headers import header_map, normalise_headers
from padron.operators.keys import first_appearance, latest_per_key, null_safe_lookup
from padron.operators.numbering import number_rows
from padron.operators.rows import drop_empty_rows, nullify_tokens

POSITION = "src_line"
SOURCE_FILE = "source_file"
POSITION_COLUMNS = (POSITION, SOURCE_FILE)

# Raw headers whose warehouse name is more than their lower-case form; every
# other header is only lower-cased. 'ï»¿Anio_lectivo' is the year header
# with a UTF-8 byte-order mark read as Latin-1.
RENAME_MAP = {
    "ï»¿Anio_lectivo": "anio_lectivo",
    "Anio_lectivo": "anio_lectivo",
    "AMIE": "cod_amie",
    "Tipo_Educacion": "nivel_educacion",
    "Docentes_Femenino": "docentes_f",
    "Docentes_Masculino": "docentes_m",
    "Estudiantes_Femenino": "estudiantes_f",
    "Estudiantes_Masculino": "estudiantes_m",
}

# Columns parsed as integers: missing → 0, decimals truncated toward zero.
INTEGER_COLUMNS = (
    "cod_provincia", "cod_canton",
    "total_docentes", "docentes_f", "docentes_m",
    "total_estudiantes", "estudiantes_f", "estudiantes_m",
)
# Per-sex counts that an extract may lack; they then load as null.
OPTIONAL_COUNTS = ("docentes_f", "docentes_m", "estudiantes_f", "estudiantes_m")

# The seven columns that make a location.
LOCATION_COLUMNS = (
    "provincia", "cod_provincia", "canton", "cod_canton",
    "parroquia", "zona", "regimen_escolar",
)
SCHOOL_ATTRIBUTES = ("nombre_institucion", "sostenimiento", "area", "nivel_educacion")
COUNT_COLUMNS = (
    "total_estudiantes", "estudiantes_f", "estudiantes_m",
    "total_docentes", "docentes_f", "docentes_m",
)

DIM_LOCATION_COLUMNS = ("id_ubicacion", *LOCATION_COLUMNS)
DIM_INSTITUTION_COLUMNS = ("cod_amie", *SCHOOL_ATTRIBUTES, "id_ubicacion")
FACT_COLUMNS = ("id_matricula", "cod_amie", "anio_lectivo", *COUNT_COLUMNS, "ratio_est_docente")

# Declared bounds of the warehouse tables: (column, kind, max length).
# kind: 'text' (VARCHAR), 'int' (32-bit INTEGER or SERIAL), 'ratio' (NUMERIC(10,2)).
WAREHOUSE_SPEC = {
    "dim_ubicacion": (
        ("id_ubicacion", "int", None), ("provincia", "text", 100), ("cod_provincia", "int", None),
        ("canton", "text", 100), ("cod_canton", "int", None), ("parroquia", "text", 100),
        ("zona", "text", 50), ("regimen_escolar", "text", 50),
    ),
    "dim_institucion": (
        ("cod_amie", "text", 20), ("nombre_institucion", "text", 255), ("sostenimiento", "text", 50),
        ("area", "text", 50), ("nivel_educacion", "text", 100), ("id_ubicacion", "int", None),
    ),
    "fact_matricula": (
        ("id_matricula", "int", None), ("cod_amie", "text", 20), ("anio_lectivo", "text", 50),
        ("total_estudiantes", "int", None), ("estudiantes_f", "int", None),
        ("estudiantes_m", "int", None), ("total_docentes", "int", None),
        ("docentes_f", "int", None), ("docentes_m", "int", None),
        ("ratio_est_docente", "ratio", None),
    ),
}
PRIMARY_KEYS = {"dim_ubicacion": "id_ubicacion", "dim_institucion": "cod_amie", "fact_matricula": "id_matricula"}
# (child table, column, parent table, parent key)
FOREIGN_KEYS = (
    ("dim_institucion", "id_ubicacion", "dim_ubicacion", "id_ubicacion"),
    ("fact_matricula", "cod_amie", "dim_institucion", "cod_amie"),
)
LOAD_ORDER = ("dim_ubicacion", "dim_institucion", "fact_matricula")


def data_columns(df: DataFrame) -> list[str]:
    """All columns but the two position columns."""
    return [c for c in df.columns if c not in POSITION_COLUMNS]


def registry_header_map(df: DataFrame) -> list[tuple[str, str]]:
    return header_map(data_columns(df), RENAME_MAP)


def nonempty_records(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw records with tokens turned into null, all-empty records dropped."""
    data = data_columns(raw)
    return drop_empty_rows(nullify_tokens(raw, data, tokens), data)


def clean_text_records(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Non-empty records with warehouse headers, every data value still text."""
    return normalise_headers(nonempty_records(raw, tokens), RENAME_MAP, keep=POSITION_COLUMNS)


def clean_registry(raw: DataFrame, int_type: str = "int", tokens=MISSING_TOKENS) -> DataFrame:
    """The cleaning step.

    Drops records whose every data column is missing, normalises headers,
    zero-fills and truncates the integer columns (non-numeric text fails the
    job) and keeps every other value as written. Per-sex counts absent from
    the extract are added as null.
    """
    text = clean_text_records(raw, tokens)
    cols = []
    for c in text.columns:
        if c in INTEGER_COLUMNS:
            cols.append(zero_filled_int(F.col(c), int_type).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    for c in OPTIONAL_COUNTS:
        if c not in text.columns:
            cols.append(F.lit(None).cast(int_type).alias(c))
    return text.select(*cols)


def distinct_locations(clean: DataFrame) -> DataFrame:
    """Distinct location tuples with the position of their first record."""
    return first_appearance(clean, LOCATION_COLUMNS, POSITION, "__first")


def dim_location(clean: DataFrame, start: int = 1) -> DataFrame:
    """Location dimension: distinct tuples numbered by first appearance."""
    numbered = number_rows(distinct_locations(clean), "__first", "id_ubicacion", start)
    return numbered.select(*DIM_LOCATION_COLUMNS)


def newest_records(clean: DataFrame) -> DataFrame:
    """Each school's newest clean record (greatest year as text, then first in file)."""
    return latest_per_key(clean, "cod_amie", "anio_lectivo", POSITION)


def dim_institution(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """School dimension: the newest record's attributes and its location id.

    The newest record is chosen before the location lookup, so the lookup
    joins one row per school rather than every record.
    """
    newest = newest_records(clean).select("cod_amie", *SCHOOL_ATTRIBUTES, *LOCATION_COLUMNS)
    located = null_safe_lookup(newest, locations, LOCATION_COLUMNS, "id_ubicacion")
    return located.select(*DIM_INSTITUTION_COLUMNS)


def fact_measures(clean: DataFrame, ratio_overflow: str = "fail") -> DataFrame:
    """Fact rows without the surrogate key: position, school, year, counts, ratio."""
    return clean.select(
        POSITION, "cod_amie", "anio_lectivo", *COUNT_COLUMNS,
        guarded_ratio("total_estudiantes", "total_docentes", ratio_overflow).alias("ratio_est_docente"),
    )


def fact_enrolment(clean: DataFrame, start: int = 1, keep_position: bool = False,
                   ratio_overflow: str = "fail") -> DataFrame:
    """Enrolment fact: gap-free ids in file order, counts and stored ratio."""
    numbered = number_rows(fact_measures(clean, ratio_overflow), POSITION, "id_matricula", start)
    cols: Sequence[str] = FACT_COLUMNS if not keep_position else (*FACT_COLUMNS, POSITION)
    return numbered.select(*cols)


def build_warehouse(clean: DataFrame, ratio_overflow: str = "fail") -> dict[str, DataFrame]:
    """The three warehouse tables built from clean records.

    ``ratio_overflow='null'`` leaves a ratio beyond NUMERIC(10,2) null for the
    checks to report instead of failing the build.
    """
    locations = dim_location(clean)
    return {
        "dim_ubicacion": locations,
        "dim_institucion": dim_institution(clean, locations),
        "fact_matricula": fact_enrolment(clean, ratio_overflow=ratio_overflow),
    }


# Reference SQL for the build, runnable in DuckDB over the raw extract
# registered as a view named ``registro``. Each statement is complete; the
# build steps are shared as common table expressions.
_MISSING_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

CLEAN_REGISTRY_SQL = """
WITH t AS (
  SELECT src_line, source_file,
    CASE WHEN "Anio_lectivo" IN (MISSING) THEN NULL ELSE "Anio_lectivo" END AS anio_lectivo,
    CASE WHEN "Zona" IN (MISSING) THEN NULL ELSE "Zona" END AS zona,
    CASE WHEN "Provincia" IN (MISSING) THEN NULL ELSE "Provincia" END AS provincia,
    CASE WHEN "Cod_Provincia" IN (MISSING) THEN NULL ELSE "Cod_Provincia" END AS cod_provincia,
    CASE WHEN "Canton" IN (MISSING) THEN NULL ELSE "Canton" END AS canton,
    CASE WHEN "Cod_Canton" IN (MISSING) THEN NULL ELSE "Cod_Canton" END AS cod_canton,
    CASE WHEN "Parroquia" IN (MISSING) THEN NULL ELSE "Parroquia" END AS parroquia,
    CASE WHEN "Cod_Parroquia" IN (MISSING) THEN NULL ELSE "Cod_Parroquia" END AS cod_parroquia,
    CASE WHEN "Distrito" IN (MISSING) THEN NULL ELSE "Distrito" END AS distrito,
    CASE WHEN "AMIE" IN (MISSING) THEN NULL ELSE "AMIE" END AS cod_amie,
    CASE WHEN "Nombre_Institucion" IN (MISSING) THEN NULL ELSE "Nombre_Institucion" END AS nombre_institucion,
    CASE WHEN "Tipo_Educacion" IN (MISSING) THEN NULL ELSE "Tipo_Educacion" END AS nivel_educacion,
    CASE WHEN "Sostenimiento" IN (MISSING) THEN NULL ELSE "Sostenimiento" END AS sostenimiento,
    CASE WHEN "Area" IN (MISSING) THEN NULL ELSE "Area" END AS area,
    CASE WHEN "Regimen_Escolar" IN (MISSING) THEN NULL ELSE "Regimen_Escolar" END AS regimen_escolar,
    CASE WHEN "Jornada" IN (MISSING) THEN NULL ELSE "Jornada" END AS jornada,
    CASE WHEN "Docentes_Femenino" IN (MISSING) THEN NULL ELSE "Docentes_Femenino" END AS docentes_f,
    CASE WHEN "Docentes_Masculino" IN (MISSING) THEN NULL ELSE "Docentes_Masculino" END AS docentes_m,
    CASE WHEN "Total_Docentes" IN (MISSING) THEN NULL ELSE "Total_Docentes" END AS total_docentes,
    CASE WHEN "Estudiantes_Femenino" IN (MISSING) THEN NULL ELSE "Estudiantes_Femenino" END AS estudiantes_f,
    CASE WHEN "Estudiantes_Masculino" IN (MISSING) THEN NULL ELSE "Estudiantes_Masculino" END AS estudiantes_m,
    CASE WHEN "Total_Estudiantes" IN (MISSING) THEN NULL ELSE "Total_Estudiantes" END AS total_estudiantes
  FROM registro
)
SELECT src_line, source_file, anio_lectivo, zona, provincia,
  COALESCE(CAST(trunc(CAST(cod_provincia AS DECIMAL(38,10))) AS INTEGER), 0) AS cod_provincia,
  canton,
  COALESCE(CAST(trunc(CAST(cod_canton AS DECIMAL(38,10))) AS INTEGER), 0) AS cod_canton,
  parroquia, cod_parroquia, distrito, cod_amie, nombre_institucion, nivel_educacion,
  sostenimiento, area, regimen_escolar, jornada,
  COALESCE(CAST(trunc(CAST(docentes_f AS DECIMAL(38,10))) AS INTEGER), 0) AS docentes_f,
  COALESCE(CAST(trunc(CAST(docentes_m AS DECIMAL(38,10))) AS INTEGER), 0) AS docentes_m,
  COALESCE(CAST(trunc(CAST(total_docentes AS DECIMAL(38,10))) AS INTEGER), 0) AS total_docentes,
  COALESCE(CAST(trunc(CAST(estudiantes_f AS DECIMAL(38,10))) AS INTEGER), 0) AS estudiantes_f,
  COALESCE(CAST(trunc(CAST(estudiantes_m AS DECIMAL(38,10))) AS INTEGER), 0) AS estudiantes_m,
  COALESCE(CAST(trunc(CAST(total_estudiantes AS DECIMAL(38,10))) AS INTEGER), 0) AS total_estudiantes
FROM t
WHERE COALESCE(anio_lectivo, zona, provincia, cod_provincia, canton, cod_canton, parroquia,
               cod_parroquia, distrito, cod_amie, nombre_institucion, nivel_educacion,
               sostenimiento, area, regimen_escolar, jornada, docentes_f, docentes_m,
               total_docentes, estudiantes_f, estudiantes_m, total_estudiantes) IS NOT NULL
""".replace("MISSING", _MISSING_SQL)

_DIM_LOCATION_BODY = """
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS id_ubicacion,
       provincia, cod_provincia, canton, cod_canton, parroquia, zona, regimen_escolar
FROM (SELECT provincia, cod_provincia, canton, cod_canton, parroquia, zona, regimen_escolar,
             MIN(src_line) AS first_line
      FROM clean
      GROUP BY provincia, cod_provincia, canton, cod_canton, parroquia, zona, regimen_escolar)
"""

_DIM_INSTITUTION_BODY = """
SELECT n.cod_amie, n.nombre_institucion, n.sostenimiento, n.area, n.nivel_educacion, l.id_ubicacion
FROM (SELECT *, row_number() OVER (PARTITION BY cod_amie
                                   ORDER BY anio_lectivo DESC NULLS LAST, src_line ASC) AS rn
      FROM clean) n
LEFT JOIN built_location l
  ON n.provincia IS NOT DISTINCT FROM l.provincia
 AND n.cod_provincia IS NOT DISTINCT FROM l.cod_provincia
 AND n.canton IS NOT DISTINCT FROM l.canton
 AND n.cod_canton IS NOT DISTINCT FROM l.cod_canton
 AND n.parroquia IS NOT DISTINCT FROM l.parroquia
 AND n.zona IS NOT DISTINCT FROM l.zona
 AND n.regimen_escolar IS NOT DISTINCT FROM l.regimen_escolar
WHERE n.rn = 1
"""

_FACT_ENROLMENT_BODY = """
SELECT CAST(row_number() OVER (ORDER BY src_line) AS BIGINT) AS id_matricula,
       cod_amie, anio_lectivo, total_estudiantes, estudiantes_f, estudiantes_m,
       total_docentes, docentes_f, docentes_m,
       CAST(CASE WHEN total_docentes > 0
                 THEN round_even(total_estudiantes / total_docentes * 100, 0) / 100
                 ELSE 0 END AS DECIMAL(10,2)) AS ratio_est_docente
FROM clean
"""

BUILD_CTES_SQL = (
    f"clean AS ({CLEAN_REGISTRY_SQL}),\n"
    f"built_location AS ({_DIM_LOCATION_BODY}),\n"
    f"built_institution AS ({_DIM_INSTITUTION_BODY}),\n"
    f"built_fact AS ({_FACT_ENROLMENT_BODY})"
)

DIM_LOCATION_SQL = f"WITH {BUILD_CTES_SQL}\nSELECT * FROM built_location"
DIM_INSTITUTION_SQL = f"WITH {BUILD_CTES_SQL}\nSELECT * FROM built_institution"
FACT_ENROLMENT_SQL = f"WITH {BUILD_CTES_SQL}\nSELECT * FROM built_fact"

DROP_EMPTY_ROWS_SQL = f"WITH {BUILD_CTES_SQL}\nSELECT src_line, source_file FROM clean"
SURROGATE_KEY_SQL = (f"WITH {BUILD_CTES_SQL}\n"
                     "SELECT src_line, CAST(row_number() OVER (ORDER BY src_line) AS BIGINT) AS row_id FROM clean")
LATEST_PER_KEY_SQL = f"""WITH {BUILD_CTES_SQL}
SELECT cod_amie, src_line, anio_lectivo
FROM (SELECT cod_amie, src_line, anio_lectivo,
             row_number() OVER (PARTITION BY cod_amie ORDER BY anio_lectivo DESC NULLS LAST, src_line) AS rn
      FROM clean)
WHERE rn = 1"""
KEY_LOOKUP_NULL_SAFE_SQL = f"""WITH {BUILD_CTES_SQL}
SELECT c.src_line, l.id_ubicacion
FROM clean c LEFT JOIN built_location l
  ON c.provincia IS NOT DISTINCT FROM l.provincia AND c.cod_provincia IS NOT DISTINCT FROM l.cod_provincia
 AND c.canton IS NOT DISTINCT FROM l.canton AND c.cod_canton IS NOT DISTINCT FROM l.cod_canton
 AND c.parroquia IS NOT DISTINCT FROM l.parroquia AND c.zona IS NOT DISTINCT FROM l.zona
 AND c.regimen_escolar IS NOT DISTINCT FROM l.regimen_escolar"""
TEACHER_LOAD_AS_REPORTED_SQL = f"""WITH {BUILD_CTES_SQL}
SELECT provincia, CAST(SUM(total_estudiantes) AS BIGINT) AS total_estudiantes,
       CAST(SUM(total_docentes) AS BIGINT) AS total_docentes,
       CAST(CASE WHEN SUM(total_docentes) <> 0 THEN sign(SUM(total_estudiantes))
            * ((20 * abs(SUM(total_estudiantes)) + SUM(total_docentes)) // (2 * SUM(total_docentes))) / 10.0
            END AS DOUBLE) AS ratio_estudiantes_por_docente
FROM clean WHERE anio_lectivo = '2023-2024 Inicio'
GROUP BY provincia"""
