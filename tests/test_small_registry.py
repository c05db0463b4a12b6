"""Jobs on a small registry whose every expected value was worked out by hand; all rows are made up."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from padron.plans import jobs
from padron.sources.extract import read_extract_csv
from tests.test_golden import HEADER, ROWS, _write

# One year reported late, with totals that do not add up, and sent twice.
LATE = "2014-2015 Inicio;C3;Centro Tres;Zona 7;EL ORO;7;MACHALA;701;NA;Especial;Fiscal;Urbana;Costa;1;1;3;5;10;16"
PER_SEX = ("Docentes_Femenino", "Docentes_Masculino", "Estudiantes_Femenino", "Estudiantes_Masculino")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("registry"))

    def store(df, name):
        df.write.parquet(f"{root}/{name}.parquet")

    store(read_extract_csv(spark, _write(root, "main.csv", [HEADER, *ROWS, LATE, LATE])), "registro")
    annex = [ROWS[1].replace("4;4;8;80;81;161", "4;6;10;99;101;200"), ROWS[4].replace(";30", ";s/d")]
    store(read_extract_csv(spark, _write(root, "annex.csv", [HEADER, *annex])).drop(*PER_SEX), "registro_anexo")
    store(spark.createDataFrame(
        [(2, "LOJA", 11, "LOJA", 1101, "SUCRE", "Zona 7", "Sierra"),
         (9, "AZUAY", 1, "CUENCA", 101, None, "Zona 6", "Sierra")],
        "id_ubicacion long, provincia string, cod_provincia int, canton string, cod_canton int, parroquia string, "
        "zona string, regimen_escolar string"), "dim_ubicacion")
    store(spark.createDataFrame(
        [("A1", "Vieja", "Fiscal", "Urbana", "Ordinario", 2), ("Z9", "O" * 256, "Fiscal", "Rural", "Ordinario", 9)],
        "cod_amie string, nombre_institucion string, sostenimiento string, area string, nivel_educacion string, "
        "id_ubicacion long"), "dim_institucion")
    store(spark.createDataFrame(
        [(i, "A1", "2013-2014 Inicio", 10 * n, None, None, 1, None, None, Decimal(10 * n))
         for n, i in enumerate((3, 98, 99), start=1)],
        "id_matricula long, cod_amie string, anio_lectivo string, total_estudiantes int, estudiantes_f int, "
        "estudiantes_m int, total_docentes int, docentes_f int, docentes_m int, ratio_est_docente decimal(10,2)"),
        "fact_matricula")
    return root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_profile(spark, folder, caplog):
    assert _rows(jobs.table_shape(spark, folder)) == [(11, 19)]
    missing = dict(_rows(jobs.null_counts(spark, folder)))
    assert missing.pop("Parroquia") == 5
    assert [missing.pop(c) for c in ("Docentes_Femenino", "Docentes_Masculino", "Total_Docentes")] == [2, 2, 2]
    assert len(missing) == 15 and set(missing.values()) == {1}
    numbers = {c for c in HEADER.split(";") if c.startswith(("Cod_", "Total_", "Docentes_", "Estudiantes_"))}
    types = dict(_rows(jobs.infer_schema(spark, folder)))
    assert types == {c: "double" if c in numbers else "string" for c in HEADER.split(";")}
    head = jobs.head_rows(spark, folder).collect()
    assert [(r.src_line, r.AMIE) for r in head] == [(1, "A1"), (2, "A1"), (3, "A1"), (4, None), (5, "B2")]
    with caplog.at_level("INFO", logger="padron"):
        profile = {r.column_name: r for r in jobs.extract_profile(spark, folder).collect()}
    assert tuple(profile["Parroquia"]) == (9, "Parroquia", "string", 6, 5)
    assert "'rows': 11, 'columns': 19" in caplog.text and len(caplog.records) == 6


def test_audits(spark, folder):
    first, second, last = "2014-2015 Inicio", "2015-2016 Inicio", "2023-2024 Inicio"
    assert _rows(jobs.school_activity_span(spark, folder)) == [
        ("A1", first, last, 3, 3, 0), ("B2", second, last, 2, 2, 0), ("C3", first, last, 2, 3, 1),
        ("D4", last, last, 1, 2, 0)]
    assert _rows(jobs.sex_count_mismatch(spark, folder)) == [(10, "C3", first, 1, 1), (11, "C3", first, 1, 1)]
    assert [tuple(r)[1:] for r in jobs.extract_file_audit(spark, folder).collect()] == [(11, 1, 4, first, last, 1)]


def test_reports_from_the_extract(spark, folder):
    assert _rows(jobs.teacher_load_from_extract(spark, folder)) == [
        ("CAÑAR", 49, 4, 12.3), ("EL ORO", 15, 0, None), ("LOJA", 87, 42, 2.1)]
    assert _rows(jobs.enrolment_trend_from_extract(spark, folder)) == [("2015-2016 Inicio", 1, 161), ("2023-2024 Inicio", 2, 87)]
    assert _rows(jobs.gender_share_from_extract(spark, folder)) == [
        ("Artistica", 0, 0, None), ("Especial", 5, 10, 33.3), ("Ordinario", 60, 76, 44.1)]
    plan = jobs.teacher_load_from_extract(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_stored_warehouse(spark, folder):
    assert _rows(jobs.append_key_conflicts(spark, folder)) == [
        ("dim_institucion", "A1"), ("dim_ubicacion", "2"), ("fact_matricula", "3")]
    assert _rows(jobs.approx_ratio_quantiles(spark, folder)) == [("LOJA", 3, 20.0, 30.0)]
    bounds = {(r[0], r[1]): r[-1] for r in jobs.check_column_bounds(spark, folder).collect()}
    assert bounds.pop(("dim_institucion", "nombre_institucion")) == 1 and not any(bounds.values())
    assert [(r.cod_amie, r.id_ubicacion) for r in jobs.school_dim_upsert(spark, folder).orderBy("cod_amie").collect()] == [
        ("A1", 2), ("B2", 10), ("C3", 11), ("D4", 12), ("Z9", 9)]


def test_created_tables(spark, folder):
    columns = {(r.table_name, r.column_name): r for r in jobs.create_warehouse_tables(spark, folder).collect()}
    assert len(columns) == 24
    assert tuple(columns["dim_ubicacion", "parroquia"])[1:] == (6, "parroquia", "text", 100, False, None, 1)
    assert tuple(columns["dim_institucion", "id_ubicacion"])[1:] == (
        6, "id_ubicacion", "integer", None, False, "dim_ubicacion", 2)
    assert tuple(columns["fact_matricula", "ratio_est_docente"])[3:5] == ("decimal", None)
    assert columns["fact_matricula", "id_matricula"].is_key


def test_both_extracts(spark, folder):
    assert _rows(jobs.extract_reconciliation(spark, folder)) == [("A1", "2015-2016 Inicio", 1, 1, 39, 2)]
    facts = jobs.registry_etl_two_extracts(spark, folder).orderBy("id_matricula").collect()
    assert [(r.id_matricula, r.extract) for r in facts] == [*((i, "registro") for i in range(1, 11)), (11, "registro_anexo")]
    assert (facts[-1].total_estudiantes, facts[-1].estudiantes_f) == (200, None)


def test_files_are_combined_by_column_name(spark, scratch):
    _write(scratch, "1.csv", ["A;B;C", '1;"x;y";3', "4"], prefix=b"\xef\xbb\xbf")
    _write(scratch, "2.csv", ["B;A", "q;7"])
    raw = read_extract_csv(spark, f"{scratch}/*.csv")
    assert raw.count() == 3
    assert [tuple(r) for r in raw.orderBy("src_line").select("src_line", "A", "B", "C").collect()] == [
        (1, "1", "x;y", "3"), (2, "4", None, None), (3, "7", "q", None)]


@pytest.mark.parametrize("record", ["1;2;3;;lost", "1;2;3;", '"1;1";2;3;4'])
def test_every_long_record_fails(spark, scratch, record):
    raw = read_extract_csv(spark, _write(scratch, "long.csv", ["A;B;C", "1;2;3", record]))
    with pytest.raises(Exception, match="more fields than the header"):
        raw.select(F.col("A")).collect()
