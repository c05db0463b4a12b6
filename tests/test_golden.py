"""A nine-row extract whose every expected value was worked out by hand.

The rows are made up for the test. Each one pins a rule: an all-empty row,
a school that moves province, a tie on the newest year, a teacher count of
zero, a 'NA' token, leading zeros, '1.0' as an integer, and the two ratio
roundings (161/8 → 20.12 and 87/40 → 2.17 on the row; 49/4 → 12.3 in a
report).
"""

from decimal import Decimal

import pytest

from padron.plans import registry
from padron.sources.extract import read_extract_csv

HEADER = ("Anio_lectivo;AMIE;Nombre_Institucion;Zona;Provincia;Cod_Provincia;Canton;Cod_Canton;Parroquia;"
          "Tipo_Educacion;Sostenimiento;Area;Regimen_Escolar;Docentes_Femenino;Docentes_Masculino;"
          "Total_Docentes;Estudiantes_Femenino;Estudiantes_Masculino;Total_Estudiantes")
ROWS = [
    "2014-2015 Inicio;A1;Escuela Uno;Zona 7;LOJA;11;LOJA;1101;SUCRE;Ordinario;Fiscal;Urbana;Sierra;3;1;4;40;50;90",
    "2015-2016 Inicio;A1;Escuela Uno;Zona 7;LOJA;11;LOJA;1101;SUCRE;Ordinario;Fiscal;Urbana;Sierra;4;4;8;80;81;161",
    "2023-2024 Inicio;A1;Unidad Uno;Zona 7;LOJA;11;LOJA;1101;SUCRE;Ordinario;Fiscal;Urbana;Sierra;20;20;40;40;47;87",
    ";;;;;;;;;;;;;;;;;;",
    "2015-2016 Inicio;B2;Escuela Dos;Zona 7;LOJA;11;LOJA;1101;SUCRE;Ordinario;Particular;Urbana;Sierra;1;1;2;10;20;30",
    "2023-2024 Inicio;B2;Escuela Dos;Zona 6;CAÑAR;03;AZOGUES;0301;;Ordinario;Particular;Rural;Sierra;2;2;4;20;29;49",
    "2023-2024 Inicio;C3;Centro Tres;Zona 7;EL ORO;7;MACHALA;701;NA;Especial;Fiscal;Urbana;Costa;;;;5;10;15",
    "2023-2024 Inicio;D4;Centro Cuatro;Zona 7;LOJA;11;LOJA;1101;EL VALLE;Artistica;Municipal;Urbana;Sierra;1;0;1;0;0;0",
    "2023-2024 Inicio;D4;Centro Bis;Zona 7;LOJA;11;LOJA;1101;EL VALLE;Artistica;Municipal;Urbana;Sierra;1.0;0;1.0;0;0;0",
]


def _write(folder, name, lines, prefix=b""):
    path = f"{folder}/{name}"
    with open(path, "wb") as f:
        f.write(prefix + ("\n".join(lines) + "\n").encode("iso-8859-1"))
    return path


@pytest.fixture()
def built(spark, scratch):
    raw = read_extract_csv(spark, _write(scratch, "registro.csv", [HEADER, *ROWS]))
    clean = registry.clean_registry(raw)
    return raw, clean, registry.build_warehouse(clean)


def test_counts(built):
    raw, clean, _ = built
    assert raw.count() == 9
    assert clean.count() == 8
    assert sorted(r["src_line"] for r in raw.collect()) == list(range(1, 10))


def test_location_dimension(built):
    _, _, t = built
    got = [(r.id_ubicacion, r.provincia, r.cod_provincia, r.cod_canton, r.parroquia)
           for r in t["dim_ubicacion"].orderBy("id_ubicacion").collect()]
    assert got == [(1, "LOJA", 11, 1101, "SUCRE"), (2, "CAÑAR", 3, 301, None),
                   (3, "EL ORO", 7, 701, None), (4, "LOJA", 11, 1101, "EL VALLE")]


def test_school_dimension(built):
    _, _, t = built
    got = [(r.cod_amie, r.nombre_institucion, r.area, r.id_ubicacion)
           for r in t["dim_institucion"].orderBy("cod_amie").collect()]
    assert got == [("A1", "Unidad Uno", "Urbana", 1), ("B2", "Escuela Dos", "Rural", 2),
                   ("C3", "Centro Tres", "Urbana", 3), ("D4", "Centro Cuatro", "Urbana", 4)]


def test_fact_ratios(built):
    _, _, t = built
    got = [r.ratio_est_docente for r in t["fact_matricula"].orderBy("id_matricula").collect()]
    assert got == [Decimal(x) for x in ("22.50", "20.12", "2.17", "15.00", "12.25", "0.00", "0.00", "0.00")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_byte_order_mark_header(spark, scratch, multi_line):
    path = _write(scratch, "bom.csv", [HEADER, ROWS[0]], prefix=b"\xef\xbb\xbf")
    clean = registry.clean_registry(read_extract_csv(spark, path, multi_line=multi_line))
    assert clean.columns[2] == "anio_lectivo"
    assert clean.first()["anio_lectivo"] == "2014-2015 Inicio"


def test_quoted_field_with_separator_and_quotes(spark, scratch):
    row = ROWS[0].replace("Escuela Uno", '"Escuela ""Uno""; sede"')
    raw = read_extract_csv(spark, _write(scratch, "q.csv", [HEADER, row]))
    assert raw.first()["Nombre_Institucion"] == 'Escuela "Uno"; sede'


def test_short_row_is_padded_and_long_row_fails(spark, scratch):
    short = read_extract_csv(spark, _write(scratch, "short.csv", [HEADER, "2014-2015 Inicio;A1"]))
    assert short.first()["Total_Estudiantes"] is None
    long_path = _write(scratch, "long.csv", [HEADER, ROWS[0] + ";extra"])
    with pytest.raises(Exception, match="more fields than the header"):
        read_extract_csv(spark, long_path).collect()


def test_text_in_a_count_fails_the_cleaning(spark, scratch):
    row = ROWS[0].replace(";90", ";abc")
    clean = registry.clean_registry(read_extract_csv(spark, _write(scratch, "abc.csv", [HEADER, row])))
    with pytest.raises(Exception):
        clean.collect()


def test_missing_per_sex_columns_load_as_null(spark, scratch):
    keep = [i for i, h in enumerate(HEADER.split(";")) if "Femenino" not in h and "Masculino" not in h]
    cut = lambda line: ";".join(line.split(";")[i] for i in keep)
    raw = read_extract_csv(spark, _write(scratch, "nosex.csv", [cut(HEADER), cut(ROWS[0])]))
    fact = registry.fact_enrolment(registry.clean_registry(raw)).first()
    assert fact["estudiantes_f"] is None and fact["docentes_m"] is None
    assert fact["total_estudiantes"] == 90


def test_missing_required_column_fails(spark, scratch):
    cols = HEADER.split(";")
    drop = cols.index("Total_Docentes")
    cut = lambda line: ";".join(v for i, v in enumerate(line.split(";")) if i != drop)
    raw = read_extract_csv(spark, _write(scratch, "nodoc.csv", [cut(HEADER), cut(ROWS[0])]))
    with pytest.raises(Exception):
        registry.fact_enrolment(registry.clean_registry(raw)).collect()


def test_missing_file_fails(spark, scratch):
    with pytest.raises(Exception):
        read_extract_csv(spark, f"{scratch}/absent.csv")
