"""School groups, recovered codes, merged records and forecasts against plain Python versions; small rows are made up."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from padron.plans import etl, forecast, identity, master, registry
from padron.plans.places import conform_text
from padron.sources.extract import read_extract_csv, read_extract_parquet
from padron.sources.tables import read_table
from tests.test_golden import HEADER, ROWS, _write

PERIOD = "2023-2024 Inicio"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _sites(df):
    """Records with their conformed name and place; None if one of the needed parts is missing."""
    for r in df.select("*", *[conform_text(F.col(c)).alias(f"s{k}") for k, c in enumerate(identity.SITE)]).collect():
        yield r, None if None in (r.s0, r.s1, r.s2) else (r.s0, r.s1, r.s2, r.s3)


def test_codes_of_one_school_are_united(spark, data_root):
    clean = registry.clean_registry(read_extract_parquet(spark, f"{data_root}/odd"))
    parent, years = {}, defaultdict(set)

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    records = [(r, site) for r, site in _sites(clean) if r.cod_amie is not None]
    for r, site in records:
        for shared in (("code", r.cod_amie.strip(" ").upper()), site):
            if shared:
                parent[root(("as written", r.cod_amie))] = root(shared)
    groups = defaultdict(set)
    for r, _ in records:
        groups[root(("as written", r.cod_amie))].add(r.cod_amie)
        years[root(("as written", r.cod_amie))] |= {r.anio_lectivo} - {None}
    want = sorted(((code, min(codes), len(codes), min(years[g], default=None), max(years[g], default=None))
                   for g, codes in groups.items() for code in codes), key=str)
    assert any(len(codes) > 1 for codes in groups.values())
    assert _rows(identity.school_groups(clean)) == want


def test_a_chain_of_codes_is_one_school(spark):
    rows = [("A", "Uno", "L", "L", None, "2001"), ("B", " uno", "L", "l", None, None), ("b ", "Dos", "L", "L", "P", "2003"),
            ("C", "DOS", "L", "L", "P", "1999"), ("D", "Dos", "L", "L", None, "2000"), ("E", None, "L", "L", None, "2000"),
            ("F", None, "L", "L", None, None), (None, "Uno", "L", "L", None, "1990")]
    clean = spark.createDataFrame(rows, f"cod_amie string, {', '.join(f'{c} string' for c in identity.SITE)}, anio_lectivo string")
    assert _rows(identity.school_groups(clean)) == [
        *((c, "A", 4, "1999", "2003") for c in ("A", "B", "C")), ("D", "D", 1, "2000", "2000"), ("E", "E", 1, "2000", "2000"),
        ("F", "F", 1, None, None), ("b ", "A", 4, "1999", "2003")]
    assert identity.school_groups(clean.limit(0)).count() == 0


def test_codes_are_recovered_once(spark, data_root, scratch):
    raw = read_extract_parquet(spark, f"{data_root}/odd")
    checked = etl.record_reasons(registry.clean_text_records(raw)).cache()
    codes = defaultdict(set)
    for r, site in _sites(checked.where("size(reasons) = 0")):
        codes[site].add(r.cod_amie.strip(" "))
    codes.pop(None, None)
    want = {}
    for r, site in _sites(checked.where(F.col("reasons") == F.array(F.lit("no_code")))):
        found = codes.get(site, set())
        want[r.src_line] = (r.src_line, r.source_file, r.anio_lectivo, *found, 1) if len(found) == 1 else (
            r.src_line, r.source_file, r.anio_lectivo, None, len(found))
    recovered = {line for line, row in want.items() if row[3] is not None}
    assert recovered and len(recovered) < len(want)

    states = []
    for _ in range(2):
        assert _rows(identity.recovery_load(spark, raw, scratch)) == sorted(want.values(), key=str)
        states.append([_rows(read_table(spark, scratch, t)) for t in (*registry.LOAD_ORDER, "quarantine")])
    assert states[0] == states[1]
    kept = checked.where("size(reasons) = 0").count()
    assert read_table(spark, scratch, "fact_matricula").count() == kept + len(recovered)
    aside = {r.src_line for r in read_table(spark, scratch, "quarantine").collect()}
    assert aside == {r.src_line for r in checked.where("size(reasons) > 0").collect()} - recovered


@pytest.fixture()
def extracts(spark, scratch):
    """A site reported three times by one office and once by another, under keys written in different ways."""
    row = "{};{};{};Zona 7;LOJA;11;LOJA;1101;SUCRE;Ordinario;Fiscal;Urbana;Sierra;{}".format
    main = [row(PERIOD, "A1", "Uno", "1;1;2;5;6;11"), row("2023-2024 INICIO", " a1", "UNO ", "3;;;0;;12"),
            row(PERIOD, "A1", "Otro", "1;1;2;1;1;2"), row(PERIOD, " ", "Uno", "1;1;2;1;1;2"), row("", "A1", "Uno", "1;1;2;1;1;x"),
            row("otro año", "B2", "", ";;;;;")]
    annex = [row(PERIOD, "A1", "Uno", "9;9;9;9;9;99"), row(PERIOD, "C3", "Tres", "9;9;3;9;9;30")]
    names = [c for c in HEADER.split(";") if c.startswith(("Docentes_", "Estudiantes_"))]
    return {"main": read_extract_csv(spark, _write(scratch, "main.csv", [HEADER, *main])),
            "annex": read_extract_csv(spark, _write(scratch, "annex.csv", [HEADER, *annex])).drop(*names)}


def test_records_of_a_site_are_merged(spark, extracts, scratch):
    found = master.master_load(spark, extracts, f"{scratch}/out")
    assert [(r.extract, r.src_line, r.cod_amie, r.anio_lectivo, r.nombre_institucion, *r[5:11], float(r[11]), r.records)
            for r in found.orderBy(F.desc("extract"), "src_line").collect()] == [
        ("main", 2, "A1", PERIOD, "UNO ", 12, 0, 6, 2, 3, 1, 6.0, 3),
        ("main", 3, "A1", PERIOD, "Otro", 2, 1, 1, 2, 1, 1, 1.0, 1),
        ("main", 6, "B2", "otro año", None, 0, 0, 0, 0, 0, 0, 0.0, 1),
        ("annex", 2, "C3", PERIOD, "Tres", 30, None, None, 3, None, None, 10.0, 1)]
    assert _rows(read_table(spark, f"{scratch}/out", "quarantine").select("src_line", "reason")) == [
        (4, "no_code"), (5, "no_year"), (5, "not_a_number")]
    assert read_table(spark, f"{scratch}/out", "dim_institucion").count() == 3
    before = [_rows(read_table(spark, f"{scratch}/out", t)) for t in registry.LOAD_ORDER]
    master.master_load(spark, extracts, f"{scratch}/out")
    assert [_rows(read_table(spark, f"{scratch}/out", t)) for t in registry.LOAD_ORDER] == before


def test_forecasts_beat_last_year(spark, data_root):
    facts = read_table(spark, f"{data_root}/sf0.01", "fact_matricula")
    schools = {r.cod_amie: r for r in forecast.enrolment_forecast(facts).collect()}
    tested = [r for r in schools.values() if r.backtest is not None]
    assert len(tested) > 1000 and all((r.backtest is None) == (r.previous_students is None) for r in schools.values())
    error, naive = (sum(abs(r[c] - r.students) for r in tested) for c in ("backtest", "previous_students"))
    assert error <= 0.9 * naive
    # The backtest is what would have been forecast a year ago, to the last bit, in any order of rows.
    last = facts.agg(F.max("anio_lectivo")).first()[0]
    earlier = forecast.enrolment_forecast(facts.where(F.col("anio_lectivo") < last).repartition(5, "id_matricula")).collect()
    assert all(r.forecast == schools[r.cod_amie].backtest for r in earlier if r.cod_amie in schools)


def test_forecasts_of_odd_schools(spark):
    big = 2**31 - 1
    rows = [(1, "A", "2001", 100), (1, "A", "2001", 100), (2, "B", "2000", 0), (3, "B", "2001", big), (4, None, "2001", 1),
            (5, "C", None, 1), (6, "D", "2000", 5), (7, "E", "1999", big), (8, "E", "2000", 0), (9, "E", "2001", 0)]
    facts = spark.createDataFrame(rows, "id_matricula long, cod_amie string, anio_lectivo string, total_estudiantes int")
    found = {r.cod_amie: r for r in forecast.enrolment_forecast(facts).collect()}
    assert set(found) == {"A", "B", "E"}
    assert found["A"][1:4] == (100, None, None) and found["A"].forecast == pytest.approx(100, rel=1e-4)
    assert found["B"][1:4] == (big, 0, 0.0) and found["E"].previous_students == 0
    assert all(0 <= r.forecast < float("inf") for r in found.values())
    assert forecast.enrolment_forecast(facts.limit(0)).count() == 0
