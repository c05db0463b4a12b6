"""Loads of a versioned warehouse, landed files, school history, repair and conformed places; all rows are made up."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from padron.plans import history, loads, places, registry, repair
from padron.sources import versions
from padron.sources.extract import read_extract_csv, read_extract_parquet
from padron.sources.tables import read_table
from padron.sources.versions import current_version, read_version
from tests.test_golden import HEADER, ROWS, _write

PERIOD = "2023-2024 Inicio"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _state(spark, root):
    return {t: _rows(read_version(spark, root, t)) for t in registry.LOAD_ORDER}


@pytest.fixture(scope="module")
def stored(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return {t: read_table(spark, folder, t) for t in registry.LOAD_ORDER}


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return registry.clean_registry(read_extract_parquet(spark, f"{data_root}/sf0.001")).cache()


def test_new_years_are_appended_once(spark, stored, clean, scratch):
    loads.store_warehouse(spark, scratch, stored)
    assert _state(spark, scratch) == {t: _rows(stored[t]) for t in registry.LOAD_ORDER}
    before = set(read_version(spark, scratch, "fact_matricula").inputFiles())
    last, newest = stored["fact_matricula"].agg(F.max("id_matricula"), F.max("anio_lectivo")).first()
    added = loads.append_new_years(spark, scratch, clean).collect()
    assert added and sorted(r.id_matricula for r in added) == list(range(last + 1, last + 1 + len(added)))
    assert all(r.anio_lectivo > newest for r in added)
    assert before < set(read_version(spark, scratch, "fact_matricula").inputFiles())
    grown = _state(spark, scratch)
    assert loads.append_new_years(spark, scratch, clean).count() == 0
    assert _state(spark, scratch) == grown


def test_a_stopped_load_changes_nothing_and_completes(spark, stored, clean, scratch, monkeypatch):
    """The load is stopped before each of its writes and before the switch."""
    loads.store_warehouse(spark, scratch, stored)
    first, write, files = _state(spark, scratch), versions._write, versions._files

    for stop in (0, 1, 2, "switch"):
        done = []

        def stopping_write(*args):
            if len(done) == stop:
                raise KeyboardInterrupt
            done.append(args)
            return write(*args)

        def stopping_switch(session, path):
            if stop == "switch" and "/drafts/" in path:
                raise KeyboardInterrupt
            return files(session, path)

        monkeypatch.setattr(versions, "_write", stopping_write)
        monkeypatch.setattr(versions, "_files", stopping_switch)
        with pytest.raises(KeyboardInterrupt):
            loads.reload_year(spark, scratch, clean, PERIOD)
        monkeypatch.undo()
        assert current_version(spark, scratch) == 1
    assert _state(spark, scratch) == first
    others = set(read_version(spark, scratch, "fact_matricula").where(f"anio_lectivo != '{PERIOD}'").select(
        "_metadata.file_path").distinct().toPandas().file_path)
    loads.reload_year(spark, scratch, clean, PERIOD)
    state = _state(spark, scratch)
    assert others < {f for f in read_version(spark, scratch, "fact_matricula").select("_metadata.file_path").distinct().toPandas().file_path}
    loads.reload_year(spark, scratch, clean, PERIOD)
    assert _state(spark, scratch) == state
    report = {(r.version, r.table_name): r for r in loads.describe_versions(spark, scratch).collect()}
    for (version, table), r in report.items():
        before = report[version - 1, table].rows if version > 1 else 0
        assert r.rows == before + r.added - r.removed and r.is_current == (version == 3)
        assert r.rows == len(first[table] if version == 1 else state[table])
    assert report[3, "fact_matricula"].added == 0 < report[2, "fact_matricula"].added


def test_facts_point_at_the_version_of_their_year(spark, scratch):
    undated = ROWS[4].replace("2015-2016 Inicio", "")
    raw = read_extract_csv(spark, _write(scratch, "r.csv", [HEADER, *ROWS, undated, ROWS[0].replace("A1", "")]))
    found = history.history_load(spark, raw, f"{scratch}/out").orderBy("id_matricula").collect()
    assert [(r.cod_amie, r.id_version, r.valid_from and r.valid_from[:4], r.nombre_institucion, r.is_current) for r in found] == [
        ("A1", 1, "2014", "Escuela Uno", False), ("A1", 1, "2014", "Escuela Uno", False), ("A1", 2, "2023", "Unidad Uno", True),
        ("B2", 3, "2015", "Escuela Dos", False), ("B2", 4, "2023", "Escuela Dos", True), ("C3", 5, "2023", "Centro Tres", True),
        ("D4", 6, "2023", "Centro Cuatro", True), ("D4", 6, "2023", "Centro Cuatro", True), ("B2", None, None, None, None)]
    assert [r.reason for r in read_table(spark, f"{scratch}/out", "quarantine").collect()] == ["no_code"]


def test_a_repaired_warehouse_needs_no_repair(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    clean = registry.clean_registry(read_extract_parquet(spark, folder))
    tables = {t: read_table(spark, folder, t) for t in registry.LOAD_ORDER}
    assert repair.repair_warehouse(spark, tables, clean, f"{scratch}/1").count() > 0
    once = {t: read_table(spark, f"{scratch}/1", t) for t in registry.LOAD_ORDER}
    again = repair.repair_warehouse(spark, once, clean, f"{scratch}/2")
    assert again.where("problem != 'lost_location' or new_value is not null").count() == 0
    for t in registry.LOAD_ORDER:
        assert _rows(once[t]) == _rows(read_table(spark, f"{scratch}/2", t))
    aside = reduce(lambda a, b: a + b, (read_table(spark, f"{scratch}/1", f"set_aside_{t}").count() for t in registry.LOAD_ORDER))
    assert aside > 0


def test_places_are_stored_once(spark, scratch):
    damaged = "CAÑAR".encode().decode("latin-1")
    row = "2023-2024 Inicio;{};N;Zona 7;{};{};{};{};;Ordinario;Fiscal;Urbana;Sierra;1;1;2;1;1;2".format
    lines = [row("A", "Cañar ", 3, "AZOGUES", 301), row("B", damaged, 0, " azogues", 0), row("C", "CAÑAR", 3, "Azogues", 301),
             row("D", "CANAR", 0, "AZOGUES", 0), row("E", "LOJA", 11, "LOJA", 1101), row("F", "LOJA", 12, "LOJA", 1101),
             row("G", "LOJA", 0, "loja", 0), row("H", "", 0, "LOJA", 0)]
    path = f"{scratch}/r.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([HEADER, *lines]))
    found = places.conformed_load(spark, read_extract_csv(spark, path, encoding="UTF-8"), f"{scratch}/out")
    assert [tuple(r) for r in found.select("id_ubicacion", "provincia", "cod_provincia", "canton", "cod_canton", "variants",
                                           "records").orderBy("id_ubicacion").collect()] == [
        (1, "CAÑAR", 3, "AZOGUES", 301, 3, 3), (2, "CANAR", 0, "AZOGUES", 0, 1, 1), (3, "LOJA", 11, "LOJA", 1101, 1, 1),
        (4, "LOJA", 12, "LOJA", 1101, 1, 1), (5, "LOJA", 0, "LOJA", 1101, 1, 1), (6, None, 0, "LOJA", 0, 1, 1)]
    schools = read_table(spark, f"{scratch}/out", "dim_institucion")
    assert {r.cod_amie: r.id_ubicacion for r in schools.collect()} == dict(zip("ABCDEFGH", (1, 1, 1, 2, 3, 4, 5, 6)))


def test_records_are_grouped_once_to_conform_their_places(spark, scratch, monkeypatch):
    read, conform = [], places.conform_places
    monkeypatch.setattr(places, "conform_places", lambda rows: read.append(rows) or conform(rows))
    raw = read_extract_csv(spark, _write(scratch, "registro.csv", [HEADER, *ROWS]))
    places.conformed_load(spark, raw, f"{scratch}/out")
    assert read[0].inputFiles() and all("/written_places.parquet/" in f for f in read[0].inputFiles())
