"""ETL runs: checks before writes, reruns, resumed loads, incremental growth."""

from collections import Counter
from pyspark.sql import functions as F

from padron.plans import etl, registry
from padron.sources.extract import read_extract_csv, read_extract_parquet
from padron.sources.tables import read_table
from padron.sources.warehouse import resumable_load, write_table
from tests.test_golden import HEADER, ROWS, _write


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_checked_append_writes_once_and_refuses_a_second_append(spark, scratch):
    raw = read_extract_csv(spark, _write(scratch, "registro.csv", [HEADER, *ROWS]))
    target = f"{scratch}/warehouse"
    first = etl.checked_append(spark, raw, target, f"{scratch}/report1.parquet")
    assert first.count() == 0
    assert read_table(spark, target, "fact_matricula").count() == 8
    second = etl.checked_append(spark, raw, target, f"{scratch}/report2.parquet")
    rules = {(r.rule, r.table_name) for r in second.collect()}
    assert ("primary_key", "dim_ubicacion") in rules and ("primary_key", "fact_matricula") in rules
    assert read_table(spark, target, "fact_matricula").count() == 8
    assert read_table(spark, target, "dim_ubicacion").count() == 4


def test_checked_append_reports_planted_violations(spark, scratch):
    # Made-up rows: one without a school code, one with a 21-character code,
    # one with a count beyond 32 bits.
    bad = [ROWS[0].replace(";A1;", ";;"), ROWS[1].replace(";A1;", ";A123456789012345678901;"),
           ROWS[2].replace(";87", ";9999999999")]
    raw = read_extract_csv(spark, _write(scratch, "bad.csv", [HEADER, *bad]))
    target = f"{scratch}/warehouse"
    found = etl.checked_append(spark, raw, target, f"{scratch}/report.parquet").collect()
    kinds = {(r.rule, r.table_name, r.column_name) for r in found}
    assert ("primary_key", "dim_institucion", "cod_amie") in kinds
    assert ("length", "fact_matricula", "cod_amie") in kinds
    assert ("range", "fact_matricula", "total_estudiantes") in kinds
    assert not etl.table_exists(spark, target, "dim_ubicacion")


def test_quarantine_rerun_gives_the_same_tables(spark, data_root, scratch):
    raw = read_extract_parquet(spark, f"{data_root}/sf0.001")
    target = f"{scratch}/warehouse"
    q1 = _rows(etl.quarantine_load(spark, raw, target))
    fact1 = _rows(read_table(spark, target, "fact_matricula"))
    q2 = _rows(etl.quarantine_load(spark, raw, target))
    assert q1 == q2
    assert fact1 == _rows(read_table(spark, target, "fact_matricula"))
    ids = sorted(r.id_matricula for r in read_table(spark, target, "fact_matricula").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_resumed_load_equals_an_uninterrupted_one(spark, data_root, scratch):
    raw = read_extract_parquet(spark, f"{data_root}/sf0.001")
    whole = f"{scratch}/whole"
    etl.resumable_quarantine_load(spark, raw, whole)
    stopped = f"{scratch}/stopped"
    quarantined, kept = etl.quarantine_build(raw)
    built = registry.build_warehouse(kept)
    # A load that finished the location table, then died inside the school table.
    resumable_load({"dim_ubicacion": built["dim_ubicacion"]}, stopped, ["dim_ubicacion"], etl.TABLE_COLUMNS)
    write_table(built["dim_institucion"].limit(3), stopped, "dim_institucion", "overwrite")
    etl.resumable_quarantine_load(spark, raw, stopped)
    for name in registry.LOAD_ORDER:
        assert _rows(read_table(spark, whole, name)) == _rows(read_table(spark, stopped, name)), name
    again = etl.resumable_quarantine_load(spark, raw, stopped)
    assert again.count() == read_table(spark, whole, "fact_matricula").count()


def test_location_merge_keeps_stored_ids_and_numbers_new_ones(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored = read_table(spark, folder, "dim_ubicacion")
    clean = registry.clean_registry(read_extract_parquet(spark, folder))
    merged = etl.location_dim_merge(stored, clean)
    max_id = stored.agg(F.max("id_ubicacion")).first()[0]
    assert _rows(merged.where(F.col("id_ubicacion") <= max_id)) == _rows(stored)
    new_ids = sorted(r.id_ubicacion for r in merged.where(F.col("id_ubicacion") > max_id).collect())
    assert new_ids == list(range(max_id + 1, max_id + 1 + len(new_ids)))


def test_quarantine_reasons(spark, scratch):
    # Made-up rows, each breaking one warehouse rule; the last is valid.
    rows = [ROWS[0].replace(";A1;", ";;"), ROWS[1].replace(";A1;", ";A123456789012345678901;"),
            ROWS[2].replace("Unidad Uno", "U" * 256), ROWS[4].replace(";30", ";s/d"),
            ROWS[5].replace(";49", ";9999999999"), ROWS[6]]
    raw = read_extract_csv(spark, _write(scratch, "q.csv", [HEADER, *rows]))
    quarantined, kept = etl.quarantine_build(raw)
    got = sorted((r.src_line, r.reason) for r in quarantined.collect())
    assert got == [(1, "no_code"), (2, "code_too_long"), (3, "text_too_long"), (4, "not_a_number"),
                   (5, "out_of_range")]
    assert [r.src_line for r in kept.collect()] == [6]


def test_tables_are_built_from_records_checked_once(spark, data_root):
    raw = read_extract_parquet(spark, f"{data_root}/sf0.001")
    for rows in etl.quarantine_build(raw):
        assert not set(rows.inputFiles()) & set(raw.inputFiles())
        assert "RLIKE" not in rows._jdf.queryExecution().optimizedPlan().toString().upper()


def test_a_count_is_parsed_in_few_steps(spark):
    text = spark.createDataFrame([("12",), ("1e99",), ("9999999999",), ("s/d",), (None,)], "total_docentes string")
    checked = etl.record_reasons(text, "numbers")
    assert [(r.total_docentes, r.reasons) for r in checked.collect()] == [
        (12, []), (None, ["not_a_number"]), (None, ["out_of_range"]), (None, ["not_a_number"]), (0, [])]
    assert spark.range(1).select(F.lit("1e20").alias("total_docentes")).transform(
        etl.record_reasons, "numbers").first().reasons == ["out_of_range"]
    plan = etl.record_reasons(text, "numbers")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.upper().count("RLIKE") <= 4
