"""Plan shape: no Python in the hot path, filters at the scan, bounded windows."""

from padron.plans import jobs

UDF_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_functions_in_the_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (jobs.teacher_load_from_extract, jobs.dim_institution, jobs.late_corrections,
                jobs.text_encoding_audit, jobs.school_history_scd2, jobs.extract_profile):
        plan = _plan(job(spark, folder))
        assert not any(node in plan for node in UDF_NODES), job.__name__


def test_period_filter_reaches_the_fact_scan(spark, data_root):
    plan = _plan(jobs.teacher_load(spark, f"{data_root}/sf0.001"))
    fact_scan = [line for line in plan.splitlines() if "fact_matricula" in line and "PushedFilters" in line][0]
    assert "EqualTo(anio_lectivo,2023-2024 Inicio)" in fact_scan.split("PushedFilters:")[1]


def test_fact_scan_reads_only_the_columns_a_report_uses(spark, data_root):
    plan = _plan(jobs.teacher_load(spark, f"{data_root}/sf0.001"))
    fact_scan = [line for line in plan.splitlines() if "fact_matricula" in line and "ReadSchema" in line][0]
    assert "ratio_est_docente" not in fact_scan and "estudiantes_f" not in fact_scan


def test_newest_row_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.newest_record_per_school(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_wide_cleaning_plans_quickly(spark):
    import time

    from pyspark.sql import functions as F

    from padron.plans import registry
    cols = [f"C{i}" for i in range(40)]
    raw = spark.range(10).select(F.col("id").alias("src_line"), F.lit("f").alias("source_file"),
                                 *[F.col("id").cast("string").alias(c) for c in cols])
    start = time.perf_counter()
    registry.clean_registry(raw)._jdf.queryExecution().executedPlan()
    assert time.perf_counter() - start < 20
