"""Inputs in any layout, interrupted loads and exact parsing; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from padron.functions.numbers import zero_filled_int
from padron.plans import jobs
from padron.sources import warehouse


@pytest.mark.parametrize("job", [jobs.registry_stream_ingest, jobs.stream_enrolment_totals, jobs.stream_school_upsert])
def test_streams_read_a_file_and_a_folder_alike(spark, data_root, scratch, job):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/registro.parquet").repartition(3).write.parquet(f"{scratch}/registro.parquet")
    one, many = ([tuple(r) for r in job(spark, folder).collect()] for folder in (source, scratch))
    assert one and sorted(map(str, one)) == sorted(map(str, many))


def test_a_partial_table_is_loaded_again(spark, scratch, monkeypatch):
    tables = {"t": spark.range(50).select("id")}
    columns = {"t": ["id"]}
    assert warehouse.resumable_load({"t": spark.range(9).select("id")}, scratch, ["t"], columns) == ["t"]
    write = warehouse.write_table

    def stopped(df, *args):
        write(df.limit(5), *args)
        raise OSError("stopped while writing")

    monkeypatch.setattr(warehouse, "write_table", stopped)
    with pytest.raises(OSError):
        warehouse.resumable_load(tables, scratch, ["t"], columns)
    monkeypatch.setattr(warehouse, "write_table", write)
    assert warehouse.resumable_load(tables, scratch, ["t"], columns) == ["t"]
    assert spark.read.parquet(f"{scratch}/t.parquet").count() == 50
    assert warehouse.resumable_load(tables, scratch, ["t"], columns) == []


def test_fingerprint_sees_where_nulls_stand(spark):
    a, b = (spark.createDataFrame([row], "a int, b int") for row in ((5, None), (None, 5)))
    assert warehouse.fingerprint(a) != warehouse.fingerprint(b)


def test_integers_are_cut_not_rounded(spark):
    texts = {"2.99999999999": 2, "-0.99999999999": 0, "12.0": 12, "03": 3, ".5": 0, "-7.9": -7, "1.234": 1, None: 0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in df.select("t", zero_filled_int("t").alias("n")).collect()} == texts
    with pytest.raises(Exception):
        spark.createDataFrame([("1.2.3",)], "t string").select(zero_filled_int("t")).collect()
