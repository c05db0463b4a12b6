"""Gap-free numbering: exact 1..N in order, whatever the split or spread of the keys."""

import random

import pytest
from pyspark.sql import functions as F

from padron.operators.numbering import number_rows


def _check(df, start=1):
    rows = sorted((r["k"], r["id"]) for r in df.collect())
    assert [i for _, i in rows] == list(range(start, start + len(rows)))


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ids_follow_key_order(spark, partitions):
    keys = random.Random(7).sample(range(-10_000, 10_000_000), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(partitions)
    _check(number_rows(df, "k", "id", bucket_width=1024))


def test_many_buckets(spark):
    keys = random.Random(3).sample(range(0, 1 << 40), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    _check(number_rows(df, "k", "id", 5, bucket_width=16), start=5)


def test_clumped_keys(spark):
    keys = list(range(1000)) + [1 << 50, (1 << 50) + 1]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    _check(number_rows(df, "k", "id", bucket_width=64))


def test_a_million_rows_are_ranked_by_several_tasks(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = number_rows(spark.range(1 << 20).withColumnRenamed("id", "k"), "k", "id")
        tasks = numbered.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(r["count"] for r in tasks) == 1 << 20
    assert max(r["count"] for r in tasks) < 1 << 20


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, "k", "id").count() == 0


def test_surrogate_key_job_is_gap_free(spark, data_root):
    from padron.plans import jobs
    got = jobs.surrogate_key(spark, f"{data_root}/sf0.001").orderBy("src_line").collect()
    assert [r["row_id"] for r in got] == list(range(1, len(got) + 1))
    lines = [r["src_line"] for r in got]
    assert lines == sorted(lines)
