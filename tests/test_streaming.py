"""Streams give the batch answer however the input is split, and survive restarts."""

from collections import Counter
from pyspark.sql import functions as F

from padron.plans import registry
from padron.sources.extract import read_extract_parquet
from padron.streaming import registry as streams


def _land(spark, raw, folder, parts):
    # Splits the extract into files by position, as if they arrived one by one.
    bounds = raw.agg(F.min("src_line"), F.max("src_line")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = raw.where((F.col("src_line") >= lo + i * step) & (F.col("src_line") < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_survives_a_restart(spark, data_root, scratch):
    raw = read_extract_parquet(spark, f"{data_root}/sf0.001")
    landing = f"{scratch}/landing"
    _land(spark, raw, landing, 4)
    out, ckpt = f"{scratch}/facts", f"{scratch}/ckpt"
    # First run sees three files; the fourth lands before the restart.
    first = f"{scratch}/first"
    for i in range(3):
        spark.read.parquet(f"{landing}/part{i}").write.mode("overwrite").parquet(f"{first}/part{i}")
    streams.ingest_facts(_stream(spark, first, raw.schema), out, ckpt)
    spark.read.parquet(f"{landing}/part3").write.mode("overwrite").parquet(f"{first}/part3")
    streams.ingest_facts(_stream(spark, first, raw.schema), out, ckpt)
    streams.ingest_facts(_stream(spark, first, raw.schema), out, ckpt)
    got = streams.read_facts(spark, out)
    clean = registry.clean_registry(raw)
    want = clean.select("src_line", "source_file").join(registry.fact_measures(clean), "src_line")
    assert got.count() == got.select("src_line").distinct().count()
    assert _rows(got) == _rows(want.select(*streams.FACT_STREAM_COLUMNS))


def test_totals_and_upserts_match_the_batch_answer(spark, data_root, scratch):
    raw = read_extract_parquet(spark, f"{data_root}/sf0.001")
    landing = f"{scratch}/landing"
    _land(spark, raw, landing, 3)
    clean = registry.clean_registry(raw)
    streams.running_totals(_stream(spark, landing, raw.schema), f"{scratch}/totals", f"{scratch}/c1")
    want = clean.groupBy("anio_lectivo", "provincia").agg(
        F.count(F.lit(1)), F.sum("total_estudiantes"), F.sum("total_docentes"))
    assert _rows(streams.read_totals(spark, f"{scratch}/totals")) == _rows(want)
    streams.school_upserts(_stream(spark, landing, raw.schema), f"{scratch}/schools", f"{scratch}/c2")
    newest = registry.newest_records(clean.where(F.col("cod_amie").isNotNull()))
    assert _rows(streams.read_schools(spark, f"{scratch}/schools")) == _rows(
        newest.select(*streams.SCHOOL_COLUMNS))
