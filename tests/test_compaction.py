"""Compaction between the batches of an ingest, stopped and run again."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from padron.sources import versions
from padron.sources.tables import read_table
from padron.streaming.compaction import compact_facts
from padron.streaming.registry import ingest_facts, read_facts, read_landing


def _files_per_year(df):
    return dict(Counter(r.anio_lectivo for r in df.select("anio_lectivo", "_metadata.file_path").distinct().collect()))


def test_every_record_is_kept_once(spark, data_root, scratch, monkeypatch):
    raw = read_table(spark, f"{data_root}/sf0.001", "registro")
    # Made-up labels: one of digits only, and one that differs in its case and a space.
    raw = raw.withColumn("Anio_lectivo", F.when(F.col("src_line") % 50 == 0, "2020").when(
        F.col("src_line") % 50 == 1, "2019-2020 INICIO ").otherwise(F.col("Anio_lectivo")))
    landing, facts, store = (f"{scratch}/{n}" for n in ("landing", "facts", "store"))

    def arrive(part):
        raw.where(F.col("src_line") % 3 == part).repartition(3).write.mode("append").parquet(landing)
        ingest_facts(read_landing(spark, landing, raw.schema, 1), facts, f"{scratch}/checkpoint")

    arrive(0)
    small = _files_per_year(read_facts(spark, facts))
    compacted = compact_facts(spark, facts, store)
    assert Counter(compacted.collect()) == Counter(read_facts(spark, facts).collect())
    assert all(n < small[year] or small[year] == 1 for year, n in _files_per_year(compacted).items())
    arrive(1)
    write = versions._write
    monkeypatch.setattr(versions, "_write", lambda *a: write(*a) and 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact_facts(spark, facts, store)
    monkeypatch.undo()
    arrive(2)
    compacted = compact_facts(spark, facts, store)
    rows = Counter(compacted.collect())
    assert rows == Counter(read_facts(spark, facts).collect()) and max(rows.values()) == 1
    assert {"2020", "2019-2020 INICIO "} <= {r.anio_lectivo for r in rows}
    assert set(_files_per_year(compacted).values()) == {1}
    assert Counter(compact_facts(spark, facts, store).collect()) == rows


def test_many_facts_of_one_year_go_to_several_tasks(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "registro").where("AMIE is not null").withColumn("Anio_lectivo", F.lit("2020-2021 Inicio"))
    raw.write.parquet(f"{scratch}/landing")
    ingest_facts(read_landing(spark, f"{scratch}/landing", raw.schema), f"{scratch}/facts", f"{scratch}/checkpoint")
    total = raw.count()
    compacted = compact_facts(spark, f"{scratch}/facts", f"{scratch}/store", task_rows=total // 4)
    files = [r["count"] for r in compacted.groupBy("_metadata.file_path").count().collect()]
    assert sum(files) == total and max(files) < total // 2
