"""A warehouse fed by a stream, in any batching and after a stop."""

import pytest
from pyspark.sql import functions as F

from padron.plans import etl, registry
from padron.sources.extract import read_extract_parquet
from padron.sources.versions import current_version, read_version
from padron.streaming import warehouse
from padron.streaming.registry import read_landing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_batches_and_stops_change_nothing(spark, data_root, scratch, monkeypatch):
    raw = read_extract_parquet(spark, f"{data_root}/sf0.001")
    # Late parts of the extract arrive first.
    raw.repartitionByRange(3, F.desc("src_line")).write.parquet(f"{scratch}/landing")

    def load(root, files):
        stream = read_landing(spark, f"{scratch}/landing", raw.schema, files)
        warehouse.load_warehouse(stream, f"{scratch}/{root}", f"{scratch}/{root}-checkpoint")
        return _rows(warehouse.stored_records(spark, f"{scratch}/{root}").drop("id_ubicacion"))

    whole = load("whole", 100)
    _, kept = etl.quarantine_build(raw)
    newest = registry.newest_records(kept).select("cod_amie", *registry.SCHOOL_ATTRIBUTES, *registry.LOCATION_COLUMNS)
    assert whole == _rows(kept.select("src_line", "cod_amie", "anio_lectivo", "total_estudiantes", "total_docentes")
                          .join(newest, "cod_amie").select("src_line", "cod_amie", "anio_lectivo", "total_estudiantes",
                                                           "total_docentes", *newest.columns[1:]))
    publish, stopped = warehouse.publish_version, []

    def stopping(spark, root, changes):
        version = publish(spark, root, changes)
        if version == 3 and not stopped:
            stopped.append(version)
            raise OSError("stopped after the switch, before the batch is marked as done")
        return version

    monkeypatch.setattr(warehouse, "publish_version", stopping)
    with pytest.raises(Exception, match="stopped after the switch"):
        load("parts", 1)
    half = read_version(spark, f"{scratch}/parts", "dim_ubicacion")
    assert load("parts", 1) == whole and load("parts", 1) == whole
    assert current_version(spark, f"{scratch}/parts") == 4
    places = read_version(spark, f"{scratch}/parts", "dim_ubicacion")
    assert set(_rows(half)) <= set(_rows(places))
    assert places.count() == places.select(*registry.LOCATION_COLUMNS).distinct().count()
