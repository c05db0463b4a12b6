"""The three warehouse tables kept current while extract files arrive.

Every batch is one version of the warehouse (see ``sources.versions``): places, schools,
facts and quarantine change in one switch, so at any time each stored fact has its
school and each school its place. The version also names the batch it came from. A batch
that was published but not yet marked as done by the stream is known when it comes
again, so a restart neither loses nor repeats a record.

Results do not depend on how records fall into batches: a fact's id is the position of its
record, and a stored school keeps the year and position of the record its
attributes come from, so that an older record arriving later does not replace them.
Only the id of a place depends on when it first arrived; it never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.keys import latest_per_key, null_safe_lookup
from padron.plans import registry as reg
from padron.plans.etl import location_dim_merge, quarantine_build
from padron.sources.versions import Change, current_version, publish_version, read_version
from padron.streaming.registry import _run

QUARANTINE, BATCHES = "quarantine", "loaded_batches"
_TABLES = {
    "dim_ubicacion": "id_ubicacion long, provincia string, cod_provincia int, canton string, cod_canton int, "
                     "parroquia string, zona string, regimen_escolar string",
    "dim_institucion": "cod_amie string, nombre_institucion string, sostenimiento string, area string, "
                       "nivel_educacion string, id_ubicacion long, anio_lectivo string, src_line long",
    "fact_matricula": "id_matricula long, cod_amie string, anio_lectivo string, total_estudiantes int, estudiantes_f int, "
                      "estudiantes_m int, total_docentes int, docentes_f int, docentes_m int, ratio_est_docente decimal(10,2)",
    QUARANTINE: "src_line long, source_file string, reason string",
    BATCHES: "batch_id long",
}


def _changes(spark: SparkSession, root: str, quarantined: DataFrame, kept: DataFrame) -> dict[str, Change]:
    """What the records of a batch change in the newest version."""
    stored = read_version(spark, root, "dim_ubicacion")
    places = location_dim_merge(stored, kept)
    newest = null_safe_lookup(reg.newest_records(kept), places, reg.LOCATION_COLUMNS, "id_ubicacion")
    schools = read_version(spark, root, "dim_institucion")
    schools = schools.unionByName(newest.select(*schools.columns))
    facts = reg.fact_measures(kept).withColumnRenamed(reg.POSITION, "id_matricula")
    return {
        "dim_ubicacion": Change(places.join(stored.select("id_ubicacion"), "id_ubicacion", "left_anti"), replaced=()),
        "dim_institucion": Change(latest_per_key(schools, "cod_amie", "anio_lectivo", reg.POSITION)),
        "fact_matricula": Change(facts, replaced=()),
        QUARANTINE: Change(quarantined, replaced=()),
    }


def load_warehouse(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Load all extract files that have arrived into the versioned warehouse at ``root``."""
    spark = stream.sparkSession
    if current_version(spark, root) == 0:
        publish_version(spark, root, {t: Change(spark.createDataFrame([], schema)) for t, schema in _TABLES.items()})

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if read_version(spark, root, BATCHES).where(F.col("batch_id") == batch_id).head(1):
            return
        quarantined, kept = quarantine_build(batch)
        done = spark.range(batch_id, batch_id + 1).toDF("batch_id")
        publish_version(spark, root, _changes(spark, root, quarantined, kept) | {BATCHES: Change(done)})

    _run(stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def stored_records(spark: SparkSession, root: str) -> DataFrame:
    """Each stored fact with its school's newest attributes and place."""
    facts = read_version(spark, root, "fact_matricula").withColumnRenamed("id_matricula", reg.POSITION)
    schools = read_version(spark, root, "dim_institucion").drop("anio_lectivo", reg.POSITION)
    rows = facts.join(schools, "cod_amie").join(read_version(spark, root, "dim_ubicacion"), "id_ubicacion")
    return rows.select(reg.POSITION, "cod_amie", "anio_lectivo", "total_estudiantes", "total_docentes", *reg.SCHOOL_ATTRIBUTES,
                       *reg.DIM_LOCATION_COLUMNS)
