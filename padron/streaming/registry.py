"""Structured Streaming over extract files as they land.

Each job reads the landing folder as a file stream, applies the same
stateless cleaning as the batch build, and keeps its progress in a
checkpoint folder, so a stop and restart neither loses nor repeats a record:

* ``ingest_facts``      typed enrolment records appended to a fact folder
  partitioned by school year (the file sink commits each batch once);
* ``running_totals``    records, students and teachers per school year and
  reported province, kept in the state store and rewritten whole each batch
  (the result has one row per year and province);
* ``school_upserts``    the newest record per school, kept in the state
  store; each batch merges the schools it changed into the school table. The
  table has two slots: a batch reads the one left by the batch before it and
  rewrites the other, so a batch that stops half-way can run again.

Runs use ``availableNow``: everything that has landed is processed, in as
many batches as the file limit asks for, and the query stops.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.functions.ratios import guarded_ratio
from padron.plans import registry as reg

FACT_STREAM_COLUMNS = ("src_line", "source_file", "cod_amie", "anio_lectivo", *reg.COUNT_COLUMNS,
                       "ratio_est_docente")
SCHOOL_COLUMNS = ("cod_amie", "src_line", "anio_lectivo", "nombre_institucion", "sostenimiento", "area",
                  "nivel_educacion", "provincia", "canton", "parroquia")


def read_landing(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """The extract files at ``path``, a folder or one file, as a stream.

    A path pattern may match either; a plain path has to be a folder.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_stream(stream: DataFrame) -> DataFrame:
    """Clean records of a raw extract stream (stateless, as in the batch build)."""
    return reg.clean_registry(stream)


def ingest_facts(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append typed enrolment records to ``output``, partitioned by school year."""
    clean = clean_stream(stream)
    facts = clean.select(
        "src_line", "source_file", "cod_amie", "anio_lectivo", *reg.COUNT_COLUMNS,
        guarded_ratio("total_estudiantes", "total_docentes").alias("ratio_est_docente"))
    query = (facts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).partitionBy("anio_lectivo")
             .trigger(availableNow=True).start(output))
    _run(query)


def read_facts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*FACT_STREAM_COLUMNS)


def running_totals(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Keep per (school year, reported province) totals as files arrive."""
    clean = clean_stream(stream)
    totals = clean.groupBy("anio_lectivo", "provincia").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("total_estudiantes").alias("total_estudiantes"),
        F.sum("total_docentes").alias("total_docentes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(
        "anio_lectivo", "provincia", "records", "total_estudiantes", "total_docentes")


def _newest_key():
    # max() picks the newest record: greatest year, null years last, then
    # the smallest file position.
    return [F.col("anio_lectivo").isNotNull().alias("__has_year"), F.col("anio_lectivo").alias("__year"),
            (-F.col("src_line")).alias("__neg_line")]


def school_upserts(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Keep each school's newest record; merge what each batch changes into the table at ``output``."""
    clean = clean_stream(stream).where(F.col("cod_amie").isNotNull())
    newest = clean.groupBy("cod_amie").agg(
        F.max(F.struct(*_newest_key(), *[F.col(c) for c in SCHOOL_COLUMNS if c != "cod_amie"])).alias("r"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("cod_amie", *[F.col(f"r.{c}").alias(c) for c in SCHOOL_COLUMNS if c != "cod_amie"])
        if batch_id:
            before = batch.sparkSession.read.parquet(f"{output}/slot={(batch_id - 1) % 2}").select(*SCHOOL_COLUMNS)
            rows = before.join(rows.select("cod_amie"), "cod_amie", "left_anti").select(*SCHOOL_COLUMNS).union(rows)
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{output}/slot={batch_id % 2}")

    query = (newest.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def read_schools(spark: SparkSession, output: str) -> DataFrame:
    """The school table as the last finished batch left it."""
    try:
        slots = spark.read.parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        schema = ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in SCHOOL_COLUMNS)
        return spark.createDataFrame([], schema)
    return slots.where(F.col("batch_id") == slots.agg(F.max("batch_id")).first()[0]).select(*SCHOOL_COLUMNS)
