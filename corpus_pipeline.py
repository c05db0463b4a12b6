"""Prepares a document corpus for training, in five stages.

Toxic documents go, lines shared by many sources stay in one document only,
one document of each group of near copies stays, documents that hold benchmark
passages go, and what is left is turned into token ids. Each stage is written
as Parquet and read again by the next, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import jobs
from padron.llm.decontamination import find_test_passages
from padron.llm.jaccard_join import similar_documents
from padron.llm.line_dedup import remove_shared_lines
from padron.llm.sentencepiece_codec import encode_texts
from padron.llm.toxicity import drop_toxic
from padron.session import new_work_dir
from padron.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return drop_toxic(docs, jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each shared line left in the first of them only."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = remove_shared_lines(docs, carry=others)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = find_test_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = found.where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document."""
    return encode_texts(docs, jobs.piece_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", remove_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_leaked_tests),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
