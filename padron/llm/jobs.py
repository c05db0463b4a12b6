"""The corpus operators applied to a folder of tables.

Each job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as Parquet, works on the whole tables and
returns one row per document (or per query vector and rank). Long texts are
given as SHA-256 digests where only their identity matters to a reader.

Models learn from two thirds of the documents; ``held_out`` marks the others.
Tokenizer files are read from ``tokenizers`` or the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import language_id, toxicity
from padron.llm.decontamination import find_test_passages
from padron.llm.jaccard_join import similar_documents
from padron.llm.line_dedup import remove_shared_lines
from padron.llm.sentencepiece_codec import PieceTransducer, decode_ids, encode_texts, load_model
from padron.llm.sharding import record_key, shard_of, text_bytes, with_slots, write_shards
from padron.llm.substring_dedup import remove_repeated_windows
from padron.llm.token_counts import count_tokens
from padron.llm.vector_search import nearest_vectors
from padron.session import new_work_dir
from padron.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def piece_model(tokenizers: str | None = None) -> PieceTransducer:
    return load_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityNet | None:
    """Fit the toxicity network on the labelled documents that are not held out."""
    return toxicity.fit_toxicity(*toxicity.toxicity_sample(docs, labels.where(~held_out())))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that five or more sources share."""
    return remove_shared_lines(read_table(spark, folder, "documents"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth vector id among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    left = remove_repeated_windows(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def leaked_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of the benchmark, and the items they come from."""
    found = find_test_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, with the digest of the text decoded from them."""
    model = piece_model()
    coded = decode_ids(encode_texts(read_table(spark, folder, "documents"), model), model)
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, folder, "documents")
    samples = language_id.language_samples(docs.where(~held_out()))
    return language_id.identify_language(docs, samples).select(
        "doc_id", held_out().alias("held_out"), F.col("nearest").alias("lang_pred"), "score")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), piece_model().ids)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a shuffled corpus, and its shard if there were one more."""
    written = write_shards(read_table(spark, folder, "documents"), new_work_dir(spark, "shards"), SHARDS)
    # Texts stay out of the join that finds the slots.
    records = written.select("shard", "bucket", "place", "record.doc_id", text_bytes("record.text").alias("size"),
                             F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"),
                             record_key("record.doc_id", "record.text", 0).alias("key"))
    return with_slots(records).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("key"), SHARDS + 1).alias("grown_shard"))
