"""Shuffling a corpus into shards for training, in two passes over the disk.

The first pass scatters the records over buckets by seeded hashes of their
ids; a bucket belongs to one shard and is small enough for one task's memory.
The second pass puts each bucket into random order (Fisher-Yates) and
writes it. A reader that takes a shard's buckets in turn sees its records in
random order, although no task ever held a whole shard.

The shard depends on the id, the seed and the number of shards alone. With one more
shard, records move only into the new one (jump consistent hashing), so a
grown corpus keeps most of its shards. Everything else depends on the records and
the seed, never on the order in which they arrive, so a bucket that is written
again after a lost executor comes out the same.

Input with odd rows: a null text counts as empty; records without an id are
dealt by their text. Records that repeat an id go to the same bucket, so ids should be (nearly)
unique. All columns are kept, under the one column ``record``, so no name can
clash. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 64 << 20
#: Bytes that a record counts beside its text.
RECORD_BYTES = 8
#: Multiplier of the generator that jump consistent hashing draws from.
_STEP = np.uint64(2862933555777941757)


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key; from n to n + 1 shards, keys move only into the new shard."""
    state, shard, jump = keys.astype(np.uint64), np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys))
    todo = np.arange(len(keys))
    while len(todo):
        shard[todo] = jump[todo]
        state[todo] = state[todo] * _STEP + np.uint64(1)
        draw = ((state[todo] >> np.uint64(33)).astype(np.float64) + 1) / (1 << 31)
        jump[todo] = np.floor((shard[todo] + 1) / draw)
        todo = todo[jump[todo] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a record, from 0, by the hash of its id."""
    @F.pandas_udf("int")
    def deal(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(), shards))

    return deal(key)


def record_key(id_col: str, text_col: str, seed: int) -> Column:
    """Seeded hash of a record's id, or of its text if it has none."""
    return F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.col(text_col), F.lit("")))


def text_bytes(text_col: str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_BYTES


def _shuffled(seed: int):
    def run(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        # Records arrive in any order: start from one that only their content decides.
        order = pc.sort_indices(bucket, [("key", "ascending"), ("text_key", "ascending")]).to_pylist()
        draw = np.random.default_rng([seed, *(k.as_py() for k in key)])
        for last, other in zip(range(len(order) - 1, 0, -1), draw.integers(0, np.arange(len(order), 1, -1)).tolist()):
            order[last], order[other] = order[other], order[last]
        return bucket.take(pa.array(order)).select(["shard", "bucket", "record"]).add_column(
            2, "place", pa.array(np.arange(len(order), dtype=np.int64)))
    return run


def write_shards(docs: DataFrame, folder: str, shards: int, *, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as shuffled shards under ``folder`` (a new folder) and return what was written.

    Columns: shard, bucket (from 0 in each shard), place (from 0 in each
    bucket) and the whole record. ``bucket_bytes`` bounds the texts that one task
    holds at once, on average; a single longer text makes a bucket of its own size.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(text_bytes(text_col))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    dealt = docs.select(record_key(id_col, text_col, seed).alias("key"), F.xxhash64(text_col).alias("text_key"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    dealt = dealt.select(shard_of(F.col("key"), shards).alias("shard"),
                         F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int").alias("bucket"),
                         "key", "text_key", "record")
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("bucket", T.IntegerType()),
                           T.StructField("place", T.LongType()), dealt.schema["record"]])
    shuffled = dealt.groupBy("shard", "bucket").applyInArrow(_shuffled(seed), schema)
    shuffled.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``: the place of each record in its shard, from 0 without gaps."""
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
              .select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    return written.join(before, ["shard", "bucket"]).withColumn("slot", F.col("before") + F.col("place")).drop("before")
