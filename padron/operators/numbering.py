"""Gap-free surrogate keys in the order of a unique column.

``monotonically_increasing_id`` leaves gaps and depends on partitioning, and
a global ``row_number()`` moves every row into one partition. This operator
numbers rows 1..N (or from any start) in the order of a unique integral
column, with the work spread over the cluster:

1. rows fall into fixed-width buckets of the order column; as the column is
   unique, a bucket never holds more than ``bucket_width`` rows, however the
   values are distributed, so no bucket becomes a hot group;
2. each row's rank inside its bucket comes from ``row_number()`` over a
   window partitioned by bucket;
3. rows per bucket are counted and turned into offsets: running sums inside
   buckets of buckets, and again over those. Three levels of 2^17 leave a
   few thousand groups of bigints at most, so the running sum at the top is short.

The plan is lazy and the same for every input. The ids depend only on the data, never on partitioning or task order, so a
recomputed task produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A bucket is ranked by one task. Buckets of this size fit its memory and keep all cores busy from a million rows on.
DEFAULT_BUCKET_WIDTH = 1 << 17
_LEVELS = 3


def _bucket(col_name: str, width: int):
    # Floor division that is exact for any bigint (negative values included).
    c = f"`{col_name}`"
    return F.expr(f"({c} - pmod({c}, {width}L)) div {width}L")


def _offsets(counts: DataFrame, key: str, width: int, level: int = 1) -> DataFrame:
    """(key, before) with the sum of ``rows`` over all smaller keys."""
    if level == _LEVELS:
        earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return counts.select(key, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    upper = f"__bucket{level}"
    earlier = Window.partitionBy(upper).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    staged = counts.withColumn(upper, _bucket(key, width)).withColumn(
        "within", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    totals = staged.groupBy(upper).agg(F.sum("rows").alias("rows"))
    return staged.join(_offsets(totals, upper, width, level + 1), upper).select(
        key, (F.col("before") + F.col("within")).alias("before"))


def number_rows(df: DataFrame, order_col: str, id_col: str, start: int = 1, *,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ascending order of ``order_col``.

    ``order_col`` must be integral, non-null and unique.
    """
    bucket = "__bucket0"
    keyed = df.withColumn(bucket, _bucket(order_col, bucket_width))
    counts = keyed.groupBy(bucket).agg(F.count(F.lit(1)).alias("rows"))
    offsets = _offsets(counts, bucket, bucket_width).withColumnRenamed("before", "__before")
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(order_col))
    numbered = keyed.join(offsets, bucket).withColumn(
        id_col, (F.col("__before") + rank + F.lit(start - 1)).cast("long"))
    return numbered.drop(bucket, "__before")
