"""A bounded sample of labelled rows that is the same however the rows are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Expected number of rows ranked for each row chosen.
_SPARE = 4


def smallest_hashes(rows: DataFrame, label: str, key: str, n: int) -> DataFrame:
    """Of each label the ``n`` rows whose ``key`` has the smallest hash, with ``nth``, their rank; null keys are left out.

    Hashes are spread evenly, so a bound on them, from the number of rows of the label, leaves
    about ``4 * n`` rows to rank. Without it every task would send ``n`` rows to the one that ranks them.
    """
    # One row per label, as few as the samples that are taken.
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("__size"))
    share = F.xxhash64(key) / F.lit(2.0**64) + 0.5
    near = rows.where(F.col(key).isNotNull()).join(F.broadcast(sizes), label).where(share <= F.lit(_SPARE * n) / F.col("__size"))
    order = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(key), key))
    return near.drop("__size").withColumn("nth", order).where(F.col("nth") <= n)
