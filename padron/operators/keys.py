"""Keyed operators: newest row per key, first appearance, null-safe lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], period: str, tiebreak: str) -> DataFrame:
    """Keep each key's whole newest row.

    Newest: greatest ``period`` (compared as the column's type, so text
    compares as text), null periods ranking last; ties go to the smallest
    ``tiebreak`` (which should be unique, e.g. the file position). A null key
    is one key of its own.

    Planned as ``row_number() = 1`` over a window: Spark applies a group limit
    before the shuffle as well as after it, so a key holding a large share of
    the rows sends at most one row per map task across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = Window.partitionBy(*keys).orderBy(F.col(period).desc_nulls_last(), F.col(tiebreak).asc())
    return (df.withColumn("__rank", F.row_number().over(order))
            .where(F.col("__rank") == 1)
            .drop("__rank"))


def first_appearance(df: DataFrame, columns: Sequence[str], position: str,
                     alias: str = "first_position") -> DataFrame:
    """Distinct ``columns`` tuples (null equal to null) with their smallest ``position``."""
    return df.groupBy(*columns).agg(F.min(position).alias(alias))


def null_safe_lookup(df: DataFrame, dim: DataFrame, keys: Sequence[str], value: str,
                     how: str = "left") -> DataFrame:
    """Attach ``dim.value`` to ``df`` by equal ``keys``, null matching null.

    ``dim`` must have one row per key tuple (take the smallest id first when
    it has twins). Spark plans ``<=>`` keys as an ordinary equi-join, so the
    lookup shuffles or broadcasts like any join and the optimiser picks by
    the dimension's measured size.
    """
    left = df.alias("__l")
    right = dim.select(*[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)], F.col(value).alias("__v"))
    cond = [F.col(f"__l.{k}").eqNullSafe(F.col(f"__k_{i}")) for i, k in enumerate(keys)]
    joined = left.join(right, cond, how)
    return joined.select(*[F.col(f"__l.`{c}`") for c in df.columns], F.col("__v").alias(value))


def _bucket(col_name: str, width: int):
    c = f"`{col_name}`"
    return F.expr(f"({c} - pmod({c}, {width}L)) div {width}L")


def previous_in_group(df: DataFrame, keys: Sequence[str], order: str, payload: Sequence[str],
                      alias: str = "previous", bucket_width: int = 1 << 16) -> DataFrame:
    """Add ``alias``: struct(order, *payload) of the row with the next smaller ``order`` in its group.

    Null for the first row of a group. ``order`` must be integral and unique
    within a group; keys must be non-null. A plain ``lag`` over a window per
    group would put a hot group into one task; here each group is cut into
    buckets of ``order`` of at most ``bucket_width`` rows. Inside a bucket the
    previous row comes from ``lag``; the first row of a bucket takes the last
    row of the nearest earlier bucket of its group, found from one small row
    per (group, bucket).
    """
    row = F.struct(F.col(order), *[F.col(c) for c in payload])
    keyed = df.withColumn("__bk", _bucket(order, bucket_width)).withColumn("__row", row)
    inside = keyed.withColumn(
        "__lag", F.lag("__row").over(Window.partitionBy(*keys, "__bk").orderBy(order)))
    last = keyed.groupBy(*keys, "__bk").agg(F.max("__row").alias("__last"))
    carry = last.withColumn(
        "__carry", F.lag("__last").over(Window.partitionBy(*keys).orderBy("__bk"))
    ).select(*keys, "__bk", "__carry")
    joined = inside.join(carry, [*keys, "__bk"])
    return joined.withColumn(alias, F.coalesce("__lag", "__carry")).drop("__bk", "__row", "__lag", "__carry")
