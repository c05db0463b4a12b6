"""Profiling a raw extract in one pass, whatever its column count.

Every per-column figure of a profile is one aggregate expression, and all of
them go into a single ``agg``: one scan, partial aggregation on every task,
one row per task through the shuffle. The one result row is then turned into
one row per column with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.missing import MISSING_TOKENS, is_missing
from padron.functions.numbers import is_integer_text, is_numeric_text


def table_shape(raw: DataFrame, n_columns: int) -> DataFrame:
    """One row: every record (empty and repeated ones included) and the column count."""
    return raw.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(n_columns).cast("int").alias("columns"))


def column_profile(raw: DataFrame, columns: Sequence[str], tokens=MISSING_TOKENS) -> DataFrame:
    """Per column: position, name, inferred type, non-null and missing counts.

    Type inference follows a whole-file reader: ``bigint`` when no value is
    missing and every value is integer text; ``double`` when every present
    value is numeric text, or the column is all missing; ``string`` otherwise.
    """
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        missing = is_missing(c, tokens)
        aggs += [
            F.count_if(missing).alias(f"m{i}"),
            F.count_if(~missing & ~is_integer_text(col)).alias(f"ni{i}"),
            F.count_if(~missing & ~is_numeric_text(col)).alias(f"nn{i}"),
        ]
    totals = raw.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    stacks = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"m{i}").alias("nulls"), F.col(f"ni{i}").alias("not_int"),
                 F.col(f"nn{i}").alias("not_num"))
        for i, c in enumerate(columns)
    ]
    per_column = totals.select("__rows", F.explode(F.array(*stacks)).alias("p")).select("__rows", "p.*")
    inferred = (F.when((F.col("nulls") == 0) & (F.col("not_int") == 0) & (F.col("__rows") > 0), "bigint")
                .when(F.col("not_num") == 0, "double")
                .otherwise("string"))
    return per_column.select(
        F.col("position").cast("int"), "column_name", inferred.alias("inferred_type"),
        (F.col("__rows") - F.col("nulls")).alias("non_null"), F.col("nulls").cast("long"))


def null_counts(raw: DataFrame, columns: Sequence[str], tokens=MISSING_TOKENS) -> DataFrame:
    """Missing values per column, listing only columns that have some."""
    counts = raw.agg(*[F.count_if(is_missing(c, tokens)).alias(f"m{i}")
                       for i, c in enumerate(columns)])
    stacks = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("nulls"))
              for i, c in enumerate(columns)]
    return (counts.select(F.explode(F.array(*stacks)).alias("p")).select("p.*")
            .where(F.col("nulls") > 0))


def head(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_col`` (a top-n: each task keeps n rows)."""
    return df.orderBy(order_col).limit(n)
