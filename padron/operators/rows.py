"""Row-level operators: missing tokens, empty rows, projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.missing import MISSING_TOKENS, token_to_null_sql


def nullify_tokens(df: DataFrame, columns: Sequence[str], tokens=MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens into null in ``columns``; other columns pass through.

    Keeps the column order. Values are compared exactly (no trim, no case fold).
    """
    wanted = set(columns)
    return df.selectExpr(*[
        f"{token_to_null_sql(c, tokens)} AS `{c}`" if c in wanted else f"`{c}`"
        for c in df.columns
    ])


def any_present(columns: Sequence[str]):
    """True when at least one of ``columns`` is non-null."""
    if not columns:
        return F.lit(False)
    return F.coalesce(*[F.col(f"`{c}`").cast("string") for c in columns]).isNotNull()


def drop_empty_rows(df: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one data column is non-null.

    Position columns (file order, source file) must be left out of
    ``data_columns``, or no row would ever be empty. Apply token removal
    first so that a row of tokens counts as empty.
    """
    return df.where(any_present(data_columns))
