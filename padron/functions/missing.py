"""Missing-value tokens.

Raw extracts spell a missing value as an empty field or as one of the
tokens a common CSV reader treats as missing by default. Spark's CSV
``nullValue`` takes a single token, so the tokens are applied after the
read, as an exact (untrimmed, case-sensitive) match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value tokens of the pandas CSV reader, which the
# extract's original loader relied on.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _token_list(tokens) -> str:
    return ", ".join(sql_string(t) for t in tokens)


def is_missing_sql(name: str, tokens=MISSING_TOKENS) -> str:
    """SQL text of ``is_missing`` for the column ``name``."""
    return f"(`{name}` IS NULL OR `{name}` IN ({_token_list(tokens)}))"


def token_to_null_sql(name: str, tokens=MISSING_TOKENS) -> str:
    """SQL text of ``token_to_null`` for the column ``name``."""
    # Tokens are short, so most texts need no search.
    longest = max((len(t.encode()) for t in tokens), default=0)
    return (f"CASE WHEN octet_length(`{name}`) <= {longest} AND `{name}` IN ({_token_list(tokens)}) "
            f"THEN NULL ELSE `{name}` END")


def is_missing(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """True when the value is null or exactly one of the missing tokens."""
    if isinstance(col, str):
        return F.expr(is_missing_sql(col, tokens))
    return col.isNull() | col.isin(*tokens)


def token_to_null(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """The value, or null when it is a missing token. Text is not trimmed."""
    if isinstance(col, str):
        return F.expr(token_to_null_sql(col, tokens))
    return F.when(~col.isin(*tokens), col)
