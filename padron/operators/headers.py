"""Header normalising: a fixed rename map, then lower case."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_header(raw: str, rename: Mapping[str, str]) -> str:
    """The warehouse name of one raw header: mapped if listed, then lower-cased."""
    return rename.get(raw, raw).lower()


def header_map(columns: Sequence[str], rename: Mapping[str, str],
               keep: Sequence[str] = ()) -> list[tuple[str, str]]:
    """(raw, clean) pairs for ``columns``; names in ``keep`` stay as they are.

    Map entries for absent headers are ignored. Two columns reaching the same
    clean name is an error.
    """
    pairs = [(c, c if c in keep else clean_header(c, rename)) for c in columns]
    seen: dict[str, str] = {}
    for raw, clean in pairs:
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {raw!r} both map to {clean!r}")
        seen[clean] = raw
    return pairs


def normalise_headers(df: DataFrame, rename: Mapping[str, str],
                      keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column by ``header_map`` in one projection."""
    return df.select(*[F.col(f"`{raw}`").alias(clean)
                       for raw, clean in header_map(df.columns, rename, keep)])
