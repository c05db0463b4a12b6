"""Text checks: encoding damage and school-year labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UTF-8 lead byte of a two-byte sequence (U+00C2..U+00DF) followed by a
# continuation byte (U+0080..U+00BF), both read as Latin-1 characters.
MOJIBAKE_PATTERN = "[Â-ß][\u0080-¿]"
# Any character that is not a Latin-1 character.
BEYOND_LATIN1_PATTERN = "[^\u0000-ÿ]"
# A well-formed school-year label, e.g. '2023-2024 Inicio'.
PERIOD_LABEL_PATTERN = r"^([0-9]{4})-([0-9]{4}) Inicio\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def looks_like_mojibake(col: Column | str) -> Column:
    """True when the text looks like UTF-8 bytes decoded as Latin-1."""
    return _c(col).rlike(MOJIBAKE_PATTERN)


def repair_mojibake(col: Column | str) -> Column:
    """Re-read the characters as Latin-1 bytes and decode them as UTF-8.

    Null when a character is beyond U+00FF or the bytes are not valid UTF-8.
    """
    c = _c(col)
    repaired = F.when(~c.rlike(BEYOND_LATIN1_PATTERN), F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(F.is_valid_utf8(repaired), repaired)


def is_period_label(col: Column | str) -> Column:
    """True for 'YYYY-YYYY Inicio' with consecutive years (null stays null)."""
    c = _c(col)
    first = F.regexp_extract(c, PERIOD_LABEL_PATTERN, 1)
    second = F.regexp_extract(c, PERIOD_LABEL_PATTERN, 2)
    return c.rlike(PERIOD_LABEL_PATTERN) & (second.cast("int") == first.cast("int") + 1)
