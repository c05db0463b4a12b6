"""Parsing integer columns that arrive as text.

Counts and codes come as integer text, sometimes with a decimal part
(``12.0``), leading zeros (``03``) or a thousands separator that reads as a
decimal point (``1.234``). The warehouse stores them as integers: missing
becomes 0 and a decimal number is truncated toward zero.

Spark runs in ANSI mode, so a direct cast of ``'12.0'`` to ``int`` fails;
the parse goes through ``decimal`` instead, which is exact for every numeral
and fails the job on non-numeric text, as the warehouse rule requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits, optional fraction.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# An integer numeral: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Integer numerals that always fit 32 bits. Almost every count is one, and they need no decimal arithmetic.
_SHORT_PATTERN = r"^[+-]?[0-9]{1,9}\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

_WIDE = "decimal(38,10)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_numeric_text(col: Column | str) -> Column:
    """True when the text is a decimal numeral (null stays null)."""
    return _c(col).rlike(NUMERIC_PATTERN)


def is_integer_text(col: Column | str) -> Column:
    """True when the text is an integer numeral (null stays null)."""
    return _c(col).rlike(INTEGER_PATTERN)


def whole_number(text: Column | str) -> Column:
    """Numeric text truncated toward zero, as text without its fraction; other text as it is."""
    t = _c(text)
    whole = F.regexp_replace(t, r"\.[0-9]*\z", "")
    return F.when(is_numeric_text(t), F.when(whole.rlike("[0-9]"), whole).otherwise("0")).otherwise(t)


def _truncate(value: Column) -> Column:
    # Numerals with an exponent keep their fraction until here.
    return F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("decimal(38,0)")


def try_whole_number(text: Column | str) -> Column:
    """The number truncated toward zero as ``decimal(38,0)``; null if the text is no number or too long for one."""
    t = _c(text)
    whole = F.regexp_replace(t, r"\.[0-9]*\z", "")
    digits = F.when(whole.rlike("[0-9]"), whole).otherwise("0")
    return (F.when(t.rlike(_SHORT_PATTERN), t.cast("int").cast("decimal(38,0)"))
            .when(is_numeric_text(t), digits.try_cast("decimal(38,0)")).otherwise(_truncate(t.try_cast(_WIDE))))


def try_int(text: Column | str) -> Column:
    """The number truncated toward zero as a 32-bit integer; null if the text is no number or the number does not fit."""
    t = _c(text)
    whole = F.regexp_replace(t, r"\.[0-9]*\z", "")
    # In few steps, as wide records have many counts and Java leaves long methods uncompiled.
    return (F.when(t.rlike(_SHORT_PATTERN), t.cast("int"))
            .when(is_numeric_text(t), F.when(whole.rlike("[0-9]"), whole.try_cast("int")).otherwise(0))
            .otherwise(_truncate(t.try_cast(_WIDE)).try_cast("int")))


def is_number(text: Column | str) -> Column:
    """True when the text is a number of any size, an exponent included (null stays null)."""
    t = _c(text)
    return is_numeric_text(t) | t.try_cast(_WIDE).isNotNull()


def zero_filled_int(text: Column | str, int_type: str = "int") -> Column:
    """Missing → 0, else the number truncated toward zero, cast to ``int_type``.

    ``text`` must already have missing tokens turned into null. Non-numeric
    text or a value beyond the target type fails the job (ANSI casts).
    """
    t = _c(text)
    value = F.when(is_numeric_text(t), whole_number(t).cast("decimal(38,0)")).otherwise(_truncate(t.cast(_WIDE)))
    return F.coalesce(F.when(t.rlike(_SHORT_PATTERN), t.cast("int").cast(int_type)).otherwise(value.cast(int_type)),
                      F.lit(0).cast(int_type))
