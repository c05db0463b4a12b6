"""The two ratio rules of the warehouse.

They differ on purpose and must stay apart:

* the stored row ratio (students per teacher on one fact row) is computed in
  binary double arithmetic and rounded to two decimals half to even, as
  ``rint(x * 100) / 100``; it is 0.00, never null, without teachers;
* report ratios are exact decimal quotients of sums, rounded half away from
  zero at one decimal, and null when the divisor is 0.

``F.round`` on a double rounds half up on the decimal expansion of the
double and gives a different answer for about 1% of integer pairs (87/40
must give 2.17, not 2.18), hence ``F.rint``. ANSI mode raises on a zero
divisor, so every division stays inside its guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_TYPE = "decimal(20,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round a double half to even at ``digits`` decimals, NumPy style."""
    scale = float(10**digits)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def guarded_ratio(num: Column | str, den: Column | str, overflow: str = "fail") -> Column:
    """Row ratio ``num / den`` as stored: 0.0 unless ``den > 0``; decimal(10,2).

    A ratio beyond NUMERIC(10,2) fails the job, or with ``overflow='null'``
    gives null so that a checked build can report it.
    """
    n, d = _c(num), _c(den)
    value = F.coalesce(F.when(d > 0, round_half_even(n.cast("double") / d.cast("double"), 2)), F.lit(0.0))
    if overflow == "null":
        return value.try_cast("decimal(10,2)")
    return value.cast("decimal(10,2)")


def null_if_zero(x: Column | str) -> Column:
    c = _c(x)
    return F.when(c != 0, c)


def ratio_of_sums(num_sum: Column | str, den_sum: Column | str, digits: int = 1,
                  factor: int = 1) -> Column:
    """Exact ``factor * num / den`` rounded half away from zero; null if den is 0.

    Arguments are (already aggregated) integral sums. The quotient is an exact
    decimal, so the only rounding is the final one. Returned as double.
    """
    n = _c(num_sum).cast(_SUM_TYPE)
    if factor != 1:
        n = n * F.lit(factor).cast("decimal(5,0)")
    d = null_if_zero(_c(den_sum).cast(_SUM_TYPE))
    return F.round(n / d, digits).cast("double")


def percent_share(part_sum: Column | str, total_sum: Column | str, digits: int = 1) -> Column:
    """``100 * part / total`` as an exact decimal, half away from zero; null if total is 0."""
    return ratio_of_sums(part_sum, total_sum, digits=digits, factor=100)
