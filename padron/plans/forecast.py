"""Students that each school can expect in the coming school year.

A school's students follow a trend of a few percent a year with noise around it. The forecast
fits a line to the logarithm of its yearly totals and reads it one year ahead. The
slope is held back (``SLOPE_PRIOR``), so that two or three years do not make a trend and
a school with a single year keeps its students. The last year is forecast in
the same way from the years before it, which shows how far forecasts can be trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Added to the spread of a school's years when its slope is fitted; larger values flatten the trend.
SLOPE_PRIOR = 3.0
#: Logarithms are summed as whole millionths, so that the order of rows cannot change a result.
_SCALE = 1_000_000


def yearly_students(fact: DataFrame) -> DataFrame:
    """Students per school and year; facts stored twice under one id count once, null keys drop out."""
    facts = fact.where("cod_amie is not null and anio_lectivo is not null").dropDuplicates(["id_matricula"])
    return facts.groupBy("cod_amie", "anio_lectivo").agg(F.sum("total_estudiantes").alias("students"))


def _sums(name: str, ahead: Column) -> list[Column]:
    """Sums for a line through the years that lie ``ahead`` years before the one to forecast, if positive."""
    t = F.when(ahead > 0, -ahead)
    y = F.when(ahead > 0, F.round(F.log1p(F.greatest("students", F.lit(0)).cast("double")) * _SCALE).cast("long"))
    return [F.count(t).alias(f"{name}_n"), F.sum(t).alias(f"{name}_t"), F.sum(t * t).alias(f"{name}_tt"),
            F.sum(y).alias(f"{name}_y"), F.sum(t * y).alias(f"{name}_ty")]


def _ahead(name: str) -> Column:
    """The fitted line at the year to forecast, as students; null without years."""
    n, t, tt, y, ty = [F.col(f"{name}_{c}").cast("double") for c in ("n", "t", "tt", "y", "ty")]
    slope = (ty - t * y / n) / (tt - t * t / n + F.lit(SLOPE_PRIOR))
    # No school comes near e^40 students; the bound keeps an extreme line finite.
    return F.when(n > 0, F.greatest(F.expm1(F.least((y - slope * t) / n / _SCALE, F.lit(40.0))), F.lit(0.0)))


def enrolment_forecast(fact: DataFrame) -> DataFrame:
    """Schools of the last stored year: students, those of the nearest earlier year, backtest and forecast."""
    totals = yearly_students(fact)
    # One row per school year label; the window over them is small however many facts there are.
    years = fact.where("cod_amie is not null and anio_lectivo is not null").select("anio_lectivo").distinct()
    years = years.select("anio_lectivo", F.row_number().over(Window.orderBy(F.desc("anio_lectivo"))).cast("long").alias("back"))
    back = F.col("back")
    series = totals.join(years, "anio_lectivo").groupBy("cod_amie").agg(
        F.max(F.when(back == 1, F.col("students"))).alias("students"),
        F.min_by("students", F.when(back > 1, back)).alias("previous_students"),
        *_sums("all", back), *_sums("earlier", back - 1))
    return series.where(F.col("students").isNotNull()).select(
        "cod_amie", "students", "previous_students", _ahead("earlier").alias("backtest"), _ahead("all").alias("forecast"))
