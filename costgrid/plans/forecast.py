"""Forecast of each project's payments for the next three months.

Payments of a project rise, level off and fade out over its life. How spending
goes on after so many months is learned from all projects at all earlier points
in time: for each age, what was paid in the following three months relative to
the three months before. A project's forecast is its own recent spend times the
ratio of its age.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costgrid.functions import exact_double
from costgrid.plans.payments import daily_payments
from costgrid.sources.interim import written
from costgrid.sources.loader import Sources

HORIZON = 3  # months forecast, and months of recent spend
_OLDEST = 30  # months from which on age no longer matters
_NEARBY = 1  # months by which ages may differ to be learned from together


def _month_number(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def spending_windows(src: Sources) -> DataFrame:
    """Per project and month: spend in the ``HORIZON`` months before (``recent``) and from it on (``following``).

    ``age`` counts the months since the project's first payment; months up to that are left out,
    and so are months without payments on either side.
    """
    month = _month_number("posted_date")
    months = daily_payments(src).where("posted_date is not null").groupBy("project_uuid", month.alias("month")).agg(
        F.sum("paid").alias("paid"))
    first = F.min("month").over(Window.partitionBy("project_uuid"))  # a project has few months
    reached = F.explode(F.sequence(F.col("month") - HORIZON + 1, F.col("month") + HORIZON))
    spread = months.withColumn("first", first).select("project_uuid", "first", "month", "paid", reached.alias("start"))
    return spread.where("start > first").groupBy("project_uuid", "start", (F.col("start") - F.col("first")).alias("age")).agg(
        F.sum(F.when(F.col("month") < F.col("start"), F.col("paid"))).alias("recent"),
        F.sum(F.when(F.col("month") >= F.col("start"), F.col("paid"))).alias("following"))


def _forecast(windows: DataFrame, first_month: int, run: str) -> DataFrame:
    """Forecast from ``first_month`` on, learned from windows that had ended by then."""
    age = F.least("age", F.lit(_OLDEST)).alias("age")
    learned = windows.where(F.col("start") <= first_month - HORIZON).groupBy(age).agg(
        F.sum("following").alias("following"), F.sum(F.when(F.col("recent") > 0, F.col("recent"))).alias("recent"))
    nearby = Window.orderBy("age").rangeBetween(-_NEARBY, _NEARBY)  # over one row for each age
    ratios = learned.select("age", F.try_divide(
        exact_double(F.sum("following").over(nearby)), exact_double(F.sum("recent").over(nearby))).alias("ratio"))
    known = windows.where(F.col("start") <= first_month).groupBy("project_uuid").agg(
        F.max(F.when(F.col("start") == first_month, F.struct("recent", "following"))).alias("now"),
        F.max(F.lit(first_month) - F.col("start") + F.col("age")).alias("age"))
    nothing = F.lit(0).cast("double")
    recent = F.coalesce(exact_double("now.recent"), nothing)
    actual = F.coalesce(exact_double("now.following"), nothing) if run == "backtest" else F.lit(None).cast("double")
    # Ages that no project had reached before go on as they were.
    return known.select("project_uuid", "now", age).join(ratios, "age", "left").select(
        F.lit(run).alias("run"), "project_uuid", F.lit(date(first_month // 12, first_month % 12 + 1, 1)).alias("first_month"),
        recent.alias("recent_paid"), (recent * F.coalesce("ratio", F.lit(1.0))).alias("forecast_paid"), actual.alias("actual_paid"))


def forecast_project_spend(src: Sources) -> DataFrame:
    """Forecasts for the three months after the latest payment, and for the latest three from earlier payments only."""
    windows = written(spending_windows(src), "spending-windows")
    # Windows reach two months short of the first payment they contain and three past the last.
    last = windows.agg(F.max("start")).first()[0]
    if last is None:
        return _forecast(windows, 0, "next").limit(0)
    latest = last - HORIZON
    return _forecast(windows, latest - HORIZON + 1, "backtest").unionByName(_forecast(windows, latest + 1, "next"))
