"""Payments unusually high for their category and project size, against the twelve months before.

Every month leaves a summary per category: how many payments it had and
evenly spaced points of their distribution. Summaries of several months merge
into one baseline, so a new month needs only its own postings. Their size
depends on months and categories, not on the number of payments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costgrid.plans.feeds import project_totals, sized_projects
from costgrid.sources.interim import written
from costgrid.sources.loader import Sources
from costgrid.sources.tables import SnapshotTable

BASELINE_MONTHS = 12
POINTS = 1000  # a merged baseline is off by about two ranks in a thousand
_REPORT = ["month", "category", "postings", "baseline_postings", "usual_max", "unusual"]


def payment_rates(src: Sources, since: date | None = None) -> DataFrame:
    """Payments per usable square foot of their project, from the month of ``since`` on.

    Projects of less than one square foot have no known area and are left out, as are undated payments.
    """
    projects = sized_projects(src.projects, project_totals(src.floors)).where("project_total_usf >= 1")
    postings = src.get("ledger_postings").where("posted_date is not null and paid_amount is not null")
    if since is not None:
        postings = postings.where(F.col("posted_date") >= F.lit(since.replace(day=1)))
    return postings.join(projects, F.col("project_id") == F.col("_code")).select(
        F.trunc("posted_date", "month").alias("month"), "category", "posting_id", "project_uuid", "posted_date", "paid_amount",
        (F.col("paid_amount").cast("double") / F.col("project_total_usf")).alias("rate"))


def summarize_months(rates: DataFrame) -> DataFrame:
    """One row per month and category: ``postings`` and ``points``, the rates at every thousandth of them."""
    places = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    return rates.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("postings"), F.percentile_approx("rate", places, 10 * POINTS).alias("points"))


def usual_rates(summaries: DataFrame, share: float = 0.99) -> DataFrame:
    """The rate that ``share`` of the payments of the twelve months before stay within, per month and category.

    ``usual_max`` is a rate that occurred. Months without a baseline are left out.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(BASELINE_MONTHS)))
    before = summaries.select("*", ahead.alias("ahead")).withColumn("month", F.add_months("month", F.col("ahead")))
    # Each point stands for a thousandth of its month; there are at most 12,000 for one month and category.
    points = before.select("month", "category", "postings", F.explode("points").alias("rate"))
    group = Window.partitionBy("month", "category")
    ranked = points.select("month", "category", "rate", F.sum("postings").over(group.orderBy("rate")).alias("up_to"),
                           F.sum("postings").over(group).alias("all"))
    wanted = F.ceil(F.col("all") / POINTS * share - 1e-6) * POINTS
    return ranked.where(F.col("up_to") >= wanted).groupBy("month", "category").agg(
        (F.first("all") / POINTS).cast("long").alias("baseline_postings"), F.min("rate").alias("usual_max"))


def _same_group(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on month and category, a missing category being one of its own; ``right`` brings only its other columns."""
    right = right.withColumnsRenamed({"month": "_month", "category": "_category"})
    same = (F.col("month") == F.col("_month")) & F.col("category").eqNullSafe(F.col("_category"))
    return left.join(right, same, how).drop("_month", "_category")


def watch_payments(src: Sources, root: str, since: date | None = None) -> DataFrame:
    """Compare every month from that of ``since`` on with the twelve before, and store what was found under ``root``.

    ``months`` keeps a row per month and category with its summary, ``unusual`` the payments above the usual
    rates (see ``unusual_payments``). With ``since``, earlier months are taken from there and their postings
    are not read again; a stopped run can be repeated with the same ``since``. Returns all months without summaries.
    """
    months, unusual = SnapshotTable(src.spark, f"{root}/months"), SnapshotTable(src.spark, f"{root}/unusual")
    rates = payment_rates(src, since)
    new = written(summarize_months(rates), "payment-summaries")
    known = new
    if since is not None:
        first = F.lit(since.replace(day=1))
        earlier = months.read().where(F.col("month") < first)
        known = new.unionByName(earlier.select(new.columns))
    limits = written(_same_group(new, usual_rates(known), "left"), "usual-payment-rates")

    usual = limits.where("usual_max is not null").select("month", "category", "usual_max")
    above = _same_group(rates, usual, "inner").where("rate > usual_max")
    if since is not None:
        above = above.unionByName(unusual.read().where(F.col("month") < first))
    unusual.commit(above)
    counts = unusual.read().groupBy("month", "category").agg(F.count(F.lit(1)).alias("unusual"))
    found = _same_group(limits, counts, "left").select(
        "month", "category", "postings", F.coalesce("baseline_postings", F.lit(0)).cast("long").alias("baseline_postings"),
        "usual_max", F.when(F.col("usual_max").isNotNull(), F.coalesce("unusual", F.lit(0))).alias("unusual"), "points")
    months.commit(found if since is None else found.unionByName(earlier))
    return months.read().select(_REPORT)


def unusual_payments(spark: SparkSession, root: str) -> DataFrame:
    """The stored payments above the usual rate of their month and category."""
    return SnapshotTable(spark, f"{root}/unusual").read()
