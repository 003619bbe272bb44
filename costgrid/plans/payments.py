"""Dated ledger payments by month and by design phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costgrid.functions import exact_double
from costgrid.operators import rank_newest_first
from costgrid.plans.revised import REVISED_PROJECT_RATES_SQL, revised_project_rates
from costgrid.sources.interim import written
from costgrid.sources.loader import Sources


def daily_payments(src: Sources) -> DataFrame:
    """Postings of known projects added up per project and day, so later steps see at most a calendar per project."""
    known = src.projects.where(F.col("uuid").isNotNull()).select("id", F.col("uuid").alias("project_uuid"))
    return (src.get("ledger_postings").join(known, F.col("project_id") == F.col("id"))
            .groupBy("project_uuid", "posted_date")
            .agg(F.count(F.lit(1)).alias("postings"), F.sum("paid_amount").alias("paid")))


def spend_by_month(src: Sources) -> DataFrame:
    """Paid spend per project and month, its running total, and that total's share of the revised budget.

    Undated postings form a month of their own (NULL) outside the running
    total. A budget whose day has several exchange rates counts once, at the
    largest of its amounts.
    """
    months = daily_payments(src).groupBy("project_uuid", F.trunc("posted_date", "month").alias("month")).agg(
        F.sum("postings").alias("postings"), F.sum("paid").alias("paid"))
    budgets = (revised_project_rates(src).groupBy("project_uuid", "budget_uuid")
               .agg(F.max(F.col("revised_budget_per_usf") * F.col("project_total_usf")).alias("budget"))
               .groupBy("project_uuid").agg(F.sum("budget").alias("revised_budget")))
    so_far = Window.partitionBy("project_uuid").orderBy("month")
    dated = F.col("month").isNotNull()
    running = months.withColumn("to_date", F.when(dated, F.sum(F.when(dated, F.col("paid"))).over(so_far)))
    share = F.when(F.col("revised_budget") >= 0.01, exact_double("to_date") / F.col("revised_budget"))
    return running.join(budgets, "project_uuid", "left").select(
        "project_uuid", "month", "postings", exact_double("paid").alias("paid"),
        exact_double("to_date").alias("paid_to_date"), "revised_budget", share.alias("spent_share"))


def spend_by_phase(src: Sources) -> DataFrame:
    """Paid spend per project and design phase.

    A posting belongs to the newest iteration, over all budgets of its
    project, created on or before its day. Undated postings and those before
    the first iteration have no phase.
    """
    started = (src.iterations.join(src.budgets.select(F.col("uuid").alias("budget_uuid"), "project_uuid"), "budget_uuid")
               .groupBy("project_uuid", F.to_date("created_date").alias("posted_date"))
               .agg(F.max(F.struct("created_date", "sequence", "uuid", "name")).alias("iteration")))
    until = Window.partitionBy("project_uuid").orderBy("posted_date")
    days = (daily_payments(src).unionByName(started, allowMissingColumns=True)
            .withColumn("phase", F.max("iteration").over(until)["name"]).where("postings is not null"))
    return days.groupBy("project_uuid", "phase").agg(
        F.sum("postings").alias("postings"), exact_double(F.sum("paid")).alias("paid"),
        F.min("posted_date").alias("first_posted"), F.max("posted_date").alias("last_posted"))


def likely_double_payments(postings: DataFrame, days: int = 30) -> DataFrame:
    """Payments that have an earlier twin: same project, exactly the same amount, at most ``days`` days before.

    Of two postings on one day the smaller ``posting_id`` is the earlier. Returns how
    many ``twins`` each has and the latest of them. Pairs are never listed: what lies
    before a day is a running count over days, and what lies before a posting within its
    day is its position, numbered over all tasks, so any number of postings may be alike.
    """
    alike = ["project_id", "paid_amount"]
    paid = postings.where("project_id is not null and posted_date is not null and paid_amount > 0").select(
        "posting_id", "project_id", "posted_date", "paid_amount")
    repeated = paid.groupBy(*alike).count().where("count > 1").select(*alike)
    day = F.struct(*alike, "posted_date")
    rows = written(paid.join(repeated, alike).withColumn("day", day), "repeated-payments")
    ranked = rank_newest_first(rows.withColumn("before", -F.col("posting_id")), group="day", newest="before", tiebreak="posting_id",
                               keep=["day", "posting_id"])
    same_day = ranked.select("day", (F.col("rn") + 1).alias("rn"), F.col("posting_id").alias("previous_id"))

    daily = ranked.groupBy("day").agg(F.count(F.lit(1)).alias("postings"), F.max("posting_id").alias("last_id")).select(
        "day", "day.*", "postings", "last_id", F.unix_date("day.posted_date").alias("number"))
    window = Window.partitionBy(*alike).orderBy("number").rangeBetween(-days, -1)
    earlier = daily.select("day", F.sum("postings").over(window).alias("earlier"),
                           F.max(F.struct("posted_date", "last_id")).over(window).alias("latest"))
    found = ranked.join(same_day, ["day", "rn"], "left").join(earlier, "day")
    twins = F.col("rn") - 1 + F.coalesce("earlier", F.lit(0))
    twin_date = F.when(F.col("previous_id").isNotNull(), F.col("day.posted_date")).otherwise(F.col("latest.posted_date"))
    return found.where(twins > 0).select(
        "posting_id", "day.project_id", "day.posted_date", "day.paid_amount", twins.cast("long").alias("twins"),
        F.coalesce("previous_id", "latest.last_id").alias("twin_posting_id"),
        F.datediff("day.posted_date", twin_date).alias("days_apart"))


# Plain SQL (DuckDB).

_POSTINGS_SQL = """
SELECT posting_id, p.uuid AS project_uuid, posted_date, paid_amount
FROM ledger_postings l JOIN projects p ON p.id = l.project_id WHERE p.uuid IS NOT NULL
"""

SPEND_BY_MONTH_SQL = f"""
WITH postings AS ({_POSTINGS_SQL}),
budgets_once AS (
  SELECT project_uuid, SUM(amount) AS revised_budget
  FROM (SELECT project_uuid, budget_uuid, MAX(revised_budget_per_usf * project_total_usf) AS amount
        FROM ({REVISED_PROJECT_RATES_SQL}) GROUP BY ALL) GROUP BY project_uuid),
months AS (
  SELECT project_uuid, CAST(DATE_TRUNC('month', posted_date) AS DATE) AS month, COUNT(*) AS postings, SUM(paid_amount) AS paid
  FROM postings GROUP BY ALL),
running AS (
  SELECT m.*, (SELECT CAST(SUM(x.paid) AS DOUBLE) FROM months x
               WHERE x.project_uuid = m.project_uuid AND x.month <= m.month) AS paid_to_date
  FROM months m)
SELECT project_uuid, month, postings, CAST(paid AS DOUBLE) AS paid, paid_to_date, revised_budget,
       CASE WHEN revised_budget >= 0.01 THEN paid_to_date / revised_budget END AS spent_share
FROM running LEFT JOIN budgets_once USING (project_uuid)
"""

SPEND_BY_PHASE_SQL = f"""
WITH placed AS (
  SELECT l.posting_id, l.project_uuid, l.posted_date, l.paid_amount, i.name AS phase,
         ROW_NUMBER() OVER (PARTITION BY l.posting_id
                            ORDER BY i.created_date DESC NULLS LAST, i.sequence DESC, i.uuid DESC) AS place
  FROM ({_POSTINGS_SQL}) l
  LEFT JOIN (SELECT b.project_uuid, i.* FROM iterations i JOIN budgets b ON b.uuid = i.budget_uuid) i
    ON i.project_uuid = l.project_uuid AND CAST(i.created_date AS DATE) <= l.posted_date)
SELECT project_uuid, phase, COUNT(*) AS postings, CAST(SUM(paid_amount) AS DOUBLE) AS paid,
       MIN(posted_date) AS first_posted, MAX(posted_date) AS last_posted
FROM placed WHERE place = 1 GROUP BY project_uuid, phase
"""

LIKELY_DOUBLE_PAYMENTS_SQL = """
SELECT a.posting_id, a.project_id, a.posted_date, a.paid_amount, COUNT(*) AS twins,
       arg_max(b.posting_id, (b.posted_date, b.posting_id)) AS twin_posting_id,
       CAST(MIN(a.posted_date - b.posted_date) AS INTEGER) AS days_apart
FROM ledger_postings a JOIN ledger_postings b
  ON a.project_id = b.project_id AND a.paid_amount = b.paid_amount AND a.paid_amount > 0
 AND b.posted_date BETWEEN a.posted_date - 30 AND a.posted_date
 AND (b.posted_date < a.posted_date OR b.posting_id < a.posting_id)
GROUP BY ALL
"""
