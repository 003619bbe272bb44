"""Plan, revised, paid and projected totals at every level, from line item up to the whole portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.functions import convert_factor, currency_code, exact_double
from costgrid.plans.feeds import JOB_COST_RATES_SQL, PLAN_RATES_SQL, PROJECT_TOTALS_SQL, job_lines, plan_lines, totals_of
from costgrid.plans.revised import (
    LATEST_REVISION_PER_BUDGET_SQL,
    REVISION_LINE_AMOUNTS_SQL,
    latest_revisions_of,
    line_amounts_of,
)
from costgrid.sources.loader import Sources

_LEVELS = {0: "item", 1: "category", 3: "project", 7: "portfolio"}  # by the keys that are summed over
_AMOUNTS = ["plan", "revised", "paid", "projected"]


def _revised_lines(src: Sources) -> DataFrame:
    """Converted lines of sized projects, each once: of several rates for its day and currency the largest counts."""
    rates = src.fx_rates.groupBy(F.col("date").alias("revised_date"), F.col("from_currency").alias("code")).agg(
        F.max(F.coalesce("rate", F.lit(1.0))).alias("daily_rate"))
    latest = latest_revisions_of(src).select("revision_uuid", "project_uuid", "revised_date")
    lines = line_amounts_of(src).join(latest, "revision_uuid").join(totals_of(src).select("project_uuid"), "project_uuid")
    converted = F.col("budget") * convert_factor("rate", "daily_rate")
    return lines.withColumn("code", currency_code("currency")).join(rates, ["revised_date", "code"], "left").select(
        "project_uuid", "category", "line_item", converted.alias("revised")).where("revised != 0")


def cost_totals_by_level(src: Sources) -> DataFrame:
    """Totals per line item, category (ignoring case), project and portfolio; each level adds up to the next.

    Every source is read once: lines are summed per item first and the upper
    levels come from these sums. Keys a level lacks are NULL, and ``level`` tells them
    from missing keys. Without any lines there are no rows.
    """
    keys = ["project_uuid", "category", "line_item"]
    feeds = [
        plan_lines(src).select(*keys, F.col("initial_cost").alias("plan")),
        _revised_lines(src),
        job_lines(src).select(*keys, F.col("paid_amount").alias("paid"), F.col("projected_spend").alias("projected")),
    ]
    item = ["project_uuid", F.lower("category").alias("category"), "line_item"]
    summed = [feed.groupBy(*item).agg(*[F.sum(c).alias(c) for c in feed.columns if c in _AMOUNTS]) for feed in feeds]
    lines = summed[0].unionByName(summed[1], allowMissingColumns=True).unionByName(summed[2], allowMissingColumns=True)
    level = F.grouping_id()
    name = F.create_map(*[F.lit(x) for pair in _LEVELS.items() for x in pair])
    totals = lines.rollup(*keys).agg(level.cast("int").alias("level"), *[F.sum(c).alias(c) for c in _AMOUNTS])
    return totals.select(name[F.col("level")].alias("level"), *keys, *[exact_double(c).alias(c) for c in _AMOUNTS])


# Plain SQL (DuckDB): one grouping for each level.

_LINES_SQL = f"""
SELECT project_uuid, LOWER(category) AS category, line_item, plan_budget_per_usf * project_total_usf AS plan,
       CAST(NULL AS DOUBLE) AS revised, CAST(NULL AS DOUBLE) AS paid, CAST(NULL AS DOUBLE) AS projected
FROM ({PLAN_RATES_SQL})
UNION ALL
SELECT project_uuid, LOWER(category), line_item, NULL, NULL, paid_per_usf * project_total_usf, projected_per_usf * project_total_usf
FROM ({JOB_COST_RATES_SQL})
UNION ALL
SELECT project_uuid, LOWER(category), line_item, NULL, converted, NULL, NULL
FROM (SELECT lr.project_uuid, a.category, a.line_item, MAX(a.budget * COALESCE(a.rate, r.rate, 1)) AS converted
      FROM ({REVISION_LINE_AMOUNTS_SQL}) a
      JOIN ({LATEST_REVISION_PER_BUDGET_SQL}) lr ON lr.revision_uuid = a.revision_uuid
      JOIN ({PROJECT_TOTALS_SQL}) t ON t.project_uuid = lr.project_uuid
      LEFT JOIN fx_rates r ON r.date = lr.revised_date AND r.from_currency = RIGHT(a.currency, 3)
      GROUP BY a.revision_uuid, a.raw_category, a.raw_description, lr.project_uuid, a.category, a.line_item)
WHERE converted <> 0
"""

_SUMS_SQL = "SUM(plan) AS plan, SUM(revised) AS revised, SUM(paid) AS paid, SUM(projected) AS projected FROM lines"

COST_TOTALS_BY_LEVEL_SQL = f"""
WITH lines AS ({_LINES_SQL})
SELECT 'item' AS level, project_uuid, category, line_item, {_SUMS_SQL} GROUP BY ALL
UNION ALL SELECT 'category', project_uuid, category, NULL, {_SUMS_SQL} GROUP BY project_uuid, category
UNION ALL SELECT 'project', project_uuid, NULL, NULL, {_SUMS_SQL} GROUP BY project_uuid
UNION ALL SELECT 'portfolio', NULL, NULL, NULL, {_SUMS_SQL}
"""
