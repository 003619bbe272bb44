"""Spend analytics on the feeds: true totals, variances, overruns and benchmarks.

Unlike the reports, which keep the largest line, these sum amounts. Sums
over raw decimal amounts stay exact until the final cast to double; sums
over rates multiply each rate back by its project's area first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costgrid.functions import exact_double
from costgrid.operators import latest_per_key
from costgrid.plans.feeds import (
    JOB_COST_RATES_SQL,
    PLAN_RATES_SQL,
    PROJECT_TOTALS_SQL,
    job_cost_rates,
    job_lines,
    plan_lines,
)
from costgrid.plans.revised import (
    REVISED_LINE_RATES_SQL,
    REVISED_PROJECT_RATES_SQL,
    REVISION_TOTALS_SQL,
    revised_line_rates,
    revised_project_rates,
    revision_totals,
)
from costgrid.schemas import JOB_AMOUNTS
from costgrid.sources.loader import Sources


def _amount(rate: str) -> F.Column:
    return F.col(rate) * F.col("project_total_usf")


def job_cost_project_sums(src: Sources) -> DataFrame:
    """Ledger totals per sized project (sums, not the reports' largest lines)."""
    sums = job_lines(src).groupBy("project_uuid", "project_total_usf").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(col).alias(stem) for stem, col in JOB_AMOUNTS.items()],
    )
    out = sums.select(
        "project_uuid", "lines",
        *[exact_double(s).alias(s) for s in ("paid", "projected", "invoiced", "expensed", "ledger_budget")],
        "project_total_usf",
    )
    return out.select("project_uuid", "lines", "paid", "projected", "invoiced", "expensed",
                      "ledger_budget", (F.col("paid") / F.col("project_total_usf")).alias("paid_per_usf"))


def cost_per_usf_histogram(sums: DataFrame) -> DataFrame:
    """Sized projects per ten-dollar bucket of paid spend per USF."""
    bucket = (F.floor(F.col("paid_per_usf") / 10) * 10).cast("bigint")
    return sums.where(F.col("paid_per_usf").isNotNull()).groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("projects"))


def approx_category_rate_quantiles(job_rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-project paid per USF for each ledger category.

    ``percentile_approx`` keeps a bounded summary per category (rank error
    about 1/accuracy of the group size), merged across partitions.
    """
    per_project = (
        job_rates.where(F.col("category").isNotNull())
        .groupBy("category", "project_uuid").agg(F.sum("paid_per_usf").alias("v"))
        .where(F.col("v").isNotNull())
    )
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return per_project.groupBy("category").agg(F.count(F.lit(1)).alias("projects"), q.alias("_q")).select(
        "category", "projects", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_items(job_rates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Ledger lines and approximate distinct line items per sized project (HyperLogLog++)."""
    return job_rates.groupBy("project_uuid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("line_item", rsd).alias("distinct_items"),
    )


def budget_vs_actual_by_category(src: Sources) -> DataFrame:
    """Converted revised budget against paid ledger spend per project and lower-cased category."""
    rev = revised_line_rates(src).select(
        "project_uuid", F.lower("category").alias("category"),
        _amount("revised_budget_per_usf").alias("_rev"), F.lit(None).cast("double").alias("_paid"))
    paid = job_cost_rates(src).select(
        "project_uuid", F.lower("category").alias("category"),
        F.lit(None).cast("double").alias("_rev"), _amount("paid_per_usf").alias("_paid"))
    sums = rev.unionByName(paid).groupBy("project_uuid", "category").agg(
        F.sum("_rev").alias("revised"), F.sum("_paid").alias("paid"))
    return sums.select("project_uuid", "category", "revised", "paid",
                       (F.col("revised") - F.col("paid")).alias("variance"))


def plan_vs_revised_by_project(src: Sources) -> DataFrame:
    """Latest plan total against latest revised budget total per project."""
    plan = plan_lines(src).select("project_uuid", F.col("initial_cost").alias("_plan"))
    rev = revised_project_rates(src).select("project_uuid", _amount("revised_budget_per_usf").alias("_rev"))
    # Plan amounts add up as exact decimals, so a total of zero is zero.
    sums = plan.unionByName(rev, allowMissingColumns=True).groupBy("project_uuid").agg(
        exact_double(F.sum("_plan")).alias("plan_total"), F.sum("_rev").alias("revised_total"))
    change = F.col("revised_total") - F.col("plan_total")
    return sums.select(
        "project_uuid", "plan_total", "revised_total", change.alias("change"),
        F.when(F.col("plan_total") != 0, change / F.col("plan_total")).alias("change_ratio"),
    )


def projected_overrun_projects(sums: DataFrame) -> DataFrame:
    """Sized projects whose projected ledger spend exceeds their ledger budget."""
    over = sums.where(F.col("projected").isNotNull() & F.col("ledger_budget").isNotNull()
                      & (F.col("projected") > F.col("ledger_budget")))
    overrun = F.col("projected") - F.col("ledger_budget")
    return over.select(
        "project_uuid", "projected", "ledger_budget", overrun.alias("overrun"),
        F.when(F.col("ledger_budget") > 0, overrun / F.col("ledger_budget")).alias("overrun_ratio"),
    )


def over_budget_line_items(src: Sources) -> DataFrame:
    """Line items whose paid ledger spend exceeds their latest plan amount."""
    keys = ["project_uuid", "category", "line_item"]
    complete = F.col("project_uuid").isNotNull() & F.col("category").isNotNull() & F.col("line_item").isNotNull()
    # Exact decimal sums: an item that is paid to the cent is not over budget.
    planned = plan_lines(src).where(complete).groupBy(*keys).agg(F.sum("initial_cost").alias("planned"))
    paid = job_lines(src).where(complete).groupBy(*keys).agg(F.sum("paid_amount").alias("paid"))
    both = planned.join(paid, keys, "inner").where(
        F.col("planned").isNotNull() & F.col("paid").isNotNull() & (F.col("paid") > F.col("planned")))
    return both.select(*keys, exact_double("planned").alias("planned"), exact_double("paid").alias("paid"),
                       exact_double(F.col("paid") - F.col("planned")).alias("overspend"))


def revision_budget_change(src: Sources) -> DataFrame:
    """How each budget's total moved between its two newest live revisions.

    The newest and second-newest are found with two aggregations (the second
    over rows other than the newest) rather than a window, so a budget with
    a very long history is still combined across partitions.
    """
    totals = revision_totals(src.revision_details).select(
        F.col("revision_uuid").alias("uuid"), "budget")
    live = src.revisions.where(F.col("is_deleted") == F.lit(False)).select(
        "uuid", "budget_uuid", "created_date").join(totals, "uuid", "inner")
    first = latest_per_key(live, ["budget_uuid"], "created_date", "uuid", ["uuid", "budget"])
    first = first.select("budget_uuid", F.col("uuid").alias("current_revision"),
                         F.col("budget").alias("current_budget"))
    newest = first.select(F.col("budget_uuid").alias("_fb"), F.col("current_revision").alias("_fr"))
    rest = live.join(newest, (F.col("budget_uuid") == F.col("_fb")) & (F.col("uuid") != F.col("_fr")),
                     "left_semi")
    second = latest_per_key(rest, ["budget_uuid"], "created_date", "uuid", ["uuid", "budget"])
    second = second.select(F.col("budget_uuid").alias("_b"), F.col("uuid").alias("previous_revision"),
                           F.col("budget").alias("previous_budget"))
    both = first.join(second, F.col("budget_uuid") == F.col("_b"), "left")
    return both.select("budget_uuid", "current_revision", "current_budget", "previous_revision",
                       "previous_budget",
                       (F.col("current_budget") - F.col("previous_budget")).alias("change"))


def top_projects_by_paid_per_usf(sums: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sized projects with the highest paid spend per USF (a top-k report)."""
    ranked = sums.where(F.col("paid_per_usf").isNotNull()).select("project_uuid", "paid_per_usf")
    top = ranked.orderBy(F.col("paid_per_usf").desc(), F.col("project_uuid").asc()).limit(n)
    order = Window.orderBy(F.col("paid_per_usf").desc(), F.col("project_uuid").asc())
    return top.select(F.row_number().over(order).alias("rank"), "project_uuid", "paid_per_usf")


def category_spend_share(lines: DataFrame) -> DataFrame:
    """Each ledger category's share of its project's paid spend, from ledger lines of sized projects.

    Amounts add up as exact decimals, so a project total of zero is zero.
    """
    per_cat = lines.groupBy("project_uuid", "category").agg(F.sum("paid_amount").alias("paid"))
    per_project = per_cat.groupBy(F.col("project_uuid").alias("_p")).agg(
        F.sum("paid").alias("_total"))
    joined = per_cat.join(per_project, F.col("project_uuid") == F.col("_p"), "inner")
    share = F.when(F.col("_total") != 0, exact_double("paid") / exact_double("_total"))
    return joined.select("project_uuid", "category", exact_double("paid").alias("paid"), share.alias("share"))


def portfolio_category_rates(job_rates: DataFrame) -> DataFrame:
    """Paid spend per USF for each ledger category across all sized projects."""
    per_project = job_rates.groupBy("category", "project_uuid").agg(
        F.sum(_amount("paid_per_usf")).alias("_paid"), F.max("project_total_usf").alias("_usf"))
    sums = per_project.groupBy("category").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("_paid").alias("paid"), F.sum("_usf").alias("area"))
    return sums.select("category", "projects", "paid", "area",
                       (F.col("paid") / F.col("area")).alias("paid_per_usf"))


# Plain SQL (DuckDB).

def _cents_sql(rate: str) -> str:
    """The exact amount behind a line's rate."""
    return f"CAST(ROUND({rate} * project_total_usf, 2) AS DECIMAL(18, 2))"


JOB_COST_PROJECT_SUMS_SQL = f"""
SELECT pt.project_uuid, COUNT(*) AS lines,
       CAST(SUM(j.paid_amount) AS DOUBLE) AS paid,
       CAST(SUM(j.projected_spend) AS DOUBLE) AS projected,
       CAST(SUM(j.invoiced_amount) AS DOUBLE) AS invoiced,
       CAST(SUM(j.expense_report) AS DOUBLE) AS expensed,
       CAST(SUM(j.current_budget) AS DOUBLE) AS ledger_budget,
       CAST(SUM(j.paid_amount) AS DOUBLE) / ANY_VALUE(pt.project_total_usf) AS paid_per_usf
FROM job_costs j JOIN projects p ON p.id = j.project_id
JOIN ({PROJECT_TOTALS_SQL}) pt ON pt.project_uuid = p.uuid
GROUP BY pt.project_uuid
"""

COST_PER_USF_HISTOGRAM_SQL = f"""
SELECT CAST(floor(paid_per_usf / 10) * 10 AS BIGINT) AS bucket_low, COUNT(*) AS projects
FROM ({JOB_COST_PROJECT_SUMS_SQL}) WHERE paid_per_usf IS NOT NULL GROUP BY 1
"""

BUDGET_VS_ACTUAL_BY_CATEGORY_SQL = f"""
SELECT project_uuid, category, SUM(rev) AS revised, SUM(paid) AS paid, SUM(rev) - SUM(paid) AS variance
FROM (SELECT project_uuid, LOWER(category) AS category,
             revised_budget_per_usf * project_total_usf AS rev, NULL::DOUBLE AS paid
      FROM ({REVISED_LINE_RATES_SQL})
      UNION ALL
      SELECT project_uuid, LOWER(category), NULL::DOUBLE, paid_per_usf * project_total_usf
      FROM ({JOB_COST_RATES_SQL}))
GROUP BY project_uuid, category
"""

PLAN_VS_REVISED_BY_PROJECT_SQL = f"""
SELECT project_uuid, plan_total, revised_total, revised_total - plan_total AS change,
       CASE WHEN plan_total <> 0 THEN (revised_total - plan_total) / plan_total END AS change_ratio
FROM (SELECT project_uuid, CAST(SUM(pl) AS DOUBLE) AS plan_total, SUM(rv) AS revised_total
      FROM (SELECT project_uuid, {_cents_sql('plan_budget_per_usf')} AS pl, NULL::DOUBLE AS rv
            FROM ({PLAN_RATES_SQL})
            UNION ALL
            SELECT project_uuid, NULL, revised_budget_per_usf * project_total_usf
            FROM ({REVISED_PROJECT_RATES_SQL}))
      GROUP BY project_uuid)
"""

PROJECTED_OVERRUN_PROJECTS_SQL = f"""
SELECT project_uuid, projected, ledger_budget, projected - ledger_budget AS overrun,
       CASE WHEN ledger_budget > 0 THEN (projected - ledger_budget) / ledger_budget END AS overrun_ratio
FROM ({JOB_COST_PROJECT_SUMS_SQL})
WHERE projected IS NOT NULL AND ledger_budget IS NOT NULL AND projected > ledger_budget
"""

OVER_BUDGET_LINE_ITEMS_SQL = f"""
SELECT p.project_uuid, p.category, p.line_item, CAST(p.planned AS DOUBLE) AS planned,
       CAST(j.paid AS DOUBLE) AS paid, CAST(j.paid - p.planned AS DOUBLE) AS overspend
FROM (SELECT project_uuid, category, line_item, SUM({_cents_sql('plan_budget_per_usf')}) AS planned
      FROM ({PLAN_RATES_SQL}) GROUP BY ALL) p
JOIN (SELECT project_uuid, category, line_item, SUM({_cents_sql('paid_per_usf')}) AS paid
      FROM ({JOB_COST_RATES_SQL}) GROUP BY ALL) j
  ON p.project_uuid = j.project_uuid AND p.category = j.category AND p.line_item = j.line_item
WHERE p.planned IS NOT NULL AND j.paid IS NOT NULL AND j.paid > p.planned
"""

REVISION_BUDGET_CHANGE_SQL = f"""
WITH r AS (
  SELECT v.uuid, v.budget_uuid, t.budget,
         ROW_NUMBER() OVER (PARTITION BY v.budget_uuid ORDER BY v.created_date DESC NULLS FIRST, v.uuid DESC) AS rn
  FROM revisions v JOIN ({REVISION_TOTALS_SQL}) t ON t.revision_uuid = v.uuid
  WHERE v.is_deleted = FALSE)
SELECT a.budget_uuid, a.uuid AS current_revision, a.budget AS current_budget,
       b.uuid AS previous_revision, b.budget AS previous_budget, a.budget - b.budget AS change
FROM r a LEFT JOIN r b ON b.budget_uuid = a.budget_uuid AND b.rn = 2
WHERE a.rn = 1
"""

TOP_PROJECTS_BY_PAID_PER_USF_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY paid_per_usf DESC, project_uuid ASC) AS INTEGER) AS rank,
       project_uuid, paid_per_usf
FROM ({JOB_COST_PROJECT_SUMS_SQL}) WHERE paid_per_usf IS NOT NULL
ORDER BY paid_per_usf DESC, project_uuid ASC LIMIT 10
"""

CATEGORY_SPEND_SHARE_SQL = f"""
SELECT project_uuid, category, CAST(paid AS DOUBLE) AS paid,
       CASE WHEN SUM(paid) OVER (PARTITION BY project_uuid) <> 0
            THEN CAST(paid AS DOUBLE) / CAST(SUM(paid) OVER (PARTITION BY project_uuid) AS DOUBLE) END AS share
FROM (SELECT project_uuid, category, SUM({_cents_sql('paid_per_usf')}) AS paid
      FROM ({JOB_COST_RATES_SQL}) GROUP BY project_uuid, category)
"""

PORTFOLIO_CATEGORY_RATES_SQL = f"""
SELECT category, COUNT(DISTINCT project_uuid) AS projects,
       SUM(paid_per_usf * project_total_usf) AS paid,
       (SELECT SUM(a.project_total_usf) FROM (SELECT DISTINCT project_uuid, project_total_usf
          FROM ({JOB_COST_RATES_SQL}) x WHERE x.category IS NOT DISTINCT FROM j.category) a) AS area,
       SUM(paid_per_usf * project_total_usf) /
       (SELECT SUM(a.project_total_usf) FROM (SELECT DISTINCT project_uuid, project_total_usf
          FROM ({JOB_COST_RATES_SQL}) x WHERE x.category IS NOT DISTINCT FROM j.category) a) AS paid_per_usf
FROM ({JOB_COST_RATES_SQL}) j
GROUP BY category
"""
