"""The plan and job cost feeds, and the project area and desk totals they divide by.

Every rate divides an amount by the project's total usable area (USF) or
desk count. Only projects with a positive area total ("sized" projects)
appear in any feed. Lookups from a project code to its UUID and totals are
joins against small per-project dimensions; adaptive execution broadcasts
them once their measured size allows and otherwise falls back to a
sort-merge join with skew splitting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.functions import per_desk, per_usf, plan_category
from costgrid.operators import latest_per_key, rank_newest_first
from costgrid.schemas import JOB_AMOUNTS
from costgrid.sources.loader import Sources

# A floor with unknown area counts as this many square feet, one with unknown desks as this many desks.
UNKNOWN_FLOOR_USF = Decimal("0.00001")
UNKNOWN_FLOOR_DESKS = Decimal("0.01")


def project_totals(floors: DataFrame) -> DataFrame:
    """Area and desk totals per project; only projects whose area total is above 0.

    Unknown areas and desk counts count as small defaults, so a project whose
    floors have no areas at all still spreads its cost evenly over them.
    Sums are exact decimals, turned into doubles once.
    """
    usf = F.coalesce(F.col("floor_usf"), F.lit(UNKNOWN_FLOOR_USF))
    desks = F.coalesce(F.col("floor_desks").cast("decimal(18,2)"), F.lit(UNKNOWN_FLOOR_DESKS))
    return (
        floors.where(F.col("project_uuid").isNotNull())
        .groupBy("project_uuid")
        .agg(F.sum(usf).alias("_usf"), F.sum(desks).alias("_desks"))
        .where(F.col("_usf") > 0)
        .select(
            "project_uuid",
            F.col("_usf").cast("double").alias("project_total_usf"),
            F.col("_desks").cast("double").alias("project_total_desks"),
        )
    )


def sized_projects(projects: DataFrame, totals: DataFrame) -> DataFrame:
    """Project code to UUID and totals, for codes whose project is sized."""
    codes = projects.where(F.col("uuid").isNotNull()).select(
        F.col("id").alias("_code"), F.col("uuid").alias("project_uuid")
    )
    return codes.join(totals, "project_uuid", "inner")


def plan_row_ranks(plan_budgets: DataFrame) -> DataFrame:
    """Every plan row with its newest-first position within its project code."""
    return rank_newest_first(
        plan_budgets, group="project_code", newest="submitted_date", tiebreak="id",
        keep=["id", "project_code", "submitted_date"],
    )


def latest_plan_submission(plan_budgets: DataFrame) -> DataFrame:
    """Plan lines of each project code's latest submission.

    The winner of a code is its newest row (undated first, then the largest
    id); every row sharing the winner's id survives, so a submission's lines
    stay together.
    """
    # Largest id per code and day by hash aggregation first; the newest-first
    # choice then runs over one row per code and day.
    per_day = plan_budgets.groupBy("project_code", "submitted_date").agg(F.max("id").alias("id"))
    winners = latest_per_key(per_day, ["project_code"], "submitted_date", "id", ["id"])
    # A semi join ignores repeated ids on its right side, so no distinct is needed.
    ids = winners.where(F.col("id").isNotNull()).select("id")
    return plan_budgets.join(ids, "id", "left_semi").select(*plan_budgets.columns)


def totals_of(src: Sources) -> DataFrame:
    """``project_totals`` of the sources, built once per bundle."""
    return src.derived("project_totals", lambda: project_totals(src.floors))


def sized_of(src: Sources) -> DataFrame:
    """``sized_projects`` of the sources, built once per bundle."""
    return src.derived("sized_projects", lambda: sized_projects(src.projects, totals_of(src)))


def plan_lines(src: Sources) -> DataFrame:
    """Latest-submission plan lines of sized projects, with raw amount and rates."""
    return src.derived("plan_lines", lambda: _plan_lines(src))


def _plan_lines(src: Sources) -> DataFrame:
    dim = sized_of(src)
    latest = latest_plan_submission(src.plan_budgets)
    joined = latest.join(dim, latest["project_code"] == dim["_code"], "inner")
    return joined.select(
        "project_uuid", "project_total_usf", "project_total_desks",
        F.col("project_code"),
        F.col("submitted_date"),
        F.col("signed_off_date").alias("plan_sign_date"),
        plan_category("category").alias("category"),
        F.lower("description").alias("line_item"),
        F.col("initial_cost"),
        per_usf("initial_cost", "project_total_usf").alias("plan_budget_per_usf"),
        per_desk("initial_cost", "project_total_desks").alias("plan_budget_per_desk"),
        F.col("currency").alias("plan_currency"),
    )


PLAN_RATE_COLUMNS = [
    "project_uuid", "project_total_usf", "project_total_desks", "plan_sign_date", "category",
    "line_item", "plan_budget_per_usf", "plan_budget_per_desk", "plan_currency",
]


def plan_rates(src: Sources) -> DataFrame:
    """Per-USF and per-desk plan rates for every line of each project's latest submission."""
    return src.derived("plan_rates", lambda: plan_lines(src).select(*PLAN_RATE_COLUMNS))


def job_lines(src: Sources) -> DataFrame:
    """Ledger lines of sized projects with raw amounts and the ten rates."""
    return src.derived("job_lines", lambda: _job_lines(src))


def _job_lines(src: Sources) -> DataFrame:
    dim = sized_of(src)
    jc = src.job_costs
    joined = jc.join(dim, jc["project_id"] == dim["_code"], "inner")
    rates = [per_usf(col, "project_total_usf").alias(f"{stem}_per_usf")
             for stem, col in JOB_AMOUNTS.items()]
    rates += [per_desk(col, "project_total_desks").alias(f"{stem}_per_desk")
              for stem, col in JOB_AMOUNTS.items()]
    return joined.select(
        "project_uuid", "project_total_usf", "project_total_desks",
        "project_id", "category", F.lower("purchase_item").alias("line_item"),
        *JOB_AMOUNTS.values(), *rates,
    )


JOB_RATE_COLUMNS = [
    "project_uuid", "project_total_usf", "project_total_desks", "category", "line_item",
    *[f"{s}_per_usf" for s in JOB_AMOUNTS], *[f"{s}_per_desk" for s in JOB_AMOUNTS],
]


def job_cost_rates(src: Sources) -> DataFrame:
    """Ten per-USF and per-desk rates for every ledger line of a sized project."""
    return src.derived("job_cost_rates", lambda: job_lines(src).select(*JOB_RATE_COLUMNS))


# Plain SQL (DuckDB, tables registered under their role names) stating the
# same results with plain joins and windows.

PROJECT_TOTALS_SQL = """
SELECT project_uuid,
       CAST(SUM(COALESCE(floor_usf, 0.00001)) AS DOUBLE) AS project_total_usf,
       CAST(SUM(COALESCE(CAST(floor_desks AS DECIMAL(18,2)), 0.01)) AS DOUBLE) AS project_total_desks
FROM floors
WHERE project_uuid IS NOT NULL
GROUP BY project_uuid
HAVING SUM(COALESCE(floor_usf, 0.00001)) > 0
"""

PLAN_ROW_RANKS_SQL = """
SELECT id, project_code, submitted_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY project_code
                               ORDER BY submitted_date DESC NULLS FIRST, id DESC NULLS LAST) AS INTEGER) AS rn
FROM plan_budgets
"""

LATEST_PLAN_SUBMISSION_SQL = f"""
SELECT b.*
FROM plan_budgets b
JOIN (SELECT DISTINCT id FROM ({PLAN_ROW_RANKS_SQL}) WHERE rn = 1 AND id IS NOT NULL) w ON w.id = b.id
"""

# Full Unicode upper case turns 'ß' into 'SS'; DuckDB's upper keeps one letter, so it is spelled out.
PLAN_CATEGORY_SQL = (
    "COALESCE(REPLACE(UPPER(REPLACE(REPLACE({c}, 'ß', 'SS'), '_', ' ')), 'COSTS', 'COST'), 'OTHER')"
)
DESK_DIVISOR_SQL = "CASE WHEN pt.project_total_desks = 0 THEN 1 ELSE pt.project_total_desks END"

PLAN_RATES_SQL = f"""
SELECT pt.project_uuid, pt.project_total_usf, pt.project_total_desks,
       b.signed_off_date AS plan_sign_date,
       {PLAN_CATEGORY_SQL.format(c='b.category')} AS category,
       LOWER(b.description) AS line_item,
       CAST(b.initial_cost AS DOUBLE) / pt.project_total_usf AS plan_budget_per_usf,
       CAST(b.initial_cost AS DOUBLE) / {DESK_DIVISOR_SQL} AS plan_budget_per_desk,
       b.currency AS plan_currency
FROM ({LATEST_PLAN_SUBMISSION_SQL}) b
JOIN projects p ON p.id = b.project_code
JOIN ({PROJECT_TOTALS_SQL}) pt ON pt.project_uuid = p.uuid
"""

JOB_COST_RATES_SQL = f"""
SELECT pt.project_uuid, pt.project_total_usf, pt.project_total_desks,
       j.category, LOWER(j.purchase_item) AS line_item,
       CAST(j.invoiced_amount AS DOUBLE) / pt.project_total_usf AS invoiced_per_usf,
       CAST(j.expense_report AS DOUBLE) / pt.project_total_usf AS expensed_per_usf,
       CAST(j.current_budget AS DOUBLE) / pt.project_total_usf AS ledger_budget_per_usf,
       CAST(j.paid_amount AS DOUBLE) / pt.project_total_usf AS paid_per_usf,
       CAST(j.projected_spend AS DOUBLE) / pt.project_total_usf AS projected_per_usf,
       CAST(j.invoiced_amount AS DOUBLE) / {DESK_DIVISOR_SQL} AS invoiced_per_desk,
       CAST(j.expense_report AS DOUBLE) / {DESK_DIVISOR_SQL} AS expensed_per_desk,
       CAST(j.current_budget AS DOUBLE) / {DESK_DIVISOR_SQL} AS ledger_budget_per_desk,
       CAST(j.paid_amount AS DOUBLE) / {DESK_DIVISOR_SQL} AS paid_per_desk,
       CAST(j.projected_spend AS DOUBLE) / {DESK_DIVISOR_SQL} AS projected_per_desk
FROM job_costs j
JOIN projects p ON p.id = j.project_id
JOIN ({PROJECT_TOTALS_SQL}) pt ON pt.project_uuid = p.uuid
"""
