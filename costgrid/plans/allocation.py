"""Spreading report rates over floors, and reconciling reports with their sources.

A report row's per-USF rate times a floor's usable area is that row's spend
on the floor (per-desk rate times desks likewise). Summed over a project's
floors this gives back rate times the project total, because the totals are
the sums of the same floor values with the same defaults for unknown areas
and desks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.plans.feeds import UNKNOWN_FLOOR_DESKS, UNKNOWN_FLOOR_USF, job_lines, plan_lines
from costgrid.plans.reports import (
    LINE_KEYS,
    LINE_REPORT_ROWS_SQL,
    PROJECT_REPORT_SQL,
    align_feeds,
    rollup_projects,
)
from costgrid.plans.revised import revised_line_rates, revised_project_rates
from costgrid.schemas import JOB_AMOUNTS, JOB_MEASURES, PLAN_MEASURES, STEMS
from costgrid.sources.interim import written
from costgrid.sources.loader import Sources

ALLOCATION_KEY = ["project_uuid", "category", "line_item", "plan_sign_date", "plan_currency",
                  "revised_date", "revised_currency"]

# Amounts the reconciliation compares, with the raw source column behind each.
RECONCILED_AMOUNTS = {"plan": "initial_cost", **{s: c for s, c in JOB_AMOUNTS.items()}}
# Report measure stem of each reconciled amount.
_REPORT_STEM = {"plan": "plan_budget", **{s: s for s in JOB_AMOUNTS}}


def allocate_to_floors(lines: DataFrame, floors: DataFrame, basis: str = "area") -> DataFrame:
    """Each line report row spread over its project's floors by area or by desks."""
    if basis == "area":
        suffix, weight = "_per_usf", F.coalesce(F.col("floor_usf"), F.lit(UNKNOWN_FLOOR_USF))
    elif basis == "desk":
        suffix = "_per_desk"
        weight = F.coalesce(F.col("floor_desks").cast("decimal(18,2)"), F.lit(UNKNOWN_FLOOR_DESKS))
    else:
        raise ValueError("basis must be 'area' or 'desk'")
    f = floors.where(F.col("project_uuid").isNotNull()).select(
        F.col("project_uuid").alias("_fp"), "floor_id", weight.cast("double").alias("_w"))
    joined = lines.join(f, F.col("project_uuid") == F.col("_fp"), "inner")
    return joined.select(*ALLOCATION_KEY, "floor_id",
                         *[(F.col(f"{stem}{suffix}") * F.col("_w")).alias(stem) for stem in STEMS])


FLOOR_TOTAL_STEMS = ("plan_budget", "revised_budget", "paid", "projected")


def floor_spend_totals(lines: DataFrame, floors: DataFrame) -> DataFrame:
    """Plan, revised, paid and projected amounts allocated to each floor by area.

    A floor's share of every line row is the row's per-USF rate times the
    floor's area, so its total is its area times the project's summed
    rates. Summing per project first and then joining the floors gives the
    totals without building every (line row, floor) pair.
    """
    rates = lines.groupBy(F.col("project_uuid").alias("_p")).agg(
        *[F.sum(f"{s}_per_usf").alias(f"_{s}") for s in FLOOR_TOTAL_STEMS])
    weight = F.coalesce(F.col("floor_usf"), F.lit(UNKNOWN_FLOOR_USF)).cast("double")
    f = floors.where(F.col("project_uuid").isNotNull()).select("floor_id", "project_uuid", weight.alias("_w"))
    joined = f.join(rates, F.col("project_uuid") == F.col("_p"), "inner")
    return joined.select("floor_id", "project_uuid",
                         *[(F.col(f"_{s}") * F.col("_w")).alias(s) for s in FLOOR_TOTAL_STEMS])


def _per_line_key(lines: DataFrame, descriptors: list[str], measures: list[str], amounts: dict[str, str],
                  name: str) -> DataFrame:
    """Feed lines combined per line key and ``descriptors``: largest rates, and sums ``s_*`` of the raw amounts."""
    return written(lines.groupBy(*LINE_KEYS, *descriptors).agg(
        *[F.max(c).alias(c) for c in ("project_total_usf", "project_total_desks", *measures)],
        *[F.sum(column).alias(f"s_{amount}") for amount, column in amounts.items()]), name)


def reconcile_totals(src: Sources, tolerance: float = 0.01, relative: float = 1e-6) -> DataFrame:
    """Source totals per project and amount against the totals the reports imply.

    The plan and the ledger are read once and combined per line key. Both reports and the source
    totals are built from that, since the reports only take maxima and the totals only sums.
    """
    plan = _per_line_key(plan_lines(src), ["plan_sign_date", "plan_currency"], PLAN_MEASURES,
                         {"plan": "initial_cost"}, "plan-lines")
    job = _per_line_key(job_lines(src), [], JOB_MEASURES, JOB_AMOUNTS, "ledger-lines")
    lines = align_feeds(plan, job, revised_line_rates(src))
    projects_report = rollup_projects(plan, job, revised_project_rates(src))
    plan_src = plan.groupBy("project_uuid").agg(F.sum("s_plan").alias("s_plan"))
    job_src = job.groupBy("project_uuid").agg(*[F.sum(f"s_{a}").alias(f"s_{a}") for a in JOB_AMOUNTS])
    line_tot = lines.groupBy("project_uuid").agg(
        *[F.sum(F.col(f"{_REPORT_STEM[a]}_per_usf") * F.col("project_total_usf")).alias(f"l_{a}")
          for a in RECONCILED_AMOUNTS])
    proj_tot = projects_report.select(
        "project_uuid",
        *[(F.col(f"{_REPORT_STEM[a]}_per_usf_total") * F.col("project_total_usf")).alias(f"p_{a}")
          for a in RECONCILED_AMOUNTS])
    wide = (
        line_tot.join(proj_tot, "project_uuid", "full")
        .join(plan_src, "project_uuid", "left")
        .join(job_src, "project_uuid", "left")
    )
    stacked = ", ".join(
        f"'{a}', CAST(s_{a} AS DOUBLE), l_{a}, p_{a}" for a in RECONCILED_AMOUNTS)
    long = wide.select("project_uuid", F.expr(
        f"stack({len(RECONCILED_AMOUNTS)}, {stacked}) AS (amount, source_total, line_report_total, "
        "project_report_total)"))
    line_gap = F.col("line_report_total") - F.col("source_total")
    project_gap = F.col("project_report_total") - F.col("source_total")
    allowed = F.lit(tolerance) + F.lit(relative) * F.abs(F.col("source_total"))
    return long.select(
        "project_uuid", "amount", "source_total", "line_report_total", "project_report_total",
        line_gap.alias("line_gap"), project_gap.alias("project_gap"),
        (F.abs(line_gap) <= allowed).alias("line_matches"),
        (F.abs(project_gap) <= allowed).alias("project_matches"),
    )


# Plain SQL (DuckDB).

def _allocation_sql(suffix: str, weight: str) -> str:
    amounts = ",\n       ".join(f"l.{stem}{suffix} * CAST({weight} AS DOUBLE) AS {stem}" for stem in STEMS)
    return f"""
SELECT l.project_uuid, l.category, l.line_item, l.plan_sign_date, l.plan_currency, l.revised_date,
       l.revised_currency, f.floor_id,
       {amounts}
FROM ({LINE_REPORT_ROWS_SQL}) l JOIN floors f ON f.project_uuid = l.project_uuid
"""


ALLOCATE_FLOORS_BY_AREA_SQL = _allocation_sql("_per_usf", "COALESCE(f.floor_usf, 0.00001)")
ALLOCATE_FLOORS_BY_DESK_SQL = _allocation_sql(
    "_per_desk", "COALESCE(CAST(f.floor_desks AS DECIMAL(18,2)), 0.01)")

FLOOR_SPEND_TOTALS_SQL = f"""
SELECT floor_id, project_uuid, SUM(plan_budget) AS plan_budget, SUM(revised_budget) AS revised_budget,
       SUM(paid) AS paid, SUM(projected) AS projected
FROM ({ALLOCATE_FLOORS_BY_AREA_SQL}) GROUP BY floor_id, project_uuid
"""


def _reconcile_sql() -> str:
    from costgrid.plans.feeds import LATEST_PLAN_SUBMISSION_SQL, PROJECT_TOTALS_SQL

    parts = []
    for a, col in RECONCILED_AMOUNTS.items():
        src = "pl" if a == "plan" else "jl"
        stem = _REPORT_STEM[a]
        parts.append(f"""
  SELECT x.project_uuid, '{a}' AS amount,
         (SELECT CAST(SUM(s.{col}) AS DOUBLE) FROM {src} s WHERE s.project_uuid = x.project_uuid)
           AS source_total,
         (SELECT SUM(l.{stem}_per_usf * l.project_total_usf) FROM l WHERE l.project_uuid = x.project_uuid)
           AS line_report_total,
         (SELECT p.{stem}_per_usf_total * p.project_total_usf FROM p WHERE p.project_uuid = x.project_uuid)
           AS project_report_total
  FROM projs x""")
    body = "\n  UNION ALL".join(parts)
    return f"""
WITH pt AS ({PROJECT_TOTALS_SQL}),
l AS ({LINE_REPORT_ROWS_SQL}),
p AS ({PROJECT_REPORT_SQL}),
pl AS (SELECT pt.project_uuid, b.initial_cost FROM ({LATEST_PLAN_SUBMISSION_SQL}) b
       JOIN projects pr ON pr.id = b.project_code JOIN pt ON pt.project_uuid = pr.uuid),
jl AS (SELECT pt.project_uuid, j.* FROM job_costs j
       JOIN projects pr ON pr.id = j.project_id JOIN pt ON pt.project_uuid = pr.uuid),
projs AS (SELECT project_uuid FROM l UNION SELECT project_uuid FROM p),
t AS ({body})
SELECT project_uuid, amount, source_total, line_report_total, project_report_total,
       line_report_total - source_total AS line_gap,
       project_report_total - source_total AS project_gap,
       abs(line_report_total - source_total) <= 0.01 + 1e-6 * abs(source_total) AS line_matches,
       abs(project_report_total - source_total) <= 0.01 + 1e-6 * abs(source_total) AS project_matches
FROM t
"""


RECONCILE_TOTALS_SQL = _reconcile_sql()
