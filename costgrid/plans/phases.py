"""Revised budget totals per design phase (budget iteration).

A budget moves through iterations (design phases); the reports only look at
its newest revision overall. This job takes, for every budget and iteration,
the newest live revision made within that iteration and its total converted
like the reports do (implied rate, else the largest daily rate of the day,
else 1), so one can follow a budget from phase to phase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.functions import convert_factor, currency_code
from costgrid.operators import latest_per_key
from costgrid.plans.revised import REVISION_TOTALS_SQL, revision_totals
from costgrid.sources.loader import Sources


def revised_totals_by_iteration(src: Sources) -> DataFrame:
    """Per budget and iteration: the newest live revision of the phase and its converted total."""
    # Rows sharing an iteration uuid are copies; keep one.
    iterations = src.iterations.dropDuplicates(["uuid"]).select(
        F.col("uuid").alias("iteration_uuid"), F.col("name").alias("iteration_name"), "sequence")
    live = src.revisions.where(
        (F.col("is_deleted") == F.lit(False)) & F.col("budget_iteration_uuid").isNotNull()
    ).withColumnRenamed("budget_iteration_uuid", "iteration_uuid")
    newest = latest_per_key(live, ["budget_uuid", "iteration_uuid"], "created_date", "uuid",
                            ["uuid", "created_date"])
    heads = src.budgets.select(F.col("uuid").alias("budget_uuid"), "project_uuid")
    daily = src.fx_rates.groupBy(F.col("date").alias("_d"), F.col("from_currency").alias("_c")).agg(
        F.max("rate").alias("daily_rate"))
    rows = (
        newest.join(iterations, "iteration_uuid", "inner")
        .join(heads, "budget_uuid", "inner")
        .join(revision_totals(src.revision_details).withColumnRenamed("revision_uuid", "uuid"), "uuid", "inner")
        .withColumn("revised_date", F.col("created_date").cast("date"))
    )
    rated = rows.join(daily, (F.col("revised_date") == F.col("_d")) & (currency_code("currency") == F.col("_c")),
                      "left")
    factor = convert_factor("rate", "daily_rate")
    return rated.select(
        "budget_uuid", "project_uuid", "iteration_uuid", "iteration_name", "sequence",
        F.col("uuid").alias("revision_uuid"), "revised_date", "currency", "budget",
        factor.alias("factor"), (F.col("budget") * factor).alias("converted_budget"),
    )


# Plain SQL (DuckDB).
REVISED_TOTALS_BY_ITERATION_SQL = f"""
WITH it AS (SELECT uuid, ANY_VALUE(name) AS name, ANY_VALUE(sequence) AS sequence FROM iterations GROUP BY uuid),
r AS (SELECT uuid, budget_uuid, budget_iteration_uuid, created_date,
             ROW_NUMBER() OVER (PARTITION BY budget_uuid, budget_iteration_uuid
                                ORDER BY created_date DESC NULLS FIRST, uuid DESC) AS rn
      FROM revisions WHERE is_deleted = FALSE AND budget_iteration_uuid IS NOT NULL),
t AS ({REVISION_TOTALS_SQL}),
fx AS (SELECT date, from_currency, MAX(rate) AS rate FROM fx_rates GROUP BY 1, 2)
SELECT r.budget_uuid, b.project_uuid, r.budget_iteration_uuid AS iteration_uuid, it.name AS iteration_name,
       it.sequence, r.uuid AS revision_uuid, CAST(r.created_date AS DATE) AS revised_date, t.currency, t.budget,
       COALESCE(t.rate, fx.rate, 1.0) AS factor, t.budget * COALESCE(t.rate, fx.rate, 1.0) AS converted_budget
FROM r JOIN it ON it.uuid = r.budget_iteration_uuid
JOIN budgets b ON b.uuid = r.budget_uuid
JOIN t ON t.revision_uuid = r.uuid
LEFT JOIN fx ON fx.date = CAST(r.created_date AS DATE) AND fx.from_currency = RIGHT(t.currency, 3)
WHERE r.rn = 1
"""
