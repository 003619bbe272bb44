"""Exchange-rate coverage and an as-of conversion.

The reports convert at the exact-day rate and silently use 1 when none
exists; these checks show where that happens, where duplicate rates
multiply rows, and what an as-of conversion (latest rate on or before the
revision day) would give instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.functions import currency_code
from costgrid.operators import asof_lookup
from costgrid.plans.revised import (
    CONVERTED_REVISION_LINES_SQL,
    LATEST_REVISION_PER_BUDGET_SQL,
    REVISION_LINE_AMOUNTS_SQL,
    latest_revisions_of,
    line_amounts_of,
)
from costgrid.plans.feeds import LATEST_PLAN_SUBMISSION_SQL, PROJECT_TOTALS_SQL, plan_lines
from costgrid.sources.loader import Sources

# Currency the as-of conversion targets.
TARGET_CURRENCY = "USD"


def fx_coverage_gaps(converted: DataFrame) -> DataFrame:
    """Converted revised lines that fell back to a rate of 1 for lack of any rate."""
    gaps = converted.where(
        F.col("rate").isNull() & F.col("daily_rate").isNull() & F.col("currency").isNotNull()
        & (currency_code("currency") != F.lit(TARGET_CURRENCY))
    )
    return gaps.groupBy("revised_date", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("budget").alias("budget")
    ).select("revised_date", "currency", currency_code("currency").alias("code"), "lines", "budget")


def fx_duplicate_rates(fx_rates: DataFrame) -> DataFrame:
    """Days and source currencies with more than one rate row."""
    return fx_rates.groupBy("date", "from_currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("to_currency").alias("targets"),
        F.count_distinct("rate").alias("distinct_rates"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    ).where(F.col("rows") > 1)


def fx_monthly_summary(fx_rates: DataFrame) -> DataFrame:
    """Monthly statistics per currency pair over distinct non-null rate rows."""
    rows = fx_rates.where(F.col("rate").isNotNull()).distinct()
    return rows.groupBy("from_currency", "to_currency", F.trunc("date", "month").alias("month")).agg(
        F.count_distinct("date").alias("days"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("avg_rate"),
        F.max(F.struct("date", "rate")).getField("rate").alias("last_rate"),
    )


def revised_amounts_asof_fx(src: Sources) -> DataFrame:
    """Revised line amounts in US dollars at the latest rate on or before the revision day."""
    latest = latest_revisions_of(src)
    lines = line_amounts_of(src).join(
        latest.select("revision_uuid", "revised_date"), "revision_uuid", "inner"
    ).withColumn("_code", currency_code("currency"))
    usd = src.fx_rates.where(
        (F.col("to_currency") == TARGET_CURRENCY) & F.col("rate").isNotNull()
    ).groupBy(F.col("from_currency").alias("_code"), F.col("date").alias("revised_date")).agg(
        F.max("rate").alias("rate"))
    answers = asof_lookup(lines, usd, series="_code", date="revised_date", value="rate")
    answers = answers.select(F.col("_code").alias("_a_code"), F.col("revised_date").alias("_a_day"),
                             F.col("value_date").alias("rate_date"), F.col("asof_value").alias("asof_rate"))
    joined = lines.join(
        answers, (F.col("_code") == F.col("_a_code")) & (F.col("revised_date") == F.col("_a_day")), "left")
    return joined.select(
        "revision_uuid", "raw_category", "raw_description", "currency", "revised_date", "budget",
        "rate_date", "asof_rate", (F.col("budget") * F.col("asof_rate")).alias("usd_budget"),
    )


def _usd_daily(fx_rates: DataFrame) -> DataFrame:
    """Largest non-null rate to US dollars per currency and day."""
    return fx_rates.where(
        (F.col("to_currency") == TARGET_CURRENCY) & F.col("rate").isNotNull()
    ).groupBy(F.col("from_currency").alias("_code"), F.col("date").alias("_day")).agg(
        F.max("rate").alias("rate"))


def plan_rates_usd(src: Sources) -> DataFrame:
    """Plan rates in US dollars at the latest rate on or before the submission day.

    The reports never convert plan amounts; this puts plan budgets in the
    same currency as converted revised budgets. The plan currency is read as
    an ISO code after trimming and upper-casing ('Usd ' is USD); US dollars
    convert at 1, other codes without any earlier rate give NULL.
    """
    lines = plan_lines(src).withColumn("_code", F.upper(F.trim("plan_currency"))) \
        .withColumn("_day", F.col("submitted_date"))
    answers = asof_lookup(lines, _usd_daily(src.fx_rates), series="_code", date="_day", value="rate")
    answers = answers.select(F.col("_code").alias("_a_code"), F.col("_day").alias("_a_day"),
                             F.col("value_date").alias("_rate_date"), F.col("asof_value").alias("_rate"))
    joined = lines.join(
        answers, (F.col("_code") == F.col("_a_code")) & (F.col("_day") == F.col("_a_day")), "left")
    is_usd = F.col("_code") == F.lit(TARGET_CURRENCY)
    usd_rate = F.when(is_usd, F.lit(1.0)).otherwise(F.col("_rate"))
    return joined.select(
        "project_uuid", "category", "line_item", "plan_currency", "submitted_date",
        F.when(is_usd, F.lit(None).cast("date")).otherwise(F.col("_rate_date")).alias("rate_date"),
        usd_rate.alias("usd_rate"),
        "plan_budget_per_usf",
        (F.col("plan_budget_per_usf") * usd_rate).alias("plan_budget_usd_per_usf"),
        (F.col("plan_budget_per_desk") * usd_rate).alias("plan_budget_usd_per_desk"),
    )


# Plain SQL (DuckDB).

FX_COVERAGE_GAPS_SQL = f"""
SELECT revised_date, currency, RIGHT(currency, 3) AS code, COUNT(*) AS lines, SUM(budget) AS budget
FROM ({CONVERTED_REVISION_LINES_SQL})
WHERE rate IS NULL AND daily_rate IS NULL AND currency IS NOT NULL AND RIGHT(currency, 3) <> 'USD'
GROUP BY revised_date, currency
"""

FX_DUPLICATE_RATES_SQL = """
SELECT date, from_currency, COUNT(*) AS rows, COUNT(DISTINCT to_currency) AS targets,
       COUNT(DISTINCT rate) AS distinct_rates, MIN(rate) AS min_rate, MAX(rate) AS max_rate
FROM fx_rates GROUP BY date, from_currency HAVING COUNT(*) > 1
"""

FX_MONTHLY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM fx_rates WHERE rate IS NOT NULL)
SELECT from_currency, to_currency, CAST(date_trunc('month', date) AS DATE) AS month,
       COUNT(DISTINCT date) AS days, MIN(rate) AS min_rate, MAX(rate) AS max_rate, AVG(rate) AS avg_rate,
       MAX(rate) FILTER (WHERE date = (SELECT MAX(date) FROM r r2 WHERE r2.from_currency = r.from_currency
           AND r2.to_currency = r.to_currency AND date_trunc('month', r2.date) = date_trunc('month', r.date)))
         AS last_rate
FROM r GROUP BY 1, 2, 3
"""

REVISED_AMOUNTS_ASOF_FX_SQL = f"""
WITH l AS (SELECT a.*, lr.revised_date FROM ({REVISION_LINE_AMOUNTS_SQL}) a
           JOIN ({LATEST_REVISION_PER_BUDGET_SQL}) lr ON lr.revision_uuid = a.revision_uuid),
usd AS (SELECT from_currency, date, MAX(rate) AS rate FROM fx_rates
        WHERE to_currency = 'USD' AND rate IS NOT NULL GROUP BY 1, 2),
d AS (SELECT l.revision_uuid, l.raw_category, l.raw_description,
             (SELECT MAX(u.date) FROM usd u WHERE u.from_currency = RIGHT(l.currency, 3)
                AND u.date <= l.revised_date) AS rate_date
      FROM l)
SELECT l.revision_uuid, l.raw_category, l.raw_description, l.currency, l.revised_date, l.budget,
       d.rate_date, u.rate AS asof_rate, l.budget * u.rate AS usd_budget
FROM l JOIN d ON d.revision_uuid = l.revision_uuid
  AND d.raw_category IS NOT DISTINCT FROM l.raw_category
  AND d.raw_description IS NOT DISTINCT FROM l.raw_description
LEFT JOIN usd u ON u.from_currency = RIGHT(l.currency, 3) AND u.date = d.rate_date
"""

PLAN_RATES_USD_SQL = f"""
WITH pt AS ({PROJECT_TOTALS_SQL}),
usd AS (SELECT from_currency, date, MAX(rate) AS rate FROM fx_rates
        WHERE to_currency = 'USD' AND rate IS NOT NULL GROUP BY 1, 2),
l AS (SELECT pt.project_uuid, pt.project_total_usf, pt.project_total_desks,
             COALESCE(REPLACE(UPPER(REPLACE(REPLACE(b.category, 'ß', 'SS'), '_', ' ')), 'COSTS', 'COST'), 'OTHER')
               AS category,
             LOWER(b.description) AS line_item, b.currency AS plan_currency, b.submitted_date,
             UPPER(TRIM(b.currency)) AS code,
             CAST(b.initial_cost AS DOUBLE) / pt.project_total_usf AS plan_budget_per_usf,
             CAST(b.initial_cost AS DOUBLE) / CASE WHEN pt.project_total_desks = 0 THEN 1
                                                   ELSE pt.project_total_desks END AS plan_budget_per_desk
      FROM ({LATEST_PLAN_SUBMISSION_SQL}) b
      JOIN projects p ON p.id = b.project_code
      JOIN pt ON pt.project_uuid = p.uuid),
d AS (SELECT l.*, (SELECT MAX(u.date) FROM usd u WHERE u.from_currency = l.code
                     AND u.date <= l.submitted_date) AS asof_date FROM l)
SELECT d.project_uuid, d.category, d.line_item, d.plan_currency, d.submitted_date,
       CASE WHEN d.code = 'USD' THEN NULL ELSE d.asof_date END AS rate_date,
       CASE WHEN d.code = 'USD' THEN 1.0 ELSE u.rate END AS usd_rate,
       d.plan_budget_per_usf,
       d.plan_budget_per_usf * CASE WHEN d.code = 'USD' THEN 1.0 ELSE u.rate END AS plan_budget_usd_per_usf,
       d.plan_budget_per_desk * CASE WHEN d.code = 'USD' THEN 1.0 ELSE u.rate END AS plan_budget_usd_per_desk
FROM d LEFT JOIN usd u ON u.from_currency = d.code AND u.date = d.asof_date
"""
