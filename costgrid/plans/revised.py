"""The revised budget feed: each budget's newest revision, summed, converted and rated.

A budget's newest revision (undated first, then the latest date, then the
largest uuid) is its current version, unless that revision is soft-deleted,
in which case the budget drops out; an older revision never stands in.
Revision lines are summed per revision (line grain: per raw category and
raw description) and converted to a common currency: the line's own implied
rate (initial over final sum) when it has one, else the daily rate of its
currency on the revision day, else 1. Daily rates are matched on the exact
day with no test of the target currency, so a day with several rates yields
several converted rows; the reports keep the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.functions import (
    convert_factor,
    currency_code,
    exact_double,
    implied_rate,
    is_junk_label,
    per_desk,
    per_usf,
    revised_category,
)
from costgrid.operators import latest_per_key, rank_newest_first
from costgrid.plans.feeds import DESK_DIVISOR_SQL, PROJECT_TOTALS_SQL, totals_of
from costgrid.sources.loader import Sources


def live_revision_details(details: DataFrame) -> DataFrame:
    """Revision lines not soft-deleted (a NULL flag counts as deleted)."""
    return details.where(F.col("is_deleted") == F.lit(False))


def revision_ranks(revisions: DataFrame) -> DataFrame:
    """Each revision's newest-first position within its budget, deleted ones included."""
    return rank_newest_first(
        revisions, group="budget_uuid", newest="created_date", tiebreak="uuid",
        keep=["uuid", "budget_uuid", "created_date", "is_deleted"],
    )


def newest_revisions(revisions: DataFrame, extra_aggs=()) -> DataFrame:
    """The first revision of every budget: revision_uuid, created_date, is_deleted."""
    return latest_per_key(
        revisions.withColumnRenamed("uuid", "revision_uuid"), ["budget_uuid"],
        "created_date", "revision_uuid", ["revision_uuid", "created_date", "is_deleted"],
        extra_aggs=extra_aggs,
    )


def latest_revision_per_budget(budgets: DataFrame, revisions: DataFrame) -> DataFrame:
    """Budgets whose newest revision is live, with that revision and its day."""
    newest = newest_revisions(revisions).where(F.col("is_deleted") == F.lit(False))
    heads = budgets.select(F.col("uuid").alias("budget_uuid"), "project_uuid")
    return heads.join(newest, "budget_uuid", "inner").select(
        "budget_uuid", "project_uuid", "revision_uuid", "created_date",
        F.col("created_date").cast("date").alias("revised_date"),
    )


def _amounts(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Final and initial sums and the largest currency text per ``keys``; sums above 0 only."""
    return lines.groupBy(*keys).agg(
        F.sum("final_cost").alias("_budget"),
        F.sum("initial_cost").alias("_initial"),
        F.max("currency").alias("currency"),
    ).where(F.col("_budget") > 0)


def revision_line_amounts(details: DataFrame) -> DataFrame:
    """Live, non-junk lines summed per revision, raw category and raw description."""
    live = live_revision_details(details).where(~is_junk_label(revised_category("category")))
    sums = _amounts(live, ["revision_uuid", "category", "cost_description"])
    return sums.select(
        "revision_uuid",
        F.col("category").alias("raw_category"),
        F.col("cost_description").alias("raw_description"),
        revised_category("category").alias("category"),
        F.lower("cost_description").alias("line_item"),
        exact_double("_budget").alias("budget"),
        exact_double("_initial").alias("initial"),
        "currency",
        implied_rate("_initial", "_budget").alias("rate"),
    )


def revision_totals(details: DataFrame) -> DataFrame:
    """All live lines of each revision summed into one amount (negative lines net off).

    The largest currency text needs a sort-based aggregation. Lines are first summed per
    currency by hash, so the sort only sees one row per revision and currency.
    """
    per_currency = live_revision_details(details).groupBy("revision_uuid", "currency").agg(
        F.sum("final_cost").alias("final_cost"), F.sum("initial_cost").alias("initial_cost"))
    sums = _amounts(per_currency, ["revision_uuid"])
    return sums.select(
        "revision_uuid",
        exact_double("_budget").alias("budget"),
        exact_double("_initial").alias("initial"),
        "currency",
        implied_rate("_initial", "_budget").alias("rate"),
    )


def daily_rates(fx_rates: DataFrame) -> DataFrame:
    """Exchange rate rows keyed for the exact-day lookup (repeats kept)."""
    return fx_rates.select(
        F.col("date").alias("_fx_date"),
        F.col("from_currency").alias("_fx_code"),
        F.col("rate").alias("daily_rate"),
    )


def attach_daily_rate(df: DataFrame, fx_rates: DataFrame, day: str = "revised_date",
                      currency: str = "currency") -> DataFrame:
    """Add ``daily_rate``: one row per matching rate of the day and currency code, or one NULL row."""
    rates = daily_rates(fx_rates)
    cond = (F.col(day) == F.col("_fx_date")) & (currency_code(currency) == F.col("_fx_code"))
    return df.join(rates, cond, "left").drop("_fx_date", "_fx_code")


def latest_revisions_of(src: Sources) -> DataFrame:
    """``latest_revision_per_budget`` of the sources, built once per bundle."""
    return src.derived("latest_revisions", lambda: latest_revision_per_budget(src.budgets, src.revisions))


def line_amounts_of(src: Sources) -> DataFrame:
    """``revision_line_amounts`` of the sources, built once per bundle."""
    return src.derived("line_amounts", lambda: revision_line_amounts(src.revision_details))


def converted_revision_lines(src: Sources) -> DataFrame:
    """Revised line amounts of the latest live revisions with their conversion factor."""
    return src.derived("converted_lines", lambda: _converted_revision_lines(src))


def _converted_revision_lines(src: Sources) -> DataFrame:
    latest = latest_revisions_of(src)
    lines = line_amounts_of(src).join(
        latest.select("revision_uuid", "budget_uuid", "project_uuid", "revised_date"),
        "revision_uuid", "inner",
    )
    rated = attach_daily_rate(lines, src.fx_rates)
    factor = convert_factor("rate", "daily_rate")
    return rated.select(
        "budget_uuid", "project_uuid", "revision_uuid", "revised_date", "category", "line_item",
        "currency", "budget", "rate", "daily_rate", factor.alias("factor"),
        (F.col("budget") * factor).alias("converted_budget"),
    )


def revised_line_rates(src: Sources) -> DataFrame:
    """Per-USF and per-desk revised rates per cleaned category and item of sized projects."""
    return src.derived("revised_line_rates", lambda: _revised_line_rates(src))


def _revised_line_rates(src: Sources) -> DataFrame:
    lines = converted_revision_lines(src).join(totals_of(src), "project_uuid", "inner")
    out = lines.select(
        "project_uuid", "project_total_usf", "project_total_desks", "category", "line_item",
        "revised_date",
        per_usf("converted_budget", "project_total_usf").alias("revised_budget_per_usf"),
        per_desk("converted_budget", "project_total_desks").alias("revised_budget_per_desk"),
        F.col("currency").alias("revised_currency"),
        F.col("factor").alias("exchange_rate"),
    )
    return out.where(F.col("revised_budget_per_usf").isNotNull() & (F.col("revised_budget_per_usf") != 0))


def revised_project_rates(src: Sources) -> DataFrame:
    """Per-USF and per-desk converted totals of each budget's latest live revision."""
    return src.derived("revised_project_rates", lambda: _revised_project_rates(src))


def _revised_project_rates(src: Sources) -> DataFrame:
    totals = totals_of(src)
    latest = latest_revisions_of(src)
    per_rev = revision_totals(src.revision_details).join(
        latest.select("revision_uuid", "budget_uuid", "project_uuid", "revised_date"),
        "revision_uuid", "inner",
    ).join(totals, "project_uuid", "inner")
    rated = attach_daily_rate(per_rev, src.fx_rates)
    converted = F.col("budget") * convert_factor("rate", "daily_rate")
    out = rated.select(
        "project_uuid", "project_total_usf", "project_total_desks", "budget_uuid", "revised_date",
        per_usf(converted, "project_total_usf").alias("revised_budget_per_usf"),
        per_desk(converted, "project_total_desks").alias("revised_budget_per_desk"),
        F.col("currency").alias("revised_currency"),
    )
    return out.where(F.col("revised_budget_per_usf").isNotNull() & (F.col("revised_budget_per_usf") != 0))


def daily_fx_lookup(src: Sources) -> DataFrame:
    """Per revision day and line currency: how many daily rates match, and the largest."""
    latest = latest_revisions_of(src)
    pairs = (
        line_amounts_of(src)
        .join(latest.select("revision_uuid", "revised_date"), "revision_uuid", "inner")
        .select("revised_date", "currency")
        .distinct()
    )
    rates = daily_rates(src.fx_rates).withColumn("_one", F.lit(1))
    cond = (F.col("revised_date") == F.col("_fx_date")) & (currency_code("currency") == F.col("_fx_code"))
    return (
        pairs.join(rates, cond, "left")
        .groupBy("revised_date", "currency")
        .agg(F.count("_one").alias("matches"), F.max("daily_rate").alias("max_rate"))
        .select("revised_date", "currency", currency_code("currency").alias("code"),
                "matches", "max_rate")
    )


# Plain SQL (DuckDB) for the revised feed.

def _revised_category_sql(c: str) -> str:
    plan = "REPLACE(UPPER(REPLACE(REPLACE({c}, 'ß', 'SS'), '_', ' ')), 'COSTS', 'COST')".format(c=c)
    return f"COALESCE(REPLACE({plan}, '  ', ' '), 'OTHER')"


LIVE_REVISION_DETAILS_SQL = "SELECT * FROM revision_details WHERE is_deleted = FALSE"

REVISION_RANKS_SQL = """
SELECT uuid, budget_uuid, created_date, is_deleted,
       CAST(ROW_NUMBER() OVER (PARTITION BY budget_uuid
                               ORDER BY created_date DESC NULLS FIRST, uuid DESC) AS INTEGER) AS rn
FROM revisions
"""

LATEST_REVISION_PER_BUDGET_SQL = f"""
SELECT b.uuid AS budget_uuid, b.project_uuid, r.uuid AS revision_uuid, r.created_date,
       CAST(r.created_date AS DATE) AS revised_date
FROM budgets b
JOIN ({REVISION_RANKS_SQL}) r ON r.budget_uuid = b.uuid
WHERE r.rn = 1 AND r.is_deleted = FALSE
"""

REVISION_LINE_AMOUNTS_SQL = f"""
SELECT revision_uuid, category AS raw_category, cost_description AS raw_description,
       {_revised_category_sql('category')} AS category,
       LOWER(cost_description) AS line_item,
       CAST(SUM(final_cost) AS DOUBLE) AS budget,
       CAST(SUM(initial_cost) AS DOUBLE) AS initial,
       MAX(currency) AS currency,
       CASE WHEN SUM(initial_cost) <> SUM(final_cost)
            THEN CAST(SUM(initial_cost) AS DOUBLE) / CAST(SUM(final_cost) AS DOUBLE) END AS rate
FROM revision_details
WHERE is_deleted = FALSE
  AND NOT regexp_full_match({_revised_category_sql('category')}, '[0-9.]+')
GROUP BY revision_uuid, category, cost_description
HAVING SUM(final_cost) > 0
"""

REVISION_TOTALS_SQL = """
SELECT revision_uuid,
       CAST(SUM(final_cost) AS DOUBLE) AS budget,
       CAST(SUM(initial_cost) AS DOUBLE) AS initial,
       MAX(currency) AS currency,
       CASE WHEN SUM(initial_cost) <> SUM(final_cost)
            THEN CAST(SUM(initial_cost) AS DOUBLE) / CAST(SUM(final_cost) AS DOUBLE) END AS rate
FROM revision_details
WHERE is_deleted = FALSE
GROUP BY revision_uuid
HAVING SUM(final_cost) > 0
"""

CONVERTED_REVISION_LINES_SQL = f"""
SELECT l.budget_uuid, l.project_uuid, l.revision_uuid, l.revised_date, l.category, l.line_item,
       l.currency, l.budget, l.rate, r.rate AS daily_rate,
       COALESCE(l.rate, r.rate, 1.0) AS factor,
       l.budget * COALESCE(l.rate, r.rate, 1.0) AS converted_budget
FROM (SELECT a.*, lr.budget_uuid, lr.project_uuid, lr.revised_date
      FROM ({REVISION_LINE_AMOUNTS_SQL}) a
      JOIN ({LATEST_REVISION_PER_BUDGET_SQL}) lr ON lr.revision_uuid = a.revision_uuid) l
LEFT JOIN fx_rates r ON r.date = l.revised_date AND r.from_currency = RIGHT(l.currency, 3)
"""

REVISED_LINE_RATES_SQL = f"""
SELECT * FROM (
  SELECT pt.project_uuid, pt.project_total_usf, pt.project_total_desks, c.category, c.line_item,
         c.revised_date,
         c.converted_budget / pt.project_total_usf AS revised_budget_per_usf,
         c.converted_budget / {DESK_DIVISOR_SQL} AS revised_budget_per_desk,
         c.currency AS revised_currency, c.factor AS exchange_rate
  FROM ({CONVERTED_REVISION_LINES_SQL}) c
  JOIN ({PROJECT_TOTALS_SQL}) pt ON pt.project_uuid = c.project_uuid)
WHERE revised_budget_per_usf IS NOT NULL AND revised_budget_per_usf <> 0
"""

REVISED_PROJECT_RATES_SQL = f"""
SELECT * FROM (
  SELECT pt.project_uuid, pt.project_total_usf, pt.project_total_desks, lr.budget_uuid,
         lr.revised_date,
         t.budget * COALESCE(t.rate, r.rate, 1.0) / pt.project_total_usf AS revised_budget_per_usf,
         t.budget * COALESCE(t.rate, r.rate, 1.0) / {DESK_DIVISOR_SQL} AS revised_budget_per_desk,
         t.currency AS revised_currency
  FROM ({REVISION_TOTALS_SQL}) t
  JOIN ({LATEST_REVISION_PER_BUDGET_SQL}) lr ON lr.revision_uuid = t.revision_uuid
  JOIN ({PROJECT_TOTALS_SQL}) pt ON pt.project_uuid = lr.project_uuid
  LEFT JOIN fx_rates r ON r.date = lr.revised_date AND r.from_currency = RIGHT(t.currency, 3))
WHERE revised_budget_per_usf IS NOT NULL AND revised_budget_per_usf <> 0
"""

DAILY_FX_LOOKUP_SQL = f"""
SELECT p.revised_date, p.currency, RIGHT(p.currency, 3) AS code,
       COUNT(r.date) AS matches, MAX(r.rate) AS max_rate
FROM (SELECT DISTINCT lr.revised_date, a.currency
      FROM ({REVISION_LINE_AMOUNTS_SQL}) a
      JOIN ({LATEST_REVISION_PER_BUDGET_SQL}) lr ON lr.revision_uuid = a.revision_uuid) p
LEFT JOIN fx_rates r ON r.date = p.revised_date AND r.from_currency = RIGHT(p.currency, 3)
GROUP BY p.revised_date, p.currency
"""
