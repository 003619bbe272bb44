"""Data-quality checks on the sources: what the reports drop, and why.

Each check is a grouped count over one or two sources, so it runs as
hash aggregations that Spark pre-combines per partition; lookups against
the project register and totals are joins against per-project dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.functions import desk_divisor, is_junk_label, plan_category, revised_category
from costgrid.operators import latest_per_key, repeated_rows
from costgrid.plans.feeds import (
    DESK_DIVISOR_SQL,
    JOB_COST_RATES_SQL,
    LATEST_PLAN_SUBMISSION_SQL,
    PLAN_CATEGORY_SQL,
    PLAN_RATES_SQL,
    PLAN_ROW_RANKS_SQL,
    PROJECT_TOTALS_SQL,
    job_cost_rates,
    latest_plan_submission,
    plan_rates,
    project_totals,
    totals_of,
)
from costgrid.plans.revised import (
    LATEST_REVISION_PER_BUDGET_SQL,
    REVISED_LINE_RATES_SQL,
    REVISION_RANKS_SQL,
    _revised_category_sql,
    latest_revisions_of,
    live_revision_details,
    newest_revisions,
    revised_line_rates,
)
from costgrid.sources.loader import Sources


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _known_uuids(projects: DataFrame) -> DataFrame:
    return projects.where(F.col("uuid").isNotNull()).select(
        F.col("uuid").alias("_known_uuid")).distinct()


# --- category labels --------------------------------------------------------

def normalize_category_labels(plan_budgets: DataFrame, revision_details: DataFrame) -> DataFrame:
    """Every raw category spelling with its plan and revised label and junk flag."""
    raw = plan_budgets.select("category").union(revision_details.select("category")).distinct()
    return raw.select(
        F.col("category").alias("raw_category"),
        plan_category("category").alias("plan_category"),
        revised_category("category").alias("revised_category"),
        is_junk_label(revised_category("category")).alias("is_junk"),
    )


def category_label_variants(revision_details: DataFrame) -> DataFrame:
    """Per revised label: distinct raw spellings (NULL counts once) and live lines."""
    live = live_revision_details(revision_details).withColumn(
        "revised_category", revised_category("category"))
    return live.groupBy("revised_category").agg(
        (F.count_distinct("category") + F.max(F.col("category").isNull().cast("int")))
        .cast("bigint").alias("variants"),
        F.count(F.lit(1)).alias("lines"),
    )


def junk_category_details(revision_details: DataFrame) -> DataFrame:
    """Live revision lines whose revised label is junk (digits and dots only)."""
    live = live_revision_details(revision_details).withColumn(
        "revised_category", revised_category("category"))
    return live.where(is_junk_label("revised_category")).select(
        "uuid", "revision_uuid", "category", "revised_category", "final_cost")


# --- project codes and feed coverage ------------------------------------------

def _code_status(src: Sources) -> DataFrame:
    """Per project code: whether it is known, its uuid, and whether that uuid is sized."""
    totals = totals_of(src).select(
        F.col("project_uuid").alias("_sized_uuid"), F.lit(True).alias("_sized"))
    codes = src.projects.select(F.col("id").alias("_code"), F.col("uuid").alias("_uuid"),
                                F.lit(True).alias("_known"))
    return codes.join(totals, F.col("_uuid") == F.col("_sized_uuid"), "left").drop("_sized_uuid")


def resolve_project_codes(src: Sources) -> DataFrame:
    """Every code used by the plan and ledger feeds, its uuid and whether it is reportable."""
    plan = src.plan_budgets.where(F.col("project_code").isNotNull()).groupBy(
        F.col("project_code").alias("project_code")).agg(F.count(F.lit(1)).alias("plan_rows"))
    job = src.job_costs.where(F.col("project_id").isNotNull()).groupBy(
        F.col("project_id").alias("project_code")).agg(F.count(F.lit(1)).alias("job_rows"))
    codes = plan.join(job, "project_code", "full")
    status = _code_status(src)
    joined = codes.join(status, F.col("project_code") == F.col("_code"), "left")
    return joined.select(
        "project_code",
        F.col("_uuid").alias("project_uuid"),
        F.coalesce("plan_rows", F.lit(0)).alias("plan_rows"),
        F.coalesce("job_rows", F.lit(0)).alias("job_rows"),
        F.coalesce("_sized", F.lit(False)).alias("sized"),
    )


def dropped_feed_row_details(src: Sources) -> DataFrame:
    """Plan (latest submission) and ledger rows that reach no report, with the first reason."""
    status = _code_status(src)

    def tag(df: DataFrame, feed: str, code: str) -> DataFrame:
        j = df.join(status, F.col(code) == F.col("_code"), "left")
        reason = (
            F.when(F.col(code).isNull(), "no_code")
            .when(F.col("_known").isNull(), "unknown_code")
            .when(F.col("_uuid").isNull(), "no_uuid")
            .when(F.col("_sized").isNull(), "unsized")
        )
        return j.select(F.lit(feed).alias("feed"), reason.alias("reason"),
                        F.col(code).alias("code"),
                        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))

    plan = tag(latest_plan_submission(src.plan_budgets), "plan", "project_code")
    job = tag(src.job_costs, "job", "project_id")
    return plan.unionByName(job).where(F.col("reason").isNotNull())


def dropped_feed_rows(src: Sources, details: DataFrame | None = None) -> DataFrame:
    """Count of dropped plan and ledger rows per feed and reason."""
    rows = details if details is not None else dropped_feed_row_details(src)
    return rows.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("codes"))


def _unmatched(feed_rows: DataFrame, plan_keys: DataFrame, feed: str) -> DataFrame:
    keys = ["project_uuid", "category", "line_item"]
    counted = feed_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    complete = F.col("project_uuid").isNotNull() & F.col("category").isNotNull() & F.col("line_item").isNotNull()
    # Keys with a NULL can never match; keep them out of the anti-join's shuffle.
    open_keys = counted.where(~complete)
    tested = counted.where(complete).join(plan_keys, keys, "left_anti")
    return open_keys.unionByName(tested).select(F.lit(feed).alias("feed"), *keys, "rows")


def unmatched_line_items(src: Sources) -> DataFrame:
    """Ledger and revised line keys with no plan line, which the line report keeps apart."""
    plan_keys = plan_rates(src).select("project_uuid", "category", "line_item").distinct()
    job = _unmatched(job_cost_rates(src), plan_keys, "job")
    rev = _unmatched(revised_line_rates(src), plan_keys, "revised")
    return job.unionByName(rev)


def feed_presence_by_project(src: Sources) -> DataFrame:
    """Rows each feed contributes per sized project and the pattern of feeds present."""
    tagged = (
        plan_rates(src).select("project_uuid", F.lit("P").alias("feed"))
        .unionByName(job_cost_rates(src).select("project_uuid", F.lit("J").alias("feed")))
        .unionByName(revised_line_rates(src).select("project_uuid", F.lit("R").alias("feed")))
    )
    counts = tagged.groupBy("project_uuid").agg(
        _count_if(F.col("feed") == "P").alias("plan_rows"),
        _count_if(F.col("feed") == "J").alias("job_rows"),
        _count_if(F.col("feed") == "R").alias("revised_rows"),
    )
    pattern = F.concat_ws(
        "",
        F.when(F.col("plan_rows") > 0, "P"),
        F.when(F.col("job_rows") > 0, "J"),
        F.when(F.col("revised_rows") > 0, "R"),
    )
    return counts.select("project_uuid", "plan_rows", "job_rows", "revised_rows",
                         pattern.alias("pattern"))


# --- budgets and revisions -------------------------------------------------

def deleted_latest_revision_budgets(budgets: DataFrame, revisions: DataFrame) -> DataFrame:
    """Budgets whose newest revision is deleted (or unflagged), with their live older revisions."""
    newest = newest_revisions(
        revisions, extra_aggs=[_count_if(F.col("is_deleted") == F.lit(False)).alias("live_older")])
    gone = newest.where(F.col("is_deleted").isNull() | F.col("is_deleted"))
    heads = budgets.select(F.col("uuid").alias("budget_uuid"), "project_uuid")
    return heads.join(gone, "budget_uuid", "inner").select(
        "budget_uuid", "project_uuid", "revision_uuid", "created_date", "live_older")


def orphan_budgets(budgets: DataFrame, projects: DataFrame, revisions: DataFrame) -> DataFrame:
    """Budgets naming no known project or having no revisions."""
    counts = revisions.groupBy(F.col("budget_uuid").alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"))
    joined = (
        budgets.join(_known_uuids(projects), F.col("project_uuid") == F.col("_known_uuid"), "left")
        .join(counts, F.col("uuid") == F.col("_b"), "left")
    )
    out = joined.select(
        F.col("uuid").alias("budget_uuid"), "project_uuid",
        F.col("_known_uuid").isNotNull().alias("project_known"),
        F.coalesce("_n", F.lit(0)).alias("revisions"),
    )
    return out.where(~F.col("project_known") | (F.col("revisions") == 0))


def revision_history_by_budget(revisions: DataFrame) -> DataFrame:
    """Size and timing of each budget's revision history."""
    late = F.col("created_date").isNotNull() & (
        F.col("synced_at") > F.col("created_date") + F.expr("INTERVAL 30 DAYS"))
    return revisions.groupBy("budget_uuid").agg(
        F.count(F.lit(1)).alias("revisions"),
        _count_if(F.col("is_deleted")).alias("deleted"),
        _count_if(F.col("is_deleted").isNull()).alias("unflagged"),
        _count_if(F.col("created_date").isNull()).alias("undated"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        _count_if(late).alias("late"),
    )


def revision_iteration_check(revisions: DataFrame, iterations: DataFrame) -> DataFrame:
    """Each revision's iteration reference: matching iteration rows and whether one shares its budget."""
    per_iteration = iterations.groupBy(
        F.col("uuid").alias("_it"), F.col("budget_uuid").alias("_it_budget")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = revisions.join(per_iteration, F.col("budget_iteration_uuid") == F.col("_it"), "left")
    return joined.groupBy("uuid", "budget_uuid", "budget_iteration_uuid").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("iteration_rows"),
        F.max(F.col("_it_budget") == F.col("budget_uuid")).alias("same_budget"),
    )


def budget_currency_mix(src: Sources) -> DataFrame:
    """Latest live revisions and how many currencies their live lines mix."""
    latest = latest_revisions_of(src)
    per_rev = live_revision_details(src.revision_details).groupBy("revision_uuid").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_distinct("currency").alias("_cur"))
    joined = latest.join(per_rev, "revision_uuid", "left")
    currencies = F.coalesce("_cur", F.lit(0))
    return joined.select(
        "budget_uuid", "revision_uuid",
        F.coalesce("_lines", F.lit(0)).alias("lines"),
        currencies.alias("currencies"),
        (currencies > 1).alias("mixed"),
    )


def late_revision_rows(revisions: DataFrame) -> DataFrame:
    """Per month of creation: revisions, those synced over 30 days late, and the largest lag."""
    dated = revisions.where(F.col("created_date").isNotNull())
    lag_us = F.timestamp_diff("MICROSECOND", F.col("created_date"), F.col("synced_at"))
    return dated.groupBy(F.trunc(F.col("created_date").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("revisions"),
        _count_if(F.col("synced_at") > F.col("created_date") + F.expr("INTERVAL 30 DAYS")).alias("late"),
        F.max(F.floor(lag_us / F.lit(86_400_000_000))).cast("bigint").alias("max_lag_days"),
    )


# --- floors and plan submissions --------------------------------------------

def floor_data_quality(floors: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project: floors lacking or misstating area and desks, and whether it is reportable."""
    totals = project_totals(floors).select(F.col("project_uuid").alias("_sized_uuid"))
    counts = floors.where(F.col("project_uuid").isNotNull()).groupBy("project_uuid").agg(
        F.count(F.lit(1)).alias("floors"),
        _count_if(F.col("floor_usf").isNull()).alias("null_usf"),
        _count_if(F.col("floor_usf") == 0).alias("zero_usf"),
        _count_if(F.col("floor_usf") < 0).alias("negative_usf"),
        _count_if(F.col("floor_desks").isNull()).alias("null_desks"),
        _count_if(F.col("floor_desks") == 0).alias("zero_desks"),
    )
    joined = (
        counts.join(_known_uuids(projects), F.col("project_uuid") == F.col("_known_uuid"), "left")
        .join(totals, F.col("project_uuid") == F.col("_sized_uuid"), "left")
    )
    return joined.select(
        "project_uuid", "floors", "null_usf", "zero_usf", "negative_usf", "null_desks", "zero_desks",
        F.col("_known_uuid").isNotNull().alias("known_project"),
        F.col("_sized_uuid").isNotNull().alias("sized"),
    )


def desk_density(floors: DataFrame) -> DataFrame:
    """Usable square feet per desk of every sized project."""
    t = project_totals(floors)
    return t.select("project_uuid", "project_total_usf", "project_total_desks",
                    (F.col("project_total_usf") / desk_divisor("project_total_desks")).alias("usf_per_desk"))


def duplicate_job_cost_lines(job_costs: DataFrame) -> DataFrame:
    """Ledger rows stored more than once."""
    return repeated_rows(job_costs)


def duplicate_plan_rows(plan_budgets: DataFrame) -> DataFrame:
    """Plan budget rows stored more than once."""
    return repeated_rows(plan_budgets)


def plan_submission_history(plan_budgets: DataFrame) -> DataFrame:
    """Per project code: submissions, lines, dates, and the submission the reports use."""
    base = plan_budgets.where(F.col("project_code").isNotNull())
    counts = base.groupBy("project_code").agg(
        F.count_distinct("id").alias("submissions"),
        F.count(F.lit(1)).alias("lines"),
        _count_if(F.col("submitted_date").isNull()).alias("undated_lines"),
        F.min("submitted_date").alias("first_submitted"),
        F.max("submitted_date").alias("last_submitted"),
    )
    # The winner is chosen over one row per code and day (largest id of the day).
    per_day = base.groupBy("project_code", "submitted_date").agg(F.max("id").alias("id"))
    winners = latest_per_key(per_day, ["project_code"], "submitted_date", "id", ["id"]).select(
        F.col("project_code").alias("_wc"), F.col("id").alias("latest_id"))
    summary = counts.join(winners, F.col("project_code") == F.col("_wc"), "inner").drop("_wc")
    per_id = base.where(F.col("id").isNotNull()).groupBy(
        F.col("project_code").alias("_c"), F.col("id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_n"))
    joined = summary.join(
        per_id, (F.col("project_code") == F.col("_c")) & (F.col("latest_id") == F.col("_id")), "left")
    return joined.select(
        "project_code", "submissions", "lines", "undated_lines", "first_submitted",
        "last_submitted", "latest_id", F.coalesce("_n", F.lit(0)).alias("latest_lines"))


# Plain SQL (DuckDB).

NORMALIZE_CATEGORY_LABELS_SQL = f"""
SELECT category AS raw_category,
       {PLAN_CATEGORY_SQL.format(c='category')} AS plan_category,
       {_revised_category_sql('category')} AS revised_category,
       regexp_full_match({_revised_category_sql('category')}, '[0-9.]+') AS is_junk
FROM (SELECT category FROM plan_budgets UNION SELECT category FROM revision_details)
"""

CATEGORY_LABEL_VARIANTS_SQL = f"""
SELECT {_revised_category_sql('category')} AS revised_category,
       COUNT(DISTINCT category) + MAX(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS variants,
       COUNT(*) AS lines
FROM revision_details WHERE is_deleted = FALSE
GROUP BY 1
"""

JUNK_CATEGORY_DETAILS_SQL = f"""
SELECT uuid, revision_uuid, category, revised_category, final_cost FROM (
  SELECT *, {_revised_category_sql('category')} AS revised_category
  FROM revision_details WHERE is_deleted = FALSE)
WHERE regexp_full_match(revised_category, '[0-9.]+')
"""

RESOLVE_PROJECT_CODES_SQL = f"""
SELECT c.code AS project_code, p.uuid AS project_uuid,
       (SELECT COUNT(*) FROM plan_budgets b WHERE b.project_code = c.code) AS plan_rows,
       (SELECT COUNT(*) FROM job_costs j WHERE j.project_id = c.code) AS job_rows,
       p.uuid IS NOT NULL AND p.uuid IN (SELECT project_uuid FROM ({PROJECT_TOTALS_SQL})) AS sized
FROM (SELECT project_code AS code FROM plan_budgets WHERE project_code IS NOT NULL
      UNION SELECT project_id FROM job_costs WHERE project_id IS NOT NULL) c
LEFT JOIN projects p ON p.id = c.code
"""

DROPPED_FEED_ROWS_SQL = f"""
WITH pt AS ({PROJECT_TOTALS_SQL}),
rows AS (
  SELECT 'plan' AS feed, project_code AS code FROM ({LATEST_PLAN_SUBMISSION_SQL})
  UNION ALL SELECT 'job', project_id FROM job_costs),
tagged AS (
  SELECT feed, code,
         CASE WHEN code IS NULL THEN 'no_code'
              WHEN NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = code) THEN 'unknown_code'
              WHEN (SELECT p.uuid FROM projects p WHERE p.id = code) IS NULL THEN 'no_uuid'
              WHEN (SELECT p.uuid FROM projects p WHERE p.id = code) NOT IN (SELECT project_uuid FROM pt)
                THEN 'unsized' END AS reason
  FROM rows)
SELECT feed, reason, COUNT(*) AS rows, COUNT(DISTINCT code) AS codes
FROM tagged WHERE reason IS NOT NULL GROUP BY feed, reason
"""

UNMATCHED_LINE_ITEMS_SQL = f"""
WITH p AS ({PLAN_RATES_SQL}),
f AS (SELECT 'job' AS feed, project_uuid, category, line_item FROM ({JOB_COST_RATES_SQL})
      UNION ALL
      SELECT 'revised', project_uuid, category, line_item FROM ({REVISED_LINE_RATES_SQL}))
SELECT feed, project_uuid, category, line_item, COUNT(*) AS rows
FROM f
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.project_uuid = f.project_uuid AND p.category = f.category
                  AND p.line_item = f.line_item)
GROUP BY feed, project_uuid, category, line_item
"""

FEED_PRESENCE_BY_PROJECT_SQL = f"""
WITH f AS (SELECT 'P' AS feed, project_uuid FROM ({PLAN_RATES_SQL})
           UNION ALL SELECT 'J', project_uuid FROM ({JOB_COST_RATES_SQL})
           UNION ALL SELECT 'R', project_uuid FROM ({REVISED_LINE_RATES_SQL})),
c AS (SELECT project_uuid, COUNT(*) FILTER (WHERE feed = 'P') AS plan_rows,
             COUNT(*) FILTER (WHERE feed = 'J') AS job_rows,
             COUNT(*) FILTER (WHERE feed = 'R') AS revised_rows
      FROM f GROUP BY project_uuid)
SELECT *, (CASE WHEN plan_rows > 0 THEN 'P' ELSE '' END) || (CASE WHEN job_rows > 0 THEN 'J' ELSE '' END)
          || (CASE WHEN revised_rows > 0 THEN 'R' ELSE '' END) AS pattern
FROM c
"""

DELETED_LATEST_REVISION_BUDGETS_SQL = f"""
SELECT b.uuid AS budget_uuid, b.project_uuid, r.uuid AS revision_uuid, r.created_date,
       (SELECT COUNT(*) FROM revisions o WHERE o.budget_uuid = b.uuid AND o.uuid <> r.uuid
          AND o.is_deleted = FALSE) AS live_older
FROM budgets b JOIN ({REVISION_RANKS_SQL}) r ON r.budget_uuid = b.uuid
WHERE r.rn = 1 AND (r.is_deleted IS NULL OR r.is_deleted)
"""

ORPHAN_BUDGETS_SQL = """
SELECT * FROM (
  SELECT b.uuid AS budget_uuid, b.project_uuid,
         b.project_uuid IS NOT NULL AND b.project_uuid IN (SELECT uuid FROM projects WHERE uuid IS NOT NULL)
           AS project_known,
         (SELECT COUNT(*) FROM revisions r WHERE r.budget_uuid = b.uuid) AS revisions
  FROM budgets b)
WHERE NOT project_known OR revisions = 0
"""

REVISION_HISTORY_BY_BUDGET_SQL = """
SELECT budget_uuid, COUNT(*) AS revisions,
       COUNT(*) FILTER (WHERE is_deleted) AS deleted,
       COUNT(*) FILTER (WHERE is_deleted IS NULL) AS unflagged,
       COUNT(*) FILTER (WHERE created_date IS NULL) AS undated,
       MIN(created_date) AS first_created, MAX(created_date) AS last_created,
       COUNT(*) FILTER (WHERE created_date IS NOT NULL AND synced_at > created_date + INTERVAL 30 DAY) AS late
FROM revisions GROUP BY budget_uuid
"""

REVISION_ITERATION_CHECK_SQL = """
SELECT r.uuid, r.budget_uuid, r.budget_iteration_uuid,
       COUNT(i.uuid) AS iteration_rows,
       CASE WHEN COUNT(i.uuid) = 0 THEN NULL ELSE BOOL_OR(i.budget_uuid = r.budget_uuid) END AS same_budget
FROM revisions r LEFT JOIN iterations i ON i.uuid = r.budget_iteration_uuid
GROUP BY r.uuid, r.budget_uuid, r.budget_iteration_uuid
"""

BUDGET_CURRENCY_MIX_SQL = f"""
SELECT l.budget_uuid, l.revision_uuid, COUNT(d.uuid) AS lines, COUNT(DISTINCT d.currency) AS currencies,
       COUNT(DISTINCT d.currency) > 1 AS mixed
FROM ({LATEST_REVISION_PER_BUDGET_SQL}) l
LEFT JOIN revision_details d ON d.revision_uuid = l.revision_uuid AND d.is_deleted = FALSE
GROUP BY l.budget_uuid, l.revision_uuid
"""

LATE_REVISION_ROWS_SQL = """
SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, COUNT(*) AS revisions,
       COUNT(*) FILTER (WHERE synced_at > created_date + INTERVAL 30 DAY) AS late,
       CAST(MAX(floor(date_diff('microsecond', created_date, synced_at) / 86400000000.0)) AS BIGINT)
         AS max_lag_days
FROM revisions WHERE created_date IS NOT NULL GROUP BY 1
"""

FLOOR_DATA_QUALITY_SQL = f"""
SELECT f.project_uuid, COUNT(*) AS floors,
       COUNT(*) FILTER (WHERE floor_usf IS NULL) AS null_usf,
       COUNT(*) FILTER (WHERE floor_usf = 0) AS zero_usf,
       COUNT(*) FILTER (WHERE floor_usf < 0) AS negative_usf,
       COUNT(*) FILTER (WHERE floor_desks IS NULL) AS null_desks,
       COUNT(*) FILTER (WHERE floor_desks = 0) AS zero_desks,
       f.project_uuid IN (SELECT uuid FROM projects WHERE uuid IS NOT NULL) AS known_project,
       f.project_uuid IN (SELECT project_uuid FROM ({PROJECT_TOTALS_SQL})) AS sized
FROM floors f WHERE f.project_uuid IS NOT NULL GROUP BY f.project_uuid
"""

DESK_DENSITY_SQL = f"""
SELECT pt.project_uuid, pt.project_total_usf, pt.project_total_desks,
       pt.project_total_usf / {DESK_DIVISOR_SQL} AS usf_per_desk
FROM ({PROJECT_TOTALS_SQL}) pt
"""

DUPLICATE_JOB_COST_LINES_SQL = """
SELECT project_id, category, purchase_item, paid_amount, projected_spend, invoiced_amount,
       expense_report, current_budget, COUNT(*) AS copies
FROM job_costs GROUP BY ALL HAVING COUNT(*) > 1
"""

DUPLICATE_PLAN_ROWS_SQL = """
SELECT id, project_code, submitted_date, signed_off_date, category, description, initial_cost,
       currency, COUNT(*) AS copies
FROM plan_budgets GROUP BY ALL HAVING COUNT(*) > 1
"""

PLAN_SUBMISSION_HISTORY_SQL = f"""
WITH w AS (SELECT project_code, id FROM ({PLAN_ROW_RANKS_SQL}) WHERE rn = 1)
SELECT b.project_code, COUNT(DISTINCT b.id) AS submissions, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE b.submitted_date IS NULL) AS undated_lines,
       MIN(b.submitted_date) AS first_submitted, MAX(b.submitted_date) AS last_submitted,
       ANY_VALUE(w.id) AS latest_id,
       COUNT(*) FILTER (WHERE b.id = w.id) AS latest_lines
FROM plan_budgets b JOIN w ON w.project_code = b.project_code
WHERE b.project_code IS NOT NULL
GROUP BY b.project_code
"""


def category_crosswalk(src: Sources) -> DataFrame:
    """Per ledger category as stored: the label plan cleaning would give it, and how many
    plan lines it meets as stored and as cleaned.

    Ledger and plan rows only align when their category texts are equal, so
    ledger spellings such as 'Hard Cost' stay apart from plan 'HARD COST'
    lines; this shows how much of the ledger a shared cleaning would match.
    """
    ledger = job_cost_rates(src).groupBy(F.col("category").alias("ledger_category")).agg(
        F.count(F.lit(1)).alias("ledger_rows"))
    plan = plan_rates(src).groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    exact = plan.select(F.col("category").alias("_e"), F.col("_n").alias("_exact"))
    cleaned = plan.select(F.col("category").alias("_c"), F.col("_n").alias("_cleaned"))
    out = (
        ledger.withColumn("cleaned_label", plan_category("ledger_category"))
        .join(exact, F.col("ledger_category") == F.col("_e"), "left")
        .join(cleaned, F.col("cleaned_label") == F.col("_c"), "left")
    )
    return out.select(
        "ledger_category", "cleaned_label", "ledger_rows",
        F.coalesce("_exact", F.lit(0)).alias("plan_rows_exact"),
        F.coalesce("_cleaned", F.lit(0)).alias("plan_rows_cleaned"),
    )


CATEGORY_CROSSWALK_SQL = f"""
WITH j AS (SELECT category, COUNT(*) AS n FROM ({JOB_COST_RATES_SQL}) GROUP BY category),
p AS (SELECT category, COUNT(*) AS n FROM ({PLAN_RATES_SQL}) GROUP BY category)
SELECT j.category AS ledger_category, {PLAN_CATEGORY_SQL.format(c='j.category')} AS cleaned_label,
       j.n AS ledger_rows,
       COALESCE((SELECT p.n FROM p WHERE p.category = j.category), 0) AS plan_rows_exact,
       COALESCE((SELECT p.n FROM p WHERE p.category = {PLAN_CATEGORY_SQL.format(c='j.category')}), 0)
         AS plan_rows_cleaned
FROM j
"""
