"""How budgets moved: which version stood on each past day, and what each version changed.

Both read the whole revision history. Rows that reach the warehouse late only
count from the day they arrive, so a past day can be restated as it looked then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costgrid.functions import exact_double, revised_category
from costgrid.operators import newest_first_key, rank_newest_first
from costgrid.plans.revised import _revised_category_sql, live_revision_details


def _newest_known(revisions: DataFrame) -> DataFrame:
    """The days on which each revision was the newest one known of its budget: ``since`` up to ``until`` (exclusive).

    Revisions are first reduced to the newest arrival of each day, so a budget never has more
    rows than the calendar has days. A superseded revision never returns, so each has one span.
    """
    revision = F.struct(*newest_first_key("created_date", "uuid"), F.col("uuid").alias("revision_uuid"), "is_deleted")
    arrivals = revisions.groupBy("budget_uuid", F.to_date("synced_at").alias("day")).agg(F.max(revision).alias("revision"))
    so_far = Window.partitionBy("budget_uuid").orderBy("day")
    known = arrivals.where("day is not null").withColumn("revision", F.max("revision").over(so_far))
    spans = known.withColumn("until", F.lead("day").over(so_far)).select("budget_uuid", "day", "until", "revision.*")
    return spans.groupBy("budget_uuid", "revision_uuid").agg(
        F.first("is_deleted").alias("is_deleted"), F.min("day").alias("since"),
        F.when(F.count("until") == F.count(F.lit(1)), F.max("until")).alias("until"))


def _known_amounts(details: DataFrame) -> DataFrame:
    """Each revision's total and largest currency after every day on which lines of it arrived, until the next such day."""
    daily = live_revision_details(details).groupBy("revision_uuid", F.to_date("synced_at").alias("day")).agg(
        F.sum("final_cost").alias("arrived"), F.max("currency").alias("largest"))
    so_far = Window.partitionBy("revision_uuid").orderBy("day")
    return daily.where("day is not null").select(
        "revision_uuid", "day", F.lead("day").over(so_far).alias("next_day"), F.sum("arrived").over(so_far).alias("amount"),
        F.max("largest").over(so_far).alias("currency"))


def budget_timeline(budgets: DataFrame, revisions: DataFrame, details: DataFrame) -> DataFrame:
    """The revision, amount and currency each budget stood at, as runs of days.

    A day counts only rows that had arrived by then. A budget has no state while its
    newest known revision is deleted or adds up to nothing; older revisions never
    step in. ``valid_to`` is the last day of a run, NULL if it still lasts.
    """
    states = _newest_known(revisions).where(F.col("is_deleted") == F.lit(False)).join(_known_amounts(details), "revision_uuid")
    valid = states.select(
        "budget_uuid", "revision_uuid", "amount", "currency", F.greatest("since", "day").alias("start"),
        F.least("until", "next_day").alias("stop"),  # NULL only when neither ends it
    ).where("(stop is null or start < stop) and amount > 0")

    # Consecutive days that differ in nothing become one run.
    by_day = Window.partitionBy("budget_uuid", "revision_uuid").orderBy("start")
    state = F.struct("amount", "currency")
    begins = ~(F.lag(state).over(by_day).eqNullSafe(state) & F.lag("stop").over(by_day).eqNullSafe(F.col("start")))
    runs = valid.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(by_day))
    merged = runs.groupBy("budget_uuid", "revision_uuid", "run", "amount", "currency").agg(
        F.min("start").alias("valid_from"),
        F.when(F.count("stop") == F.count(F.lit(1)), F.date_sub(F.max("stop"), 1)).alias("valid_to"))
    heads = budgets.select(F.col("uuid").alias("budget_uuid"), "project_uuid")
    return heads.join(merged, "budget_uuid").select(
        "budget_uuid", "project_uuid", "revision_uuid", exact_double("amount").alias("budget"), "currency", "valid_from", "valid_to")


def revision_line_changes(revisions: DataFrame, details: DataFrame) -> DataFrame:
    """Lines that each live revision added, removed or changed against the live revision before it.

    Lines are grouped by cleaned category and lower-cased description. Applying a
    revision's rows to the groups of its predecessor gives its own groups.
    """
    # Positions are numbered over all tasks, so one budget may hold any share of the revisions.
    ranked = rank_newest_first(revisions.where(F.col("is_deleted") == F.lit(False)), group="budget_uuid",
                               newest="created_date", tiebreak="uuid", keep=["budget_uuid", "uuid"])
    older = ranked.select("budget_uuid", (F.col("rn") - 1).alias("rn"), F.col("uuid").alias("previous_revision_uuid"))
    steps = ranked.join(older, ["budget_uuid", "rn"]).select(
        "budget_uuid", F.col("uuid").alias("revision_uuid"), "previous_revision_uuid")

    groups = live_revision_details(details).groupBy(
        "revision_uuid", revised_category("category").alias("category"), F.lower("cost_description").alias("line_item"),
    ).agg(F.sum("final_cost").alias("amount"), F.max("currency").alias("currency"))
    line = F.struct("amount", "currency")
    current = steps.join(groups, "revision_uuid").withColumn("current", line)
    previous = steps.join(groups.withColumnRenamed("revision_uuid", "previous_revision_uuid"), "previous_revision_uuid").withColumn(
        "previous", line)
    keys = ["budget_uuid", "revision_uuid", "previous_revision_uuid", "category", "line_item"]
    both = current.select(*keys, "current").unionByName(previous.select(*keys, "previous"), allowMissingColumns=True).groupBy(
        *keys).agg(F.max("previous").alias("previous"), F.max("current").alias("current"))
    change = F.when(F.col("previous").isNull(), "added").when(F.col("current").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("previous").eqNullSafe(F.col("current"))).select(
        "budget_uuid", "revision_uuid", "previous_revision_uuid", "category", "line_item", change.alias("change"),
        exact_double("previous.amount").alias("previous_amount"), exact_double("current.amount").alias("current_amount"),
        F.col("previous.currency").alias("previous_currency"), F.col("current.currency").alias("current_currency"))


# Plain SQL (DuckDB): every day on which anything arrived is looked at by itself.

BUDGET_TIMELINE_SQL = """
WITH days AS (
  SELECT budget_uuid, CAST(synced_at AS DATE) AS day FROM revisions
  UNION
  SELECT r.budget_uuid, CAST(d.synced_at AS DATE) FROM revision_details d JOIN revisions r ON r.uuid = d.revision_uuid),
newest AS (
  SELECT y.budget_uuid, y.day, r.uuid AS revision_uuid, r.is_deleted
  FROM days y JOIN revisions r ON r.budget_uuid = y.budget_uuid AND CAST(r.synced_at AS DATE) <= y.day
  QUALIFY ROW_NUMBER() OVER (PARTITION BY y.budget_uuid, y.day ORDER BY r.created_date DESC NULLS FIRST, r.uuid DESC) = 1),
sums AS (
  SELECT n.budget_uuid, n.day, n.revision_uuid, SUM(d.final_cost) AS amount, MAX(d.currency) AS currency
  FROM newest n LEFT JOIN revision_details d
    ON d.revision_uuid = n.revision_uuid AND CAST(d.synced_at AS DATE) <= n.day AND NOT d.is_deleted AND NOT n.is_deleted
  GROUP BY ALL),
states AS (
  SELECT budget_uuid, day, LEAD(day) OVER (PARTITION BY budget_uuid ORDER BY day) AS next_day,
         CASE WHEN amount > 0 THEN {'revision': revision_uuid, 'amount': amount, 'currency': currency} END AS state
  FROM sums),
runs AS (
  SELECT *, SUM(starts) OVER (PARTITION BY budget_uuid ORDER BY day) AS run
  FROM (SELECT *, CAST(state IS DISTINCT FROM LAG(state) OVER (PARTITION BY budget_uuid ORDER BY day) AS INTEGER) AS starts
        FROM states))
SELECT b.uuid AS budget_uuid, b.project_uuid, state.revision AS revision_uuid, CAST(state.amount AS DOUBLE) AS budget,
       state.currency AS currency, MIN(day) AS valid_from,
       CASE WHEN COUNT(next_day) = COUNT(*) THEN CAST(MAX(next_day) - 1 AS DATE) END AS valid_to
FROM runs JOIN budgets b ON b.uuid = runs.budget_uuid
WHERE state IS NOT NULL
GROUP BY b.uuid, b.project_uuid, run, state
"""

REVISION_LINE_CHANGES_SQL = f"""
WITH steps AS (
  SELECT budget_uuid, uuid AS revision_uuid,
         LEAD(uuid) OVER (PARTITION BY budget_uuid ORDER BY created_date DESC NULLS FIRST, uuid DESC) AS previous_revision_uuid
  FROM revisions WHERE is_deleted = FALSE),
lines AS (
  SELECT revision_uuid, {_revised_category_sql('category')} AS category, LOWER(cost_description) AS line_item,
         SUM(final_cost) AS amount, MAX(currency) AS currency
  FROM revision_details WHERE is_deleted = FALSE GROUP BY ALL),
new AS (SELECT s.*, l.category, l.line_item, l.amount, l.currency FROM steps s JOIN lines l USING (revision_uuid)
        WHERE previous_revision_uuid IS NOT NULL),
old AS (SELECT s.*, l.category, l.line_item, l.amount, l.currency FROM steps s
        JOIN lines l ON l.revision_uuid = s.previous_revision_uuid)
SELECT COALESCE(n.budget_uuid, o.budget_uuid) AS budget_uuid, COALESCE(n.revision_uuid, o.revision_uuid) AS revision_uuid,
       COALESCE(n.previous_revision_uuid, o.previous_revision_uuid) AS previous_revision_uuid,
       COALESCE(n.category, o.category) AS category, COALESCE(n.line_item, o.line_item) AS line_item,
       CASE WHEN o.revision_uuid IS NULL THEN 'added' WHEN n.revision_uuid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(o.amount AS DOUBLE) AS previous_amount, CAST(n.amount AS DOUBLE) AS current_amount,
       o.currency AS previous_currency, n.currency AS current_currency
FROM new n FULL JOIN old o
  ON n.revision_uuid = o.revision_uuid AND n.category = o.category AND n.line_item IS NOT DISTINCT FROM o.line_item
WHERE n.revision_uuid IS NULL OR o.revision_uuid IS NULL OR n.amount IS DISTINCT FROM o.amount
   OR n.currency IS DISTINCT FROM o.currency
"""
