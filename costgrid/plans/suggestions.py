"""Plan lines that unmatched cost lines probably belong to, by the words they share.

Each project's plan lines are indexed by their words. A cost line meets only plan
lines that share a word with it, never all of its project. Words that very many
plan lines have would still bring too many together. For these, plan lines that
have the same frequent words, the same number of words and the same category are
equally good matches unless they also share a rarer word, so only the first of
them is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costgrid.plans.feeds import PLAN_RATES_SQL, plan_rates
from costgrid.plans.quality import UNMATCHED_LINE_ITEMS_SQL, unmatched_line_items
from costgrid.sources.interim import written
from costgrid.sources.loader import Sources


def words_of(text: Column | str) -> Column:
    """The different words of a text: longest runs of letters or decimal digits; none for NULL."""
    return F.coalesce(F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"))), F.array().cast("array<string>"))


def most_similar_lines(lines: DataFrame, candidates: DataFrame, frequent: int = 50) -> DataFrame:
    """``lines`` with the candidate of the same project whose wording is most similar.

    Both have ``project_uuid``, ``category`` and ``line_item``; ``lines`` may have further
    columns, which together tell its rows apart. Adds ``plan_category``,
    ``plan_line_item`` and ``similarity``: shared words over all words of both. Ties go
    to an equal category (ignoring case), then to the smallest item and category.
    Words in over ``frequent`` candidates of a project count as frequent there.
    """
    project = F.col("project_uuid")
    plan = written(
        candidates.where(project.isNotNull()).select("project_uuid", "category", "line_item").distinct()
        .withColumn("words", words_of("line_item")).where(F.size("words") > 0), "plan-words")
    index = plan.select("*", F.explode("words").alias("word"))
    common = written(index.groupBy("project_uuid", "word").count().where(F.col("count") > frequent)
                     .select("project_uuid", "word", F.lit(True).alias("is_frequent")), "frequent-words")
    marked = index.join(common, ["project_uuid", "word"], "left")
    rare = marked.where("is_frequent is null").drop("is_frequent")

    # Of plan lines alike in all that counts beside rare words, the first stands for the others.
    alike = marked.where("is_frequent").groupBy("project_uuid", "category", "line_item", "words").agg(
        F.sort_array(F.collect_list("word")).alias("shared"))
    first = alike.groupBy("project_uuid", F.lower("category").alias("_category"), "shared", F.size("words").alias("_size")).agg(
        F.min(F.struct("line_item", "category", "words")).alias("line"))
    standing = first.select("project_uuid", "line.category", "line.line_item", "line.words", F.explode("shared").alias("word"))

    found_in = rare.unionByName(standing).select(
        "project_uuid", "word", F.struct("line_item", "category", "words").alias("plan"))
    asked = lines.select(F.struct(*lines.columns).alias("line"), "project_uuid", words_of("line_item").alias("own"))
    pairs = asked.withColumn("word", F.explode("own")).join(found_in, ["project_uuid", "word"])
    both = F.size(F.array_intersect("own", "plan.words"))
    score = F.struct(
        (-both / (F.size("own") + F.size("plan.words") - both)).alias("distance"),
        (~F.lower("line.category").eqNullSafe(F.lower("plan.category"))).alias("elsewhere"),
        F.col("plan.line_item").alias("line_item"), F.col("plan.category").alias("category"))
    # Every line also comes without a match, so that none is lost.
    best = pairs.select("line", score.alias("best")).unionByName(asked.select("line"), allowMissingColumns=True).groupBy(
        "line").agg(F.min("best").alias("best"))
    return best.select("line.*", F.col("best.category").alias("plan_category"), F.col("best.line_item").alias("plan_line_item"),
                       F.coalesce(-F.col("best.distance"), F.lit(0.0)).alias("similarity"))


def suggest_plan_matches(src: Sources) -> DataFrame:
    """The most similar plan line for every ledger or revised line key that finds no plan line."""
    return most_similar_lines(written(unmatched_line_items(src), "unmatched-lines"), plan_rates(src))


# Plain SQL (DuckDB): every unmatched key against every plan line of its project.

SUGGEST_PLAN_MATCHES_SQL = rf"""
WITH lines AS (
  SELECT *, COALESCE(list_distinct(regexp_extract_all(line_item, '[\p{{L}}\p{{Nd}}]+')), []) AS words
  FROM ({UNMATCHED_LINE_ITEMS_SQL})),
plans AS (
  SELECT *, COALESCE(list_distinct(regexp_extract_all(line_item, '[\p{{L}}\p{{Nd}}]+')), []) AS words
  FROM (SELECT DISTINCT project_uuid, category, line_item FROM ({PLAN_RATES_SQL}))),
pairs AS (
  SELECT l.*, p.category AS plan_category, p.line_item AS plan_line_item,
         CAST(len(list_intersect(l.words, p.words)) AS DOUBLE)
         / (len(l.words) + len(p.words) - len(list_intersect(l.words, p.words))) AS score
  FROM lines l LEFT JOIN plans p ON p.project_uuid = l.project_uuid AND list_has_any(l.words, p.words))
SELECT feed, project_uuid, category, line_item, rows, plan_category, plan_line_item, COALESCE(score, 0) AS similarity
FROM pairs
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY feed, project_uuid, category, line_item
  ORDER BY score DESC NULLS LAST, LOWER(category) IS NOT DISTINCT FROM LOWER(plan_category) DESC, plan_line_item, plan_category) = 1
"""
