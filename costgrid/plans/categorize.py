"""Cost categories for ledger lines, learned from the wording of plan and revised budget lines.

Every budget line with a category teaches which words go with it (naive Bayes, the whole wording
counting as one more word). Ledger categories never influence a proposal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costgrid.functions import is_junk_label, revised_category
from costgrid.functions.labels import MISSING_CATEGORY
from costgrid.plans.suggestions import words_of
from costgrid.sources.interim import written
from costgrid.sources.loader import Sources

_UNSEEN = 0.1  # how often a word counts as seen with a category that it never met


def _features(text: Column) -> Column:
    """How many features a text has: its different words and the text itself."""
    return F.size(words_of(text)) + 1


def labelled_wordings(src: Sources) -> DataFrame:
    """``text``, ``label`` and ``lines`` of all budget lines whose category says something."""
    plan = src.plan_budgets.select(F.lower("description").alias("text"), "category")
    revised = src.revision_details.select(F.lower("cost_description").alias("text"), "category")
    return (plan.unionByName(revised).where("text is not null and category is not null")
            .groupBy("text", revised_category("category").alias("label")).agg(F.count(F.lit(1)).alias("lines"))
            .where(~is_junk_label("label") & (F.col("label") != MISSING_CATEGORY)))


def propose_labels(texts: DataFrame, wordings: DataFrame) -> DataFrame:
    """The most likely label of every different non-null ``text``: ``text``, ``label``.

    ``wordings`` has ``text``, ``label`` and ``lines``. Texts that share no word with any of them get the most
    frequent label; ties go to the smallest. Without wordings there are no rows.
    """
    wordings = written(wordings.withColumn("features", _features(F.col("text"))), "labelled-wordings")
    seen = written(wordings.select("label", "lines", F.explode(words_of("text")).alias("word"))
                   .groupBy("word", "label").agg(F.sum("lines").alias("n")), "words-by-label")
    labels = written(wordings.groupBy("label").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("lines") * F.col("features")).alias("words")), "labels")
    usual = labels.agg(F.min_by("label", F.struct(-F.col("lines"), "label"))).first()[0]
    if usual is None:
        return texts.select("text", F.lit(None).cast("string").alias("label")).where(F.lit(False))
    vocabulary = sum(known.agg(F.count_distinct(word)).first()[0] for known, word in ((seen, "word"), (wordings, "text")))

    # A text can be long and has many words and labels to be looked up, so a number stands for it there.
    asked = written(texts.where("text is not null").select("text").distinct().select(
        F.monotonically_increasing_id().alias("id"), "text", _features(F.col("text")).alias("features")), "asked-texts")
    by_word = asked.select("id", "features", F.explode(words_of("text")).alias("word")).join(seen, "word")
    as_whole = (asked.join(wordings.select("text", "label", "lines"), "text")
                .groupBy("id", "features", "label").agg(F.sum("lines").alias("n")))
    met = (by_word.select("id", "features", "label", "n").unionByName(as_whole)
           .groupBy("id", "features", "label").agg(F.sum(F.log(1 + F.col("n") / _UNSEEN)).alias("evidence")))
    chance = F.log("lines") + F.col("evidence") - F.col("features") * F.log(F.col("words") + _UNSEEN * vocabulary)
    best = (met.join(labels, "label").select("id", "label", F.round(-chance, 9).alias("unlikely"))
            .groupBy("id").agg(F.min(F.struct("unlikely", "label")).alias("best")))
    return asked.join(best, "id", "left").select("text", F.coalesce("best.label", F.lit(usual)).alias("label"))


def suggest_ledger_categories(src: Sources) -> DataFrame:
    """Every different item and category of the ledger, how many lines have them, and the category its wording suggests."""
    items = written(src.job_costs.groupBy(F.lower("purchase_item").alias("line_item"), "category")
                    .agg(F.count(F.lit(1)).alias("lines")), "ledger-items")
    proposed = propose_labels(items.select(F.col("line_item").alias("text")), labelled_wordings(src))
    return items.join(proposed, F.col("line_item") == F.col("text"), "left").select(
        "line_item", "category", "lines", F.col("label").alias("proposed_category"))
