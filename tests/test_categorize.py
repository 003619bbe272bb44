"""Proposed ledger categories: far fewer mistakes than the most frequent one, and defined results on odd rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from costgrid.functions import revised_category
from costgrid.plans import categorize
from costgrid.sources.loader import Sources
from tests.compare import data_dir

WORDINGS = "text string, label string, lines long"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_mistakes_are_a_quarter_of_those_of_the_usual_category(spark, folder):
    src = Sources.from_directory(spark, data_dir(folder))
    found = categorize.suggest_ledger_categories(src)
    rows = found.withColumn("right", revised_category("category")).collect()
    assert sum(r.lines for r in rows) == src.job_costs.count()
    assert len({(r.line_item, r.category) for r in rows}) == len(rows)
    assert all((r.proposed_category is None) == (r.line_item is None) for r in rows)
    tested = [r for r in rows if r.line_item is not None and r.category is not None and r.right != "OTHER"]
    lines = Counter()
    for r in tested:
        lines[r.right] += r.lines
    wrong = sum(r.lines for r in tested if r.proposed_category != r.right)
    assert wrong <= 0.25 * (lines.total() - max(lines.values()))


def test_proposals_for_odd_wordings(spark):
    known = spark.createDataFrame([("oak desk", "FURNITURE", 3), ("desk lamp", "LIGHT", 1), ("", "LIGHT", 1), ("wall", "A", 2),
                                   ("wall", "B", 2)], WORDINGS)
    texts = spark.createDataFrame([(t,) for t in ("oak desk", "lamp", "?!", "", None, "lamp", "wall")], "text string")
    found = categorize.propose_labels(texts, known).collect()
    assert Counter(map(tuple, found)) == Counter([
        ("oak desk", "FURNITURE"), ("lamp", "LIGHT"), ("?!", "FURNITURE"), ("", "LIGHT"), ("wall", "A")])
    assert categorize.propose_labels(texts, known.where(F.lit(False))).count() == 0


def test_long_texts_are_not_copied_for_each_of_their_words(spark):
    known = spark.createDataFrame([("oak desk", "FURNITURE", 3), ("desk lamp", "LIGHT", 1)], WORDINGS)
    plan = categorize.propose_labels(known.select("text"), known)._jdf.queryExecution().executedPlan().toString()
    beside_a_word = re.findall(r"\), \[([^\]]*)\], (?:true|false), \[word#", plan)
    assert beside_a_word and not any("text#" in columns for columns in beside_a_word)
