"""Approximate aggregates against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from costgrid.plans import analytics, feeds
from costgrid.sources.loader import Sources
from tests.compare import data_dir


@pytest.fixture(scope="module")
def rates(spark):
    return feeds.job_cost_rates(Sources.from_directory(spark, data_dir("sf0.01")))


def test_quantiles_within_rank_tolerance(rates):
    got = {r.category: r for r in analytics.approx_category_rate_quantiles(rates).collect()}
    values = (rates.where(F.col("category").isNotNull()).groupBy("category", "project_uuid")
              .agg(F.sum("paid_per_usf").alias("v")).where(F.col("v").isNotNull()).collect())
    by_cat = {}
    for r in values:
        by_cat.setdefault(r.category, []).append(r.v)
    assert set(got) == set(by_cat)
    for cat, vs in by_cat.items():
        vs.sort()
        n = len(vs)
        assert got[cat].projects == n
        slack = math.ceil(0.01 * n)
        for q, val in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == val]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_distinct_items_within_five_percent(rates):
    got = {r.project_uuid: r for r in analytics.approx_distinct_items(rates).collect()}
    exact = {r.project_uuid: (r.lines, r.n) for r in rates.groupBy("project_uuid").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line_item").alias("n")).collect()}
    assert set(got) == set(exact)
    for p, (lines, n) in exact.items():
        assert got[p].lines == lines
        tol = 1 if n < 20 else 0.05 * n
        assert abs(got[p].distinct_items - n) <= tol
