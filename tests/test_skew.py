"""Results stay exact when one project holds over a third of the rows.

The skewed copies are derived from the odd tables with Spark: a third of
ledger and plan rows move to one project code, half of those plan rows onto
a single day and many ledger items become NULL.
"""

import os

import pytest
from pyspark.sql import functions as F

from costgrid.plans import feeds, revised
from costgrid.schemas import ROLES
from costgrid.sources.loader import Sources
from tests.compare import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    base = Sources.from_directory(spark, data_dir("odd"))
    out = str(tmp_path_factory.mktemp("skewed"))
    hot = (feeds.sized_projects(base.projects, feeds.project_totals(base.floors))
           .agg(F.min("_code")).first()[0])
    pick = F.abs(F.xxhash64(F.monotonically_increasing_id())) % 3 == 0
    jc = base.job_costs.withColumn("_p", pick)
    jc = jc.select(
        F.when(F.col("_p"), F.lit(hot)).otherwise(F.col("project_id")).alias("project_id"),
        "category",
        F.when(F.col("_p") & (F.abs(F.xxhash64("paid_amount")) % 4 == 0), F.lit(None))
        .otherwise(F.col("purchase_item")).alias("purchase_item"),
        "paid_amount", "projected_spend", "invoiced_amount", "expense_report", "current_budget")
    pb = base.plan_budgets.withColumn("_p", pick)
    pb = pb.select(
        "id",
        F.when(F.col("_p"), F.lit(hot)).otherwise(F.col("project_code")).alias("project_code"),
        F.when(F.col("_p") & (F.col("id") % 2 == 0), F.lit("2019-06-03").cast("date"))
        .otherwise(F.col("submitted_date")).alias("submitted_date"),
        "signed_off_date", "category", "description", "initial_cost", "currency")
    frames = {r: base.get(r) for r in ROLES}
    frames.update(job_costs=jc, plan_budgets=pb)
    for role, df in frames.items():
        df.write.parquet(os.path.join(out, f"{role}.parquet"))
    return out


@pytest.fixture(scope="module")
def skewed(spark, skewed_dir):
    return Sources.from_directory(spark, skewed_dir)


def test_hot_project_holds_a_third(skewed):
    counts = skewed.job_costs.groupBy("project_id").count().orderBy(F.desc("count")).first()
    assert counts["count"] * 3 >= skewed.job_costs.count() * 0.9


@pytest.mark.parametrize("name, build, sql", [
    ("plan_ranks", lambda s: feeds.plan_row_ranks(s.plan_budgets), feeds.PLAN_ROW_RANKS_SQL),
    ("latest_plan", lambda s: feeds.latest_plan_submission(s.plan_budgets), feeds.LATEST_PLAN_SUBMISSION_SQL),
    ("revised_lines", revised.revised_line_rates, revised.REVISED_LINE_RATES_SQL),
])
def test_skewed_results_match_plain_sql(skewed, skewed_dir, name, build, sql):
    assert_same_rows(build(skewed), sql, skewed_dir, rel=1e-6)
