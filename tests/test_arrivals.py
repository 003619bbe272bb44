"""Stream jobs over real table layouts, interrupted commits and where results are kept."""

import os

import pytest

from costgrid import jobs
from costgrid.plans import analytics, feeds, payments
from costgrid.sources.loader import Sources
from costgrid.sources.tables import UpsertLog

from .fixtures import D, d, golden_rows, golden_sources, sources_from_rows, ts


@pytest.fixture
def stored(spark, scratch_dir):
    """The small tables as folders of part files."""
    src = golden_sources(spark)
    for role in golden_rows():
        src.get(role).repartition(3).write.parquet(f"{scratch_dir}/in/{role}.parquet")
    return f"{scratch_dir}/in"


def rows(df):
    return sorted(map(repr, df.collect()))


def test_stream_jobs_read_part_files_and_later_arrivals_once(spark, stored):
    expected = jobs.job_cost_project_sums(spark, stored).select("project_uuid", "lines", "paid")
    assert expected.count() > 0
    assert rows(jobs.stream_job_cost_totals(spark, stored).select("project_uuid", "lines", "paid")) == rows(expected)
    spark.read.parquet(f"{stored}/job_costs.parquet").limit(2).coalesce(1).write.mode("append").parquet(f"{stored}/job_costs.parquet")
    expected = jobs.job_cost_project_sums(spark, stored).select("project_uuid", "lines", "paid")
    for _ in range(2):
        assert rows(jobs.stream_job_cost_totals(spark, stored).select("project_uuid", "lines", "paid")) == rows(expected)


def test_stream_jobs_take_bundles_and_single_files(spark, stored, scratch_dir):
    part = next(f for f in os.listdir(f"{stored}/revisions.parquet") if f.endswith(".parquet"))
    single = f"{stored}/revisions.parquet/{part}"
    bundle = Sources(spark, {"revisions": single, "revision_details": f"{stored}/revision_details.parquet"})
    budgets = spark.read.parquet(single).select("budget_uuid").distinct().count()
    assert jobs.stream_latest_revisions(spark, bundle).count() == budgets > 0
    assert jobs.stream_revision_detail_sums(spark, bundle).count() > 0


def test_retry_completes_an_unfinished_marker(spark, scratch_dir):
    log = UpsertLog(spark, f"{scratch_dir}/log", ["id"], spark.range(1).schema)
    os.makedirs(f"{scratch_dir}/log/_commits/{0:020d}/_temporary/0")
    assert log.write_batch(spark.range(5), 0) and not log.write_batch(spark.range(5), 0)
    assert log.read().count() == 5


def test_results_stay_with_their_source(spark, monkeypatch, scratch_dir):
    here = jobs._tag("s3a://bucket/tables")
    monkeypatch.chdir(scratch_dir)
    assert jobs._tag("s3a://bucket/tables") == here
    with pytest.raises(ValueError, match="name"):
        jobs._tag(sources_from_rows(spark, golden_rows()))


def test_equal_and_zero_totals_are_exact(spark):
    tables = golden_rows()
    line = (9, 1005, d("01-01"), None, "hard_costs", "Doors")
    tables["plan_budgets"] = [(*line, D("0.30"), "USD")]
    paid = [(1005, "HARD COST", "doors", D(x), None, None, None, None) for x in ("0.10", "0.20")]
    tables["job_costs"] = paid
    assert analytics.over_budget_line_items(sources_from_rows(spark, tables)).count() == 0
    tables["job_costs"] = [*paid, (1005, "HARD COST", "doors", D("0.01"), None, None, None, None)]
    over = analytics.over_budget_line_items(sources_from_rows(spark, tables)).first()
    assert (over.planned, over.paid, over.overspend) == (0.3, 0.31, 0.01)
    tables["plan_budgets"] = [(*line, D(x), "USD") for x in ("0.10", "0.20", "-0.30")]
    tables["job_costs"] = [*paid, (1005, "OTHER", "doors", D("-0.30"), None, None, None, None)]
    src = sources_from_rows(spark, tables)
    ratio = {r.project_uuid: r for r in analytics.plan_vs_revised_by_project(src).collect()}["E"]
    assert ratio.plan_total == 0 and ratio.change_ratio is None
    shares = analytics.category_spend_share(feeds.job_lines(src)).collect()
    assert len(shares) == 2 and all(r.share is None for r in shares)


def test_payments_fall_into_months_and_phases(spark):
    tables = golden_rows()
    tables["iterations"] = [("i1", "b1", "Concept", 1, ts("02-10", "18:00")), ("i2", "b2", "Build", 1, ts("03-01")),
                            ("i3", "b1", "Build more", 2, ts("03-01"))]
    tables["ledger_postings"] = [
        (1, 1001, d("02-09"), "X", D(5)), (2, 1001, d("02-10"), "X", D("0.10")), (3, 1001, d("02-28"), None, D("0.20")),
        (4, 1001, d("03-01"), "X", D(-1)), (5, 1001, None, "X", D(7)), (6, 1001, d("05-01"), "X", None), (7, 9999, None, "X", D(1))]
    src = sources_from_rows(spark, tables)
    months = {r.month: (r.postings, r.paid, r.paid_to_date) for r in payments.spend_by_month(src).collect()}
    assert months == {d("02-01"): (3, 5.3, 5.3), d("03-01"): (1, -1.0, 4.3), d("05-01"): (1, None, 4.3), None: (1, 7.0, None)}
    phases = {r.phase: (r.postings, r.paid, r.first_posted, r.last_posted) for r in payments.spend_by_phase(src).collect()}
    assert phases == {None: (2, 12.0, d("02-09"), d("02-09")), "Concept": (2, 0.3, d("02-10"), d("02-28")),
                      "Build more": (2, -1.0, d("03-01"), d("05-01"))}
