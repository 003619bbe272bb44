"""Writing jobs on a cluster whose shared warehouse has a path that looks local."""

import os

import pytest

from costgrid import jobs
from costgrid.schemas import schema_of
from tests.fixtures import D, d, golden_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    top = tmp_path_factory.mktemp("sources")
    for role, rows in {**golden_rows(), "ledger_postings": [(1, 1001, d("01-01"), "HARD COST", D(300))]}.items():
        spark.createDataFrame(rows, schema_of(role)).write.parquet(f"{top}/{role}.parquet")
    return str(top)


@pytest.mark.parametrize("job", [
    "allocate_floors_by_desk",
    "dropped_feed_rows",
    "junk_category_details",
    "floor_chargeback",
    "merge_project_report",
    "publish_reports",
    "stream_job_cost_totals",
    "stream_latest_revisions",
    "stream_revision_detail_sums",
    "unusual_payment_rates",
])
def test_jobs_write_into_the_warehouse_of_a_cluster(spark, folder, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")  # made up; the session stays local
    result = getattr(jobs, job)(spark, folder)
    assert result.count() > 0
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert all(os.path.realpath(f.removeprefix("file://")).startswith(os.path.realpath(warehouse)) for f in result.inputFiles())
