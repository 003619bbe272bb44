"""Writing jobs on the hand-made fixture: what they return and what they commit."""

import os

import pytest

from costgrid import jobs
from costgrid.session import output_root
from costgrid.sources.tables import SnapshotTable
from tests.fixtures import golden_sources


@pytest.fixture
def out_dir(spark, scratch_dir):
    previous = spark.conf.get("spark.costgrid.output.dir", None)
    spark.conf.set("spark.costgrid.output.dir", os.path.join(scratch_dir, "out"))
    yield output_root(spark)
    if previous is None:
        spark.conf.unset("spark.costgrid.output.dir")
    else:
        spark.conf.set("spark.costgrid.output.dir", previous)


def _committed(spark, root, name):
    folders = [f for f in os.listdir(root) if os.path.isdir(os.path.join(root, f))]
    assert len(folders) == 1
    return SnapshotTable(spark, os.path.join(root, folders[0], name)).read()


def test_quarantine_jobs_write_the_rows_aside(spark, out_dir):
    src = golden_sources(spark)
    counts = {(r.feed, r.reason): r.rows for r in jobs.dropped_feed_rows(spark, src).collect()}
    assert counts == {("job", "unknown_code"): 1, ("plan", "unsized"): 1}
    dropped = _committed(spark, out_dir, "quarantine_dropped_feed_rows")
    assert sorted((r.feed, r.code) for r in dropped.collect()) == [("job", 9999), ("plan", 1004)]
    assert jobs.junk_category_details(spark, src).count() == 1


def test_merge_job_is_idempotent(spark, out_dir):
    src = golden_sources(spark)
    first = sorted(jobs.merge_project_report(spark, src).collect())
    again = sorted(jobs.merge_project_report(spark, src).collect())
    assert first == again and len(first) == 3
