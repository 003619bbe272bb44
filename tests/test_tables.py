"""Committed tables, publishing reruns and merging into the stored project report."""

import os

import pytest

from costgrid.plans import publish
from costgrid.sources.loader import SchemaMismatchError, Sources
from costgrid.sources.tables import SnapshotTable, UpsertLog
from tests.fixtures import golden_rows, golden_sources


def test_snapshot_table_replaces_whole_contents(spark, scratch_dir):
    t = SnapshotTable(spark, os.path.join(scratch_dir, "t"))
    assert not t.exists()
    t.commit(spark.range(5))
    t.commit(spark.range(3))
    assert t.read().count() == 3


def test_uncommitted_data_is_invisible(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    t = SnapshotTable(spark, root)
    t.commit(spark.range(2))
    # A write that stopped before its commit marker: data folder only.
    spark.range(100).write.parquet(os.path.join(root, "v=99999999999999999999-stopped"))
    assert t.read().count() == 2


def test_upsert_log_replay_and_delete(spark, scratch_dir):
    schema = "k STRING, v BIGINT"
    log = UpsertLog(spark, os.path.join(scratch_dir, "log"), ["k"], spark.createDataFrame([], schema).schema)
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    assert log.write_batch(first, 0)
    assert not log.write_batch(first, 0)
    change = spark.createDataFrame([("a", 10, False), ("b", None, True)], "k STRING, v BIGINT, gone BOOLEAN")
    log.write_batch(change, 1, deleted="gone")
    assert sorted(log.read().collect()) == [("a", 10)]
    assert log.compact() == 1
    assert sorted(log.read().collect()) == [("a", 10)]
    # Batch numbering continues after a compaction.
    assert log.write_batch(spark.createDataFrame([("c", 3)], schema), 2)
    assert sorted(log.read().collect()) == [("a", 10), ("c", 3)]
    assert log.compact() == 2 and log.compact() == 2
    assert sorted(log.read().collect()) == [("a", 10), ("c", 3)]


def test_publish_reports_rerun_gives_same_tables(spark, scratch_dir):
    src = golden_sources(spark)
    root = os.path.join(scratch_dir, "published")
    first = dict(publish.publish_reports(src, root).collect())
    second = dict(publish.publish_reports(src, root).collect())
    assert first == second == {"line": 10, "category": 6, "project": 3}
    assert publish.read_published(spark, root, "line").count() == 10
    assert publish.read_published(spark, root, "project").count() == 3


def test_publish_fails_without_writing_on_bad_source(spark, scratch_dir):
    rows = golden_rows()
    good = golden_sources(spark)
    frames = {role: good.get(role) for role in rows}
    frames["job_costs"] = frames["job_costs"].drop("paid_amount")
    root = os.path.join(scratch_dir, "published")
    with pytest.raises(SchemaMismatchError):
        publish.publish_reports(Sources(spark, frames), root)
    assert not SnapshotTable(spark, f"{root}/line_report").exists()


def test_stopped_publication_leaves_previous_reports_visible(spark, scratch_dir):
    src = golden_sources(spark)
    root = os.path.join(scratch_dir, "published")
    publish.publish_reports(src, root)
    # A later run that stopped after writing only its line report.
    SnapshotTable(spark, f"{root}/line_report").stage(spark.range(1).toDF("x"))
    assert publish.read_published(spark, root, "line").count() == 10
    assert publish.read_published(spark, root, "category").count() == 6
