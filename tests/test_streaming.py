"""Streaming totals: split input, stop part way, restart, and compare with batch results."""

import os

from pyspark.sql import functions as F

from costgrid.plans import analytics, feeds
from costgrid.sources.loader import Sources
from costgrid.sources.tables import UpsertLog
from costgrid.streaming import totals as streams
from tests.compare import data_dir


def _split_copy(spark, role, source_dir, target, parts=4):
    df = spark.read.parquet(f"{source_dir}/{role}.parquet")
    df = df.withColumn("_part", (F.abs(F.xxhash64(*df.columns)) % parts))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{target}/batch{p}")
    return [f"{target}/batch{p}" for p in range(parts)]


def _collect_sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_job_cost_totals_survive_restart(spark, scratch_dir):
    source = data_dir("odd")
    src = Sources.from_directory(spark, source)
    landing = os.path.join(scratch_dir, "landing")
    parts = _split_copy(spark, "job_costs", source, os.path.join(scratch_dir, "staged"))
    os.makedirs(landing)
    checkpoint = os.path.join(scratch_dir, "ckpt")
    table = os.path.join(scratch_dir, "totals")
    sized = feeds.sized_projects(src.projects, feeds.project_totals(src.floors))

    def run():
        stream = streams.stream_source(spark, "job_costs", landing, pattern="*.parquet",
                                       max_files_per_trigger=1)
        totals = streams.job_cost_totals_stream(stream, sized)
        log = UpsertLog(spark, table, ["project_uuid"], totals.schema)
        streams.run_into_log(totals, log, checkpoint, "job_cost_totals_test",
                             compact_every=2).awaitTermination()
        return log

    def land(folder):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name), os.path.join(landing, f"{os.path.basename(folder)}-{name}"))

    # Files land two at a time; the query is stopped and restarted in between.
    for p in parts[:2]:
        land(p)
    run()
    for p in parts[2:]:
        land(p)
    log = run()
    log = run()
    expected = analytics.job_cost_project_sums(src).drop("paid_per_usf")
    got = log.read().select(*expected.columns)
    assert _collect_sorted(got) == _collect_sorted(expected)


def test_latest_revisions_and_detail_sums(spark, scratch_dir):
    from costgrid.plans import revised

    source = data_dir("odd")
    src = Sources.from_directory(spark, source)
    for role, build, keys in [
        ("revisions", streams.latest_revisions_stream, ["budget_uuid"]),
        ("revision_details", streams.revision_detail_sums_stream, ["revision_uuid"]),
    ]:
        totals = build(streams.stream_source(spark, role, source, pattern=f"{role}.parquet"))
        log = UpsertLog(spark, os.path.join(scratch_dir, role), keys, totals.schema)
        streams.run_into_log(totals, log, os.path.join(scratch_dir, f"ckpt-{role}"), f"t_{role}").awaitTermination()
        got = log.read()
        if role == "revisions":
            ranks = revised.revision_ranks(src.revisions).where("rn = 1")
            expected = ranks.select("budget_uuid", F.col("uuid").alias("revision_uuid"), "created_date", "is_deleted")
        else:
            live = src.revision_details.where(F.col("is_deleted") == F.lit(False))
            expected = live.groupBy("revision_uuid").agg(
                F.count(F.lit(1)).alias("lines"), F.sum("final_cost").cast("double").alias("final_total"),
                F.sum("initial_cost").cast("double").alias("initial_total"), F.max("synced_at").alias("last_synced"))
        assert _collect_sorted(got.select(*expected.columns)) == _collect_sorted(expected)


def test_latest_revisions_with_late_rows_in_any_order(spark, scratch_dir):
    from costgrid.plans import revised

    source = data_dir("odd")
    src = Sources.from_directory(spark, source)
    ranked = revised.revision_ranks(src.revisions).select("uuid", "rn")
    revs = src.revisions.join(ranked, "uuid")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Arrival order: second-newest revisions first, then everything older, then the newest last.
    waves = [revs.where("rn = 2"), revs.where("rn > 2"), revs.where("rn = 1")]
    checkpoint = os.path.join(scratch_dir, "ckpt")
    log = None
    for i, wave in enumerate(waves):
        staged = os.path.join(scratch_dir, f"wave{i}")
        wave.drop("rn").coalesce(1).write.parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.rename(os.path.join(staged, name), os.path.join(landing, f"wave{i}-{name}"))
        totals = streams.latest_revisions_stream(
            streams.stream_source(spark, "revisions", landing, pattern="*.parquet"))
        log = UpsertLog(spark, os.path.join(scratch_dir, "latest"), ["budget_uuid"], totals.schema)
        streams.run_into_log(totals, log, checkpoint, f"late_rows_{i}").awaitTermination()
    expected = revs.where("rn = 1").select("budget_uuid", F.col("uuid").alias("revision_uuid"),
                                            "created_date", "is_deleted")
    assert _collect_sorted(log.read().select(*expected.columns)) == _collect_sorted(expected)


def test_stream_starts_on_an_empty_folder(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(scratch_dir, "ckpt")

    def run():
        totals = streams.revision_detail_sums_stream(
            streams.stream_source(spark, "revision_details", landing, pattern="*.parquet"))
        log = UpsertLog(spark, os.path.join(scratch_dir, "sums"), ["revision_uuid"], totals.schema)
        streams.run_into_log(totals, log, checkpoint, "empty_start").awaitTermination()
        return log

    assert run().read().count() == 0
    src = Sources.from_directory(spark, data_dir("odd"))
    staged = os.path.join(scratch_dir, "staged")
    src.revision_details.coalesce(1).write.parquet(staged)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staged, name), os.path.join(landing, name))
    live = src.revision_details.where(F.col("is_deleted") == F.lit(False))
    assert run().read().count() == live.select("revision_uuid").distinct().count()
