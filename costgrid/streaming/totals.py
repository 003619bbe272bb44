"""Streaming totals kept in upsert logs.

Each job is a stateful streaming aggregation: Spark keeps the running value
per key in its state store and records progress in the checkpoint, so a
restarted query resumes at the first unfinished batch. No watermark is set:
rows may arrive any time late (a year after their revision) and still count,
so state holds one entry per key (project, budget or revision), which grows
with the number of keys, not with the rows.

Every micro-batch emits the keys it changed (update mode) and commits them
as batch number ``batch_id`` of an ``UpsertLog``. A batch replayed after a
failure finds its batch already committed and is skipped, so no row is
counted twice or missed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costgrid.operators import newest_first_key
from costgrid.schemas import schema_of
from costgrid.sources.loader import conformed_columns, is_table_name
from costgrid.sources.tables import UpsertLog


def stream_source(spark: SparkSession, role: str, location, pattern: str = "*",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of ``role`` as a stream in the declared schema: those present and those that arrive.

    ``location`` is a folder that files arrive in, a single file, a catalog
    table or a streaming DataFrame. The stored schema is taken from the files
    present and checked before the stream starts. An empty folder is read with
    the declared schema; one whose files all miss ``pattern`` is an error.
    """
    if isinstance(location, DataFrame):
        if not location.isStreaming:
            raise ValueError(f"{role} is a DataFrame without a stream behind it")
        return location.select(*conformed_columns(location.schema, role))
    if is_table_name(location) and spark.catalog.tableExists(location):
        stream = spark.readStream.table(location)
        return stream.select(*conformed_columns(stream.schema, role))
    try:
        stored = spark.read.option("pathGlobFilter", pattern).parquet(location).schema
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        if not spark.read.format("binaryFile").load(location).select("path").isEmpty():
            raise FileNotFoundError(f"no file of {location} matches {pattern}") from exc
        stored = schema_of(role)
    reader = spark.readStream.schema(stored).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces around the name make it a pattern, which streams a single file as well as a folder.
    parent, _, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}").select(*conformed_columns(stored, role))


def job_cost_totals_stream(job_costs: DataFrame, sized: DataFrame) -> DataFrame:
    """Running ledger totals per sized project (``sized``: _code, project_uuid, ...)."""
    dim = sized.select("_code", "project_uuid")
    joined = job_costs.join(dim, F.col("project_id") == F.col("_code"), "inner")
    sums = joined.groupBy("project_uuid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("paid_amount").alias("paid"),
        F.sum("projected_spend").alias("projected"),
        F.sum("invoiced_amount").alias("invoiced"),
        F.sum("expense_report").alias("expensed"),
        F.sum("current_budget").alias("ledger_budget"),
    )
    return sums.select("project_uuid", "lines",
                       *[F.col(c).cast("double").alias(c)
                         for c in ("paid", "projected", "invoiced", "expensed", "ledger_budget")])


def latest_revisions_stream(revisions: DataFrame) -> DataFrame:
    """Newest revision per budget (undated first, then latest date, then largest uuid)."""
    winner = F.max(F.struct(*newest_first_key("created_date", "uuid"),
                            F.col("uuid").alias("revision_uuid"), "created_date", "is_deleted"))
    return revisions.groupBy("budget_uuid").agg(winner.alias("_w")).select(
        "budget_uuid", "_w.revision_uuid", "_w.created_date", "_w.is_deleted")


def revision_detail_sums_stream(details: DataFrame) -> DataFrame:
    """Running totals of live lines per revision."""
    live = details.where(F.col("is_deleted") == F.lit(False))
    sums = live.groupBy("revision_uuid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("final_cost").alias("final_total"),
        F.sum("initial_cost").alias("initial_total"),
        F.max("synced_at").alias("last_synced"),
    )
    return sums.select("revision_uuid", "lines", F.col("final_total").cast("double").alias("final_total"),
                       F.col("initial_total").cast("double").alias("initial_total"), "last_synced")


def run_into_log(totals: DataFrame, log: UpsertLog, checkpoint: str, name: str,
                 available_now: bool = True, processing_time: str | None = None,
                 compact_every: int | None = None) -> StreamingQuery:
    """Start ``totals`` in update mode, committing each batch's changed keys into ``log``.

    With ``compact_every`` the log is compacted after every that many batches,
    so reads stay short on a long-running stream.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact()

    writer = (totals.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(commit))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# Plain SQL (DuckDB): what each stream's table holds once every row has arrived.
def _stream_sql():
    from costgrid.plans.analytics import JOB_COST_PROJECT_SUMS_SQL
    from costgrid.plans.revised import REVISION_RANKS_SQL

    job = f"""
SELECT project_uuid, lines, paid, projected, invoiced, expensed, ledger_budget
FROM ({JOB_COST_PROJECT_SUMS_SQL})
"""
    latest = f"""
SELECT budget_uuid, uuid AS revision_uuid, created_date, is_deleted
FROM ({REVISION_RANKS_SQL}) WHERE rn = 1
"""
    sums = """
SELECT revision_uuid, COUNT(*) AS lines, CAST(SUM(final_cost) AS DOUBLE) AS final_total,
       CAST(SUM(initial_cost) AS DOUBLE) AS initial_total, MAX(synced_at) AS last_synced
FROM revision_details WHERE is_deleted = FALSE GROUP BY revision_uuid
"""
    return job, latest, sums


STREAM_JOB_COST_TOTALS_SQL, STREAM_LATEST_REVISIONS_SQL, STREAM_REVISION_DETAIL_SUMS_SQL = _stream_sql()
