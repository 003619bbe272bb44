"""Scheduled publishing of the reports, and merging into a stored project report.

``publish_reports`` checks all nine sources against their declared schemas
before building anything, then writes each report as a new version of its
own table (the category report rolled up from the written line report) and
commits all three with one publication marker. Readers see a publication
only once its marker exists, so a stopped run leaves the previous three
tables visible together and a rerun commits again without appending twice.

``merge_project_report`` keeps a stored project report keyed by project:
it commits only the difference (new projects, changed rows, deletions of
projects no longer reported) as one batch of an upsert log, so unchanged
rows are not rewritten and a rerun on the same sources commits nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costgrid.plans import reports
from costgrid.sources.loader import Sources
from costgrid.sources.tables import SnapshotTable, UpsertLog, new_version

REPORT_TABLES = {"line": "line_report", "category": "category_report", "project": "project_report"}


def publish_reports(src: Sources, root: str) -> DataFrame:
    """Build the three reports and commit them together under ``root``; one row per report
    with its row count."""
    spark = src.spark
    src.validate()
    tables = {report: SnapshotTable(spark, f"{root}/{name}") for report, name in REPORT_TABLES.items()}
    version = new_version()
    staged = {"line": tables["line"].stage(reports.line_report(src), version)[1]}
    # The category roll-up reads the staged line report instead of recomputing
    # every feed and join; the written table also cuts the lineage.
    lines = spark.read.parquet(staged["line"])
    staged["category"] = tables["category"].stage(reports.rollup_categories(lines), version)[1]
    staged["project"] = tables["project"].stage(reports.project_report(src), version)[1]
    # One publication marker makes the three versions visible together; the
    # per-table markers follow for readers of a single table.
    publication = spark.createDataFrame(
        [(version, report, path) for report, path in staged.items()],
        "version STRING, report STRING, path STRING")
    publication.coalesce(1).write.mode("errorifexists").json(f"{root}/_publications/{version}")
    for report, path in staged.items():
        tables[report].commit_staged(version, path)
    # Counting the committed files reads Parquet footers only.
    counts = [(report, spark.read.parquet(path).count()) for report, path in staged.items()]
    return spark.createDataFrame(counts, "report STRING, rows_written BIGINT")


def read_published(spark: SparkSession, root: str, report: str) -> DataFrame:
    """A report ('line', 'category' or 'project') of the latest complete publication."""
    try:
        pubs = spark.read.schema("version STRING, report STRING, path STRING").json(
            f"{root}/_publications/*")
    except AnalysisException as exc:
        raise FileNotFoundError(f"nothing published under {root}") from exc
    latest = pubs.where(F.col("report") == report).agg(F.max(F.struct("version", "path"))).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no published {report} report under {root}")
    return spark.read.parquet(latest.path)


def merge_project_report(src: Sources, root: str, compact_every: int = 50) -> DataFrame:
    """Merge the current project report into the stored one; return the stored contents.

    Every ``compact_every`` batches the contents are written as one, so a read never opens more
    batches than that.
    """
    new = reports.project_report(src)
    log = UpsertLog(src.spark, root, ["project_uuid"], new.schema)
    stored = log.read()
    values = [c for c in new.columns if c != "project_uuid"]
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in new.columns])
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns])
    both = n.join(s, F.col("n_project_uuid") == F.col("s_project_uuid"), "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"s_{c}"))
    inserted = F.col("s_project_uuid").isNull()
    removed = F.col("n_project_uuid").isNull()
    changes = both.where(inserted | removed | ~same).select(
        F.coalesce("n_project_uuid", "s_project_uuid").alias("project_uuid"),
        *[F.col(f"n_{c}").alias(c) for c in values],
        removed.alias("_removed"),
    )
    seq = (log.last_seq() or 0) + 1
    if log.write_batch(changes, seq, deleted="_removed", skip_empty=True) and seq % compact_every == 0:
        log.compact()
    return log.read().select(*new.columns)


# Plain SQL (DuckDB): the row count each published report holds.
def _publish_sql() -> str:
    from costgrid.plans.reports import CATEGORY_REPORT_SQL, LINE_REPORT_ROWS_SQL, PROJECT_REPORT_SQL

    return f"""
SELECT 'line' AS report, COUNT(*) AS rows_written FROM ({LINE_REPORT_ROWS_SQL})
UNION ALL SELECT 'category', COUNT(*) FROM ({CATEGORY_REPORT_SQL})
UNION ALL SELECT 'project', COUNT(*) FROM ({PROJECT_REPORT_SQL})
"""


PUBLISH_REPORTS_SQL = _publish_sql()
