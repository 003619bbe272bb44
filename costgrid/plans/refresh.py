"""Stored line and project reports that are kept current project by project.

Every project has a fingerprint of all source rows that bear on it, whatever
their order. A refresh computes anew only the projects whose fingerprint differs
from the stored one. Their rows go to new folders, and one batch of a keyed log
then says for each project in which folder its rows are. Readers follow that log,
so a refresh that stops early shows nothing and the next one starts over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costgrid.functions import currency_code
from costgrid.plans import reports
from costgrid.plans.feeds import latest_plan_submission
from costgrid.plans.revised import latest_revisions_of
from costgrid.sources.interim import written
from costgrid.sources.loader import Sources
from costgrid.sources.tables import UpsertLog, new_version

REPORTS = {"line": "line_report", "project": "project_report"}
_STORED = T.StructType([
    T.StructField("project_uuid", T.StringType()), T.StructField("fingerprint", T.StringType()),
    T.StructField("folder", T.StringType()), T.StructField("line_rows", T.LongType()),
    T.StructField("content", T.StringType())])  # of both reports; NULL for a project that neither has


def _hashes(name: str, columns: Iterable[str]) -> list[Column]:
    """Two hashes of a row, wide enough to be added up. Hashing skips NULLs, so each column says whether it is one."""
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(f"{name} {part}"), *values).cast("decimal(38,0)").alias(f"_{part}") for part in "ab"]


def _added(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(f"_{part}").cast("decimal(38,0)").alias(f"_{part}") for part in "ab"])


def _text(df: DataFrame, key: str, name: str) -> DataFrame:
    return _added(df, key).select(key, F.concat_ws(" ", *[F.col(f"_{part}").cast("string") for part in "ab"]).alias(name))


def project_fingerprints(src: Sources) -> DataFrame:
    """A fingerprint of the source rows behind each project's reports: ``project_uuid``, ``fingerprint``.

    Rows are added up under their own key first, so only sums travel from lines to
    projects. Exchange rates count for the projects whose current revised lines use them.
    """
    def hashed(role: str, key: str, rows: DataFrame | None = None) -> DataFrame:
        rows = src.get(role) if rows is None else rows
        return _added(rows.select(key, *_hashes(role, rows.columns)), key)

    codes = src.projects.select("id", F.col("uuid").alias("project_uuid"))
    budgets = src.budgets.select(F.col("uuid").alias("budget_uuid"), "project_uuid")
    revisions = src.revisions.select(F.col("uuid").alias("revision_uuid"), "budget_uuid")
    latest = latest_revisions_of(src).select("revision_uuid", "project_uuid", "revised_date")
    used = src.revision_details.select("revision_uuid", currency_code("currency").alias("from_currency")).distinct().join(
        latest, "revision_uuid").select("project_uuid", F.col("revised_date").alias("date"), "from_currency").distinct()
    rates = src.fx_rates.select("date", "from_currency", *_hashes("fx_rates", src.fx_rates.columns))
    parts = [
        hashed("floors", "project_uuid"),
        src.projects.select(F.col("uuid").alias("project_uuid"), *_hashes("projects", ["id", "uuid"])),
        hashed("plan_budgets", "project_code", latest_plan_submission(src.plan_budgets)).join(codes, F.col("project_code") == F.col("id")),
        hashed("job_costs", "project_id").join(codes, F.col("project_id") == F.col("id")),
        hashed("budgets", "project_uuid"),
        hashed("revisions", "budget_uuid").join(budgets, "budget_uuid"),
        _added(hashed("revision_details", "revision_uuid").join(revisions, "revision_uuid"), "budget_uuid").join(budgets, "budget_uuid"),
        used.join(rates, ["date", "from_currency"]),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part.select("project_uuid", "_a", "_b"))
    return _text(rows.where("project_uuid is not null"), "project_uuid", "fingerprint")


def only_projects(src: Sources, projects: DataFrame) -> Sources:
    """The sources reduced to the rows that bear on ``projects`` (``project_uuid``)."""
    def having(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
        return df.join(keys.select(F.col(key).alias("_key")), F.col(column) == F.col("_key"), "left_semi")

    codes = having(src.projects, "uuid", projects, "project_uuid")
    budgets = having(src.budgets, "project_uuid", projects, "project_uuid")
    revisions = having(src.revisions, "budget_uuid", budgets, "uuid")
    # A submission's lines can name several project codes, and it counts for all of them if it is the latest of one.
    plan = src.plan_budgets
    shared = having(plan, "id", having(plan, "project_code", codes, "id").where("id is not null"), "id")
    rivals = shared.select(F.col("project_code").alias("_key")).distinct()
    return Sources(src.spark, {
        "projects": codes, "floors": having(src.floors, "project_uuid", projects, "project_uuid"),
        "plan_budgets": plan.join(rivals, F.col("project_code").eqNullSafe(F.col("_key")), "left_semi"),
        "job_costs": having(src.job_costs, "project_id", codes, "id"), "budgets": budgets, "revisions": revisions,
        "revision_details": having(src.revision_details, "revision_uuid", revisions, "uuid"),
        "iterations": src.iterations, "fx_rates": src.fx_rates})


def _log(spark: SparkSession, root: str) -> UpsertLog:
    return UpsertLog(spark, f"{root}/projects", ["project_uuid"], _STORED)


def refresh_reports(src: Sources, root: str) -> DataFrame:
    """Bring the reports stored under ``root`` up to date with the sources; an empty folder is filled.

    Returns one row per project that either report had before or has now:
    ``project_uuid``, ``action`` ('inserted', 'updated', 'deleted' or 'unchanged') and ``line_rows``,
    its rows in the line report. Without changes in the sources nothing is written.
    """
    spark, log = src.spark, _log(src.spark, root)
    before = written(log.read(), "stored-projects")
    now = project_fingerprints(src)
    stored = before.select("project_uuid", F.col("fingerprint").alias("had"))
    changed = written(now.join(stored, "project_uuid", "full").where(~F.col("fingerprint").eqNullSafe(F.col("had")))
                      .select("project_uuid", "fingerprint"), "changed-projects")
    if changed.isEmpty():
        return _actions(before, before)

    folder = new_version()
    selected = only_projects(src, changed)
    contents = []
    for name, rows in (("line", reports.line_report_rows(selected)), ("project", reports.project_report(selected))):
        path = f"{root}/{REPORTS[name]}/{folder}"
        rows.withColumn("folder", F.lit(folder)).write.mode("errorifexists").parquet(path)
        kept = spark.read.parquet(path)
        contents.append(kept.select("project_uuid", *_hashes(name, rows.columns), F.lit(int(name == "line")).alias("line_rows")))
    both = contents[0].unionByName(contents[1])
    content = _text(both, "project_uuid", "content").join(
        both.groupBy("project_uuid").agg(F.sum("line_rows").alias("line_rows")), "project_uuid")
    changes = changed.join(content, "project_uuid", "left").select(
        "project_uuid", "fingerprint", F.lit(folder).alias("folder"), F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
        "content", F.col("fingerprint").isNull().alias("gone"))
    last = log.last_seq()
    log.write_batch(changes, 0 if last is None else last + 1, deleted="gone")
    return _actions(before, log.read())


def _actions(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.where("content is not null").select("project_uuid", F.col("content").alias("had"))
    new = after.where("content is not null").select("project_uuid", "content", "line_rows")
    action = (F.when(F.col("had").isNull(), "inserted").when(F.col("content").isNull(), "deleted")
              .when(F.col("had") != F.col("content"), "updated").otherwise("unchanged"))
    return old.join(new, "project_uuid", "full").select(
        "project_uuid", action.alias("action"), F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"))


def read_refreshed(spark: SparkSession, root: str, report: str) -> DataFrame:
    """The stored report ('line' or 'project') as of the last complete refresh."""
    owners = _log(spark, root).read().where("content is not null").select("project_uuid", "folder")
    folders = [r.folder for r in owners.select("folder").distinct().collect()]  # one for each refresh still in use
    if not folders:
        raise FileNotFoundError(f"no refreshed reports under {root}")
    rows = spark.read.parquet(*[f"{root}/{REPORTS[report]}/{folder}" for folder in folders])
    return rows.join(owners, ["project_uuid", "folder"], "left_semi").drop("folder")
