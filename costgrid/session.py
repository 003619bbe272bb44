"""Session settings for running the jobs, and where jobs keep their outputs.

Operators never change session settings; a job launcher (or a test) calls
``build_session`` once. Shared locations come from the session: checkpoints
from ``spark.checkpoint.dir`` and written tables from ``spark.costgrid.output.dir``,
falling back to ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins at
# runtime (broadcasting a side only once its measured size is under the
# threshold, otherwise sort-merge with skew splitting) and coalesces small
# shuffle partitions.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "costgrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, checkpoints go under the job output folder,
    which lives on the same shared storage as the written tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = output_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    The warehouse is shared by all machines of a cluster, also where its path
    looks local, as that of a mounted network folder does.
    """
    root = spark.conf.get("spark.costgrid.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/costgrid"
    return root.rstrip("/")
