"""Intermediate tables in the folder that all executors share.

A job that reads a result twice, or loops over it, writes it first: later
steps then read files that outlive any executor, and a range partitioning
is sampled once instead of once per use. The folder is the one the session
names in ``spark.checkpoint.dir``; every call writes under a new name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from costgrid.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used before."""
    return f"{checkpoint_root(spark)}/interim/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
