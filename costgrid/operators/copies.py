"""Rows stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per set of identical rows (NULLs equal) occurring more than once, with its size."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )
