"""As-of lookup: the latest value on or before each query date, per series.

Spark has no as-of join. Both sides are reduced to one row per (series,
date) first; queries and values are then unioned, and a window per series
ordered by date carries the last value forward. Window partitions are per
series (currency), each holding at most one row per calendar day from each
side, so no partition grows with the number of lines being converted. The
answers join back to the lines on (series, date) as an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(queries: DataFrame, values: DataFrame, series: str, date: str,
                value: str) -> DataFrame:
    """For each distinct (series, date) of ``queries``: the latest ``values`` date on or
    before it (``value_date``) and the value there (``asof_value``), NULL when none.

    ``values`` must hold at most one row per (series, date).
    """
    q = queries.select(series, date).where(F.col(series).isNotNull() & F.col(date).isNotNull())
    q = q.distinct().select(series, date, F.lit(1).alias("_is_query"),
                            F.lit(None).cast("date").alias("_vd"),
                            F.lit(None).cast("double").alias("_v"))
    v = values.select(series, date, F.lit(0).alias("_is_query"),
                      F.col(date).alias("_vd"), F.col(value).cast("double").alias("_v"))
    upto = Window.partitionBy(series).orderBy(date, "_is_query").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = q.unionByName(v).select(
        series, date, "_is_query",
        F.last("_vd", ignorenulls=True).over(upto).alias("value_date"),
    )
    answers = carried.where(F.col("_is_query") == 1).drop("_is_query")
    return answers.join(
        values.select(F.col(series).alias("_s"), F.col(date).alias("_d"),
                      F.col(value).cast("double").alias("asof_value")),
        (F.col(series) == F.col("_s")) & (F.col("value_date") == F.col("_d")),
        "left",
    ).select(series, date, "value_date", "asof_value")
