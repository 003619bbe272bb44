"""Full newest-first positions within a group, whatever share of the rows it holds.

Positions need an order, so a plain window sends a whole group to one task.
Here the table is sorted over all tasks instead, and a large group, day or even
a single moment spans as many of them as it needs. The rows of a group in one
range are consecutive; only how many they are in each range is summed up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costgrid.sources.interim import written

_RANGE_BITS = 33  # monotonically_increasing_id counts a partition's rows in its lower 33 bits


def in_global_order(df: DataFrame, *order: Column) -> DataFrame:
    """Write ``df`` sorted over all partitions, with each row's place: ``_range`` and ``_at``.

    ``_at`` rises over the whole table and by one from row to row of a
    ``_range``. Rows that tie on ``order`` may be split between ranges as well:
    their place in the input decides. ``df`` should read stored tables without a
    shuffle, so that a task that is run again meets its rows in the same order.
    """
    keys = [*order, F.col("_row")]
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
    return written(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn(
        "_range", F.shiftright("_at", _RANGE_BITS))


def rank_newest_first(df: DataFrame, group: str, newest: str, tiebreak: str,
                      tiebreak_nulls_last: bool = True, rank_col: str = "rn",
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``rank_col``: position 1, 2, ... within ``group`` by ``newest`` DESC NULLS FIRST,
    then ``tiebreak`` DESC (NULLs last unless ``tiebreak_nulls_last`` is false).

    NULL groups are one group. See ``in_global_order`` for what ``df`` may be.
    """
    keep = list(keep) if keep is not None else df.columns
    tie = F.col(tiebreak).desc_nulls_last() if tiebreak_nulls_last else F.col(tiebreak).desc_nulls_first()
    rows = in_global_order(
        df.select(*keep, *[c for c in dict.fromkeys((group, newest, tiebreak)) if c not in keep]),
        F.col(group).asc_nulls_first(), F.col(newest).desc_nulls_first(), tie)

    # One row per group and range it reaches into.
    parts = rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_group", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    joined = rows.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_part")))
    return joined.select(*keep, (F.col("_at") + F.col("_shift")).cast("int").alias(rank_col))
