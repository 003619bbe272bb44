"""Newest row per key as an aggregation, not a window.

``ROW_NUMBER() ... = 1`` puts every row of a key into one task; a key
holding a third of the table would stall the job. Taking the maximum of a
struct whose leading fields encode the sort order is the same choice, but it
is an ordinary aggregate that Spark pre-combines in every partition before
the shuffle, so each key ships one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first_key(newest: str, tiebreak: str, tiebreak_nulls_last: bool = True) -> list[Column]:
    """Struct fields ordering rows as ``newest DESC NULLS FIRST, tiebreak DESC``.

    The largest struct is the first row: a NULL ``newest`` ranks first, then the
    latest value; ties go to the largest ``tiebreak`` (NULL last, or NULL
    first when ``tiebreak_nulls_last`` is false).
    """
    t = F.col(tiebreak)
    t_flag = t.isNotNull() if tiebreak_nulls_last else t.isNull()
    return [
        F.col(newest).isNull().alias("_k0"),
        F.col(newest).alias("_k1"),
        t_flag.alias("_k2"),
        t.alias("_k3"),
    ]


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str, tiebreak: str,
                   payload: Sequence[str], tiebreak_nulls_last: bool = True,
                   extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys`` group: the payload of its first row newest-first.

    ``extra_aggs`` are computed over the whole group in the same pass.
    """
    order = newest_first_key(newest, tiebreak, tiebreak_nulls_last)
    winner = F.max(F.struct(*order, *[F.col(c).alias(c) for c in payload])).alias("_w")
    grouped = df.groupBy(*keys).agg(winner, *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in (*keys, "_w")]
    return grouped.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload], *extra_names)
