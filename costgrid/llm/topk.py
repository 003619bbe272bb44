"""Exact top-k search by inner product, one block of dimensions after another.

Queries and candidates meet in blocks of bounded size. A block keeps its
candidates in columns, one per dimension, with the dimensions of most mass
first. After each few dimensions the part of a score that is still open is
bounded by the lengths of the remaining vectors; candidates that can no longer
reach a query's best ``k`` are dropped and the survivors stored closely again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id long, vec_id long, score long"
_FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_DIMENSIONS = 16  # added up between two bounds


def _matrix(vectors: pa.ChunkedArray, dimensions: int, scale: float) -> np.ndarray:
    """Scaled and floored components; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = np.floor(
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _tails(rows: np.ndarray, starts: range) -> list[np.ndarray]:
    """For each start the length of every column's part from that row on, rounded up."""
    squares = np.square(rows.astype(np.float64))
    return [np.sqrt(squares[s:].sum(0)) * (1 + 1e-9) for s in starts]


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's ``k`` best candidates with another id."""
    mass = np.square(candidates).sum(0)
    order = np.argsort(-mass, kind="stable")
    queries, candidates = queries[:, order].T, candidates[:, order].T
    dimensions = len(order)
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(dimensions, 1)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64  # exact for whole numbers
    queries, candidates = np.ascontiguousarray(queries, kind), np.ascontiguousarray(candidates, kind)
    starts = range(0, dimensions, _DIMENSIONS)
    ends = range(_DIMENSIONS, dimensions + _DIMENSIONS, _DIMENSIONS)
    query_tails, tails = _tails(queries, ends), _tails(candidates, ends)
    found = []
    for q, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        columns, scores = candidates, np.zeros(len(ids), kind)
        stored = np.arange(len(ids))  # candidates that ``columns`` still holds
        if len(alive) < len(ids):
            columns, scores, stored = candidates[:, alive], scores[alive], alive
        for block, start in enumerate(starts):
            part = slice(start, start + _DIMENSIONS)
            scores = scores + queries[part, q] @ columns[part]
            if len(stored) <= k:
                continue
            slack = query_tails[block][q] * tails[block][stored]
            floor = np.partition(scores - slack, -k)[-k]
            keep = np.flatnonzero(scores + slack >= floor - 1e-6 * abs(floor))
            if len(keep) < 0.7 * len(stored) or start + _DIMENSIONS >= dimensions:
                stored, scores = stored[keep], scores[keep]
                if start + _DIMENSIONS < dimensions:
                    columns = columns[:, keep]
        best = np.lexsort((ids[stored], -scores))[:k]
        found += [(int(query_id), int(ids[stored[i]]), int(scores[i])) for i in best]
    return found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, query_rows: int = 1024,
                candidate_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Components count as
    ``floor(scale * x)``, so scores are whole numbers, which must fit 64 bits.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id and rows with the query's own id are left out. Vectors that
    are null or hold a null or non-finite component, and null ids, take no part;
    a shorter vector counts as ending in zeros. Queries that share an id are
    one query; candidates that share one all take part, exact repeats once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    clean = [t.where(F.col("vec_id").isNotNull() & finite)
             .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
             for t in (vectors, queries)]
    clean = [clean[0].distinct(), clean[1].groupBy("vec_id").agg(F.max("embedding").alias("embedding"))]
    n, dimensions = clean[0].agg(F.count("*"), F.max(F.size("embedding"))).first()
    asked, query_dimensions = clean[1].agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = max(dimensions or 0, query_dimensions or 0)
    slices, groups = max(1, math.ceil(n / candidate_rows)), max(1, math.ceil(asked / query_rows))
    share = F.xxhash64("vec_id")
    candidates = clean[0].select("*", F.pmod(share, F.lit(slices)).cast("int").alias("slice"),
                                 F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    wanted = clean[1].select("*", F.pmod(share, F.lit(groups)).cast("int").alias("group"),
                             F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return _FOUND_ARROW.empty_table()
        found = best_in_block(
            right["vec_id"].to_numpy(), _matrix(right["embedding"], dimensions, scale),
            left["vec_id"].to_numpy(), _matrix(left["embedding"], dimensions, scale), k)
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [[], [], []], schema=_FOUND_ARROW)

    found = candidates.groupBy("group", "slice").cogroup(wanted.groupBy("group", "slice")).applyInArrow(search, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
