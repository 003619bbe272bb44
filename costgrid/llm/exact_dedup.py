"""Exact duplicates by sorting texts: equal ones end up side by side.

Sampled splitters deal the texts out over ranges, Spark's external sort puts
equal texts next to each other, and one pass compares every text with its
neighbour in full. The document id is part of the order, so a text with any
number of copies spreads over several ranges; the runs that touch the edge of
a range are then joined with those of the next one, again by their full text.

Rows are ordered by the first characters of the text, then by its digest,
then by the text itself: equal texts stay adjacent, while splitters remain
short and most comparisons end early.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costgrid.llm.selection import take_rows
from costgrid.sources.interim import written

_RUNS = ("doc_id long, text_sha256 binary, keep_id long, group_size long, kept boolean, shard int, "
         "edge int, edge_text string")
_RUNS_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("text_sha256", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
    ("kept", pa.bool_()), ("shard", pa.int32()), ("edge", pa.int32()), ("edge_text", pa.string())])
#: What a run touches: nothing, the start of its shard, the end, or both.
_INSIDE, _START, _END, _WHOLE = range(4)
_FLUSH_ROWS = 20_000


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours. Of each run at an edge, one row also carries the text."""
    shard, rows = TaskContext.get().partitionId(), []
    ids, text, digest, first = [], None, None, True

    def closed(edge: int) -> list[tuple]:
        last = len(ids) - 1
        return [(doc_id, digest, ids[-1], len(ids), i == last, shard, edge, text if edge and i == last else None)
                for i, doc_id in enumerate(ids)]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RUNS_ARROW)],
                                          schema=_RUNS_ARROW)

    for batch in batches:
        for doc_id, sha, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            value = value.as_py()
            if ids and value != text:
                rows += closed(_START if first else _INSIDE)
                ids, first = [], False
            ids.append(doc_id)
            text, digest = value, sha
            if len(rows) >= _FLUSH_ROWS:
                yield table(rows)
                rows = []
    if ids:
        rows += closed(_WHOLE if first else _END)
    if rows:
        yield table(rows)


def exact_duplicates(documents: DataFrame, normalize: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Group documents of equal text and keep the one with the largest ``doc_id``.

    Reads ``doc_id`` and ``text``; texts are compared after ``normalize``, a
    null counts as empty. Returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text). Exactly one row per group is kept, also when rows repeat
    with the same id; a null id gives way to any other.
    """
    text = F.coalesce(normalize(F.col("text")), F.lit(""))
    rows = (documents.select(F.col("doc_id").cast("long"), text.alias("text"))
            .select("doc_id", F.unhex(F.sha2("text", 256)).alias("sha"), "text", F.substring("text", 1, 16).alias("head")))
    runs = written(
        rows.repartitionByRange("head", "sha", "doc_id").sortWithinPartitions("head", "sha", "text", "doc_id")
        .select("doc_id", "sha", "text").mapInArrow(_runs, _RUNS), "text-runs")

    # From here on one or two rows per shard: the runs at its edges, in the order of the shards.
    edges = runs.where(F.col("edge_text").isNotNull())
    place = edges.select("shard", "edge", "keep_id", "group_size",
                         F.row_number().over(Window.orderBy("shard", "edge")).alias("n"))
    texts = edges.select("shard", "edge", F.col("edge_text").alias("text"))
    numbered = place.join(texts, ["shard", "edge"])
    before = numbered.select((F.col("n") + 1).alias("n"), F.col("text").alias("text_before"))
    starts = (F.col("text_before").isNull() | (F.col("text") != F.col("text_before"))).cast("int")
    groups = (numbered.join(before, "n", "left")
              .select("n", "shard", "edge", "keep_id", "group_size", starts.alias("starts"))
              .withColumn("run", F.sum("starts").over(Window.orderBy("n"))))
    whole = Window.partitionBy("run")
    merged = groups.select(
        "shard", "edge", F.max("keep_id").over(whole).alias("run_keep_id"),
        F.sum("group_size").over(whole).alias("run_size"), (F.col("n") == F.max("n").over(whole)).alias("run_ends"))

    # At most two rows per shard are broadcast.
    return runs.join(F.broadcast(merged), ["shard", "edge"], "left").select(
        "doc_id", F.coalesce("run_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("run_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("run_ends", F.lit(True))).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))


def keep_one_per_text(documents: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the row with the largest id stays."""
    kept = exact_duplicates(documents).where("kept").select("doc_id", F.col("text_sha256").alias("text_key"))
    return take_rows(documents, kept, F.sha2(F.coalesce("text", F.lit("")), 256))
