"""Token files: ids of a corpus bit-packed in blocks, in document order.

A token file table is a Parquet folder of blocks. A block stores the ids of
whole documents in ``width`` bits each, the fewest that hold every id of the
vocabulary, together with the offset of every document in it. Offsets times
width give the bits of a document, so any document is read without its
neighbours and whole blocks unpack in numpy. Spark commits the blocks, so a
lost executor leaves no half-written file behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costgrid.llm.tokens import IDS, encoder

BLOCKS = ("shard int, block int, first_id long, width int, n_ids long, "
          "doc_ids array<long>, offsets array<long>, packed binary")
_BLOCKS_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("width", pa.int32()),
    ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("packed", pa.binary())])
_DOCUMENTS = "doc_id long, start long, n_tokens long, token_ids binary"
_DOCUMENTS_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                              ("token_ids", pa.binary())])
_STEP = 1 << 18  # ids unpacked to single bits at once; a multiple of 8, so steps end on whole bytes


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Store each id in ``width`` bits, highest bit first; the last byte is filled with zeros."""
    if width % 8 == 0:
        return ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - width // 8:].tobytes()
    return b"".join(
        np.packbits(np.unpackbits(ids[at:at + _STEP].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:])
        .tobytes() for at in range(0, len(ids), _STEP))


def unpack_ids(packed: bytes, width: int, offset: int, count: int) -> np.ndarray:
    """``count`` ids from the ``offset``-th on, without reading the bytes before them."""
    data, out = np.frombuffer(packed, np.uint8), np.empty(count, IDS)
    if width % 8 == 0:
        size, wide = width // 8, np.zeros((count, 4), np.uint8)
        wide[:, 4 - size:] = data[offset * size:(offset + count) * size].reshape(count, size)
        out[:] = wide.view(">u4")[:, 0]
        return out
    for at in range(0, count, _STEP):
        n = min(_STEP, count - at)
        first = (offset + at) * width
        bits = np.unpackbits(data[first // 8:(first + n * width + 7) // 8])[first % 8:][:n * width]
        wide = np.zeros((n, 32), np.uint8)
        wide[:, 32 - width:] = bits.reshape(n, width)
        out[at:at + n] = np.packbits(wide, axis=1).view(">u4")[:, 0]
    return out


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 1,
                      block_ids: int = 1 << 16) -> None:
    """Encode every whole ``text``, append ``end_id`` and write the ids to ``path`` in ascending ``doc_id``.

    A null text counts as empty. A block closes once it holds ``block_ids``
    ids and never splits a document. Repeated rows are stored each; an empty
    table gives a table without blocks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        width = max(words.vocabulary_size - 1, end_id, 1).bit_length()
        end, shard = np.array([end_id], IDS).tobytes(), TaskContext.get().partitionId()
        block, first_id, doc_ids, offsets, texts, held = 0, 0, [], [], [], 0

        def closed() -> pa.RecordBatch:
            row = (shard, block, first_id, width, held, doc_ids, offsets,
                   pack_ids(np.frombuffer(b"".join(texts), IDS), width))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS_ARROW)],
                                              schema=_BLOCKS_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                offsets.append(held)
                texts.append(ids)
                held += len(ids) // IDS.itemsize
                if held >= block_ids:
                    yield closed()
                    block, first_id, doc_ids, offsets, texts, held = block + 1, first_id + held, [], [], [], 0
        if doc_ids:
            yield closed()

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per file shard, so the running sum over all of them stays small.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                start, width, n_ids, doc_ids, offsets, packed = (c[block].as_py() for c in batch.columns)
                ids = unpack_ids(packed, width, 0, n_ids)
                ends = [*offsets[1:], n_ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([start + o for o in offsets], pa.int64()),
                     pa.array([e - o for o, e in zip(offsets, ends)], pa.int64()),
                     pa.array([ids[o:e].tobytes() for o, e in zip(offsets, ends)], pa.binary())],
                    schema=_DOCUMENTS_ARROW)

    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("shard_start") + F.col("first_id")).alias("start"), "width", "n_ids", "doc_ids", "offsets",
                    "packed").mapInArrow(unpack, _DOCUMENTS))
