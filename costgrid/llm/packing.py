"""Pack documents into training sequences of a fixed token capacity.

``encode_pieces`` turns documents into pieces of at most one sequence,
``pack_pieces`` gives each piece a sequence and a place in it, and
``join_sequences`` puts the token ids of each sequence together.

Packing is bounded-space online best-fit. Each task holds a fixed number of
open sequences in a bit set keyed by their free space, puts the next piece
where it leaves the least space, and closes the fullest sequence when it
needs room for a new one. Only the lengths are shuffled unless the caller
keeps the ids, and any number of tasks packs independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costgrid.llm.tokens import IDS, encoder

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("token_ids", T.BinaryType()),
])
_PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("token_ids", pa.binary())])
_FLUSH_BYTES = 16 << 20


def encode_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut after each ``capacity`` ids.

    Reads ``doc_id`` and ``text``; a null or empty text is one piece holding
    the end id. Repeated rows each give their pieces. ``token_ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer_path).encode, np.array([end_id], IDS).tobytes()
        step = capacity * IDS.itemsize
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, piece * capacity, len(part) // IDS.itemsize, part))
                held += len(ids)
                if held >= _FLUSH_BYTES:
                    yield _table(rows)
                    rows, held = [], 0
        if rows:
            yield _table(rows)

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES_ARROW)],
                                          schema=_PIECES_ARROW)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


class OpenSequences:
    """Open sequences by free space: bit ``f`` of a set says that one with ``f`` free tokens is open."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free_bits, self.opened, self.open = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence (numbered from 0) and offset for a piece of ``length`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            sequence, free = self.opened, self.capacity
            self.opened += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_pieces(pieces: DataFrame, capacity: int = 2048, open_sequences: int = 65_536) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length`` and any others).

    Pieces of one sequence lie without gaps from offset 0 and never exceed
    ``capacity``, which no piece may exceed either. Within a task longer
    pieces come first, so that short ones fill the gaps they leave.
    Columns called ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length_at = pieces.columns.index("length")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column(length_at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    return (pieces.repartition("doc_id", "piece")
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(pack, schema))


def join_sequences(packed: DataFrame) -> DataFrame:
    """One row per ``sequence_id`` with all its ``token_ids`` in order of ``offset``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["token_ids"]))
        .alias("token_ids"))
