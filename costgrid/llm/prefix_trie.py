"""The trie of conversation openings, from sorted conversations.

Conversations are sorted by their turns, so those that share an opening lie side
by side. How many turns each one shares with the one before it is kept in a table
of minima over all spans of 1, 2, 4, ... neighbours. In that table every opening
finds the first and the last conversation that has it by binary search, each on
its own. The openings in their sorted order also list every subtree in one piece,
so sums over a subtree are differences of running sums.

Spark sorts the conversations over all tasks and each task works in blocks of
bounded size. Only the openings of a block's first and last conversation can
occur in other blocks too. They are put together in a second pass over two rows
for each block, by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.sources.interim import written

_TURN = np.dtype("S16")  # the digest of a turn; compared and sorted as bytes
_FAR = np.iinfo(np.int64).max
_NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
         ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
_NODE_SQL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends_sha256 string")
_COUNTS = ["ends", "leaves", "saved", "children", "smallest"]  # per depth of an open path
_BLOCK = pa.schema([*_NODE, ("opening", pa.binary()), ("kind", pa.string()), ("turns", pa.binary()),
                    ("lengths", pa.list_(pa.int64())), *[(c, pa.list_(pa.int64())) for c in _COUNTS]])
_BLOCK_SQL = (f"{_NODE_SQL}, opening binary, kind string, turns binary, lengths array<long>, "
              + ", ".join(f"{c} array<long>" for c in _COUNTS))
_OPEN = pa.schema([*_NODE, ("opening", pa.binary())])
_NOTHING = hashlib.sha256(b"").hexdigest()


class SpanMinima:
    """Minima over all spans of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [np.asarray(values, np.int64)]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, width = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-width], last[width:]))

    def over(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value of each span from ``start`` up to but not including ``end``; none may be empty."""
        out = np.empty(len(start), np.int64)
        level = np.frexp((end - start).astype(float))[1] - 1
        for at in np.unique(level):
            chosen = level == at
            out[chosen] = np.minimum(self.levels[at][start[chosen]], self.levels[at][end[chosen] - (1 << int(at))])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The end of the longest span from each ``start`` on whose values are all at least ``least``."""
        end = start.copy()
        for at in range(len(self.levels) - 1, -1, -1):
            fits = end + (1 << at) <= len(self.levels[0])
            fits[fits] = self.levels[at][end[fits]] >= least[fits]
            end[fits] += 1 << at
        return end

    def reach_left(self, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The start of the longest span up to each ``end`` whose values are all at least ``least``."""
        start = end.copy()
        for at in range(len(self.levels) - 1, -1, -1):
            fits = start - (1 << at) >= 0
            fits[fits] = self.levels[at][start[fits] - (1 << at)] >= least[fits]
            start[fits] -= 1 << at
        return start


def _each(counts: np.ndarray) -> np.ndarray:
    """0 to count - 1 for each of the ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Openings:
    """All openings of sorted conversations, numbered so that every subtree is one span.

    ``turns`` holds the digests of all conversations' turns one after the other, ``sizes`` how many each has.
    An opening belongs to the first conversation that has it (``owner``) and has ``depth`` turns.
    """

    def __init__(self, turns: np.ndarray, sizes: np.ndarray):
        begins = np.cumsum(sizes) - sizes
        both = np.minimum(sizes[1:], sizes[:-1])
        place = _each(both)
        differ = turns[np.repeat(begins[1:], both) + place] != turns[np.repeat(begins[:-1], both) + place]
        shared = both.copy()
        np.minimum.at(shared, np.repeat(np.arange(len(both)), both)[differ], place[differ])
        self.sizes, self.shared = sizes, np.append(-1, shared)  # turns shared with the conversation before
        self.minima = SpanMinima(self.shared)
        new = sizes - self.shared  # openings that the conversation before lacks
        self.first = np.cumsum(new) - new
        self.owner = np.repeat(np.arange(len(sizes)), new)
        self.depth = _each(new) + self.shared[self.owner] + 1
        last = self.minima.reach_right(self.owner + 1, self.depth)  # the first conversation after those that have it
        self.end = np.append(self.first, len(self.owner))[last]
        self.parent = self.number(self.owner, self.depth - 1)
        self.parent[0] = -1

    def number(self, conversation: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The opening of the first ``depth`` turns of each conversation."""
        depth = np.maximum(depth, 0)
        owner = self.minima.reach_left(conversation + 1, depth) - 1
        return self.first[owner] + depth - self.shared[owner] - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` (one for each opening) over each opening's subtree."""
        running = np.append(0, np.cumsum(values))
        return running[self.end] - running[:-1]


def _hash_ids(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _paths(turns: np.ndarray) -> list[bytes]:
    """A digest for each opening of a conversation, from none of its turns to all."""
    digest = hashlib.sha256()
    out = [digest.digest()]
    for turn in turns:
        digest.update(turn.ljust(16, b"\0"))
        out.append(digest.digest())
    return out


def _columns(schema: pa.Schema, n: int, **values) -> pa.RecordBatch:
    """A batch of ``n`` rows; columns without values are null."""
    return pa.RecordBatch.from_arrays(
        [pa.array(values[f.name], f.type) if f.name in values else pa.nulls(n, f.type) for f in schema], schema=schema)


def block_openings(ids: np.ndarray, turns: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What a block of sorted conversations gives.

    ``node`` rows are openings that no other block has, finished but for the
    parent's id where the parent is open. ``path`` rows carry the block's first and
    last conversation with the sums that belong to each of their openings,
    ``end`` rows the conversations that end at one of these.
    """
    tree, n = Openings(turns, sizes), len(sizes)
    begins = np.cumsum(sizes) - sizes
    ends_at = tree.number(np.arange(n), sizes)
    own_ends = np.bincount(ends_at, minlength=len(tree.owner))
    smallest = np.full(len(tree.owner), _FAR)
    np.minimum.at(smallest, ends_at, ids)
    smallest = SpanMinima(smallest).over(np.arange(len(tree.owner)), tree.end)
    n_convs = tree.sums(own_ends)
    n_children = np.bincount(tree.parent[1:], minlength=len(tree.owner))
    length = np.where(tree.depth > 0, lengths[np.maximum(begins[tree.owner] + tree.depth - 1, 0)] if len(lengths) else 0, 0)

    # The openings of the first and last conversation stay open: other blocks can have them too.
    edges = [0] if n == 1 else [0, n - 1]
    on_path = [tree.number(np.full(sizes[e] + 1, e), np.arange(sizes[e] + 1)) for e in edges]
    is_open = np.zeros(len(tree.owner), bool)
    is_open[np.concatenate(on_path)] = True
    leaves = (n_children == 0) & ~is_open
    saved = np.where(is_open, 0, (n_convs - 1) * length)
    n_leaves, all_saved = tree.sums(leaves), tree.sums(saved)

    opening_of = {}
    for edge, path in zip(edges, on_path):
        opening_of |= zip(path.tolist(), _paths(turns[begins[edge]:begins[edge] + sizes[edge]].tolist()))

    order = np.argsort(ends_at, kind="stable")
    starts = np.searchsorted(ends_at[order], np.arange(len(tree.owner) + 1))
    closed = np.flatnonzero(~is_open)
    parent = tree.parent[closed]
    open_parent = is_open[parent]
    if len(closed):
        yield _columns(
            _BLOCK, len(closed), kind=["node"] * len(closed), conv_id=smallest[closed], depth=tree.depth[closed],
            parent_conv_id=smallest[parent], n_convs=n_convs[closed], n_children=n_children[closed],
            n_leaves=n_leaves[closed], saved_tokens=all_saved[closed],
            ends_sha256=[_hash_ids(np.sort(ids[order[starts[i]:starts[i + 1]]]).tolist()) if own_ends[i] else _NOTHING
                         for i in closed],
            opening=[opening_of[p] if o else None for p, o in zip(parent.tolist(), open_parent.tolist())])

    at_open = np.flatnonzero(is_open[ends_at])
    if len(at_open):
        yield _columns(_BLOCK, len(at_open), kind=["end"] * len(at_open), conv_id=ids[at_open],
                       opening=[opening_of[i] for i in ends_at[at_open].tolist()])

    # What an open opening adds itself: its subtree without the open ones further down.
    def own(totals: np.ndarray) -> np.ndarray:
        out = np.where(is_open, totals, 0)
        below = np.flatnonzero(is_open & (tree.parent >= 0))
        np.subtract.at(out, tree.parent[below], totals[below])
        return out

    open_children = np.bincount(tree.parent[np.flatnonzero(is_open & (tree.parent >= 0))], minlength=len(tree.owner))
    sums = [own(n_convs), own(n_leaves), own(all_saved), n_children - open_children]
    counted = np.zeros(len(tree.owner), bool)
    for edge, path in zip(edges, on_path):
        new = ~counted[path]  # what both conversations share is counted once
        counted[path] = True
        part = slice(begins[edge], begins[edge] + sizes[edge])
        yield _columns(
            _BLOCK, 1, kind=["path"], turns=[turns[part].tobytes()], lengths=[lengths[part]],
            **{name: [np.where(new, s[path], 0)] for name, s in zip(_COUNTS, sums)}, smallest=[smallest[path]])


def join_paths(paths: pa.Table) -> pa.RecordBatch:
    """The openings on the sorted ``path`` rows of all blocks, finished but for ``ends_sha256``."""
    turns = np.frombuffer(b"".join(paths["turns"].to_pylist()), _TURN)
    sizes = np.array([len(t) // 16 for t in paths["turns"].to_pylist()])
    tree = Openings(turns, sizes)
    at = tree.number(np.repeat(np.arange(len(sizes)), sizes + 1), _each(sizes + 1))
    ends, leaves, saved, children, smallest = (
        np.concatenate([np.asarray(x, np.int64) for x in paths[c].to_pylist()]) for c in _COUNTS)
    own = {}
    for name, values in zip(_COUNTS, (ends, leaves, saved, children)):
        own[name] = np.zeros(len(tree.owner), np.int64)
        np.add.at(own[name], at, values)
    least = np.full(len(tree.owner), _FAR)
    np.minimum.at(least, at, smallest)
    least = SpanMinima(least).over(np.arange(len(tree.owner)), tree.end)
    n_convs = tree.sums(own["ends"])
    n_children = own["children"] + np.bincount(tree.parent[1:], minlength=len(tree.owner))
    lengths, begins = np.concatenate([[0], *paths["lengths"].to_pylist()]).astype(np.int64), np.cumsum(sizes) - sizes
    length = np.where(tree.depth > 0, lengths[begins[tree.owner] + tree.depth], 0)
    openings = []
    for i, size in enumerate(sizes):
        openings += _paths(turns[begins[i]:begins[i] + size].tolist())[tree.shared[i] + 1:]
    return _columns(
        _OPEN, len(tree.owner), conv_id=least, depth=tree.depth,
        parent_conv_id=[None, *least[tree.parent[1:]].tolist()], n_convs=n_convs, n_children=n_children,
        n_leaves=tree.sums(own["leaves"] + (n_children == 0)), saved_tokens=tree.sums(own["saved"] + (n_convs - 1) * length),
        opening=openings)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, block_turns: int = 1 << 18) -> DataFrame:
    """One row for each different opening (first ``depth`` turns) of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns count in the order
    of ``turn``, null first, ties by content; a null role or text is empty, and
    rows without a ``conv_id`` are left out. ``members`` can name further
    conversations (``conv_id``), which then have no turns. A conversation is held
    as one row of 24 bytes a turn.

    Returns ``conv_id``, the smallest conversation with the opening; ``depth``;
    ``parent_conv_id``, that of the opening one turn shorter (null for the root,
    which has no turns); ``n_convs``, conversations with the opening; ``n_children``,
    openings one turn longer; ``n_leaves``, those in the subtree that nothing
    continues; ``saved_tokens``, the characters that storing each opening of the
    subtree once would save; and ``ends_sha256``, the SHA-256 of the ids that end
    there, ascending and joined by commas. Without conversations there are no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", F.left(content, F.lit(32)).alias("digest"),
                                                F.length(text).cast("long").alias("length")).alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("turns"), F.col("turns.length").alias("lengths")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                held.append(batch.slice(at, 1024))
                size += held[-1].num_rows + len(held[-1].column(2).flatten())
                if size >= block_turns:
                    yield from block(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield from block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        parts = table["turns"].to_pylist()
        lengths = table["lengths"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield from block_openings(table["conv_id"].to_numpy(), np.frombuffer(b"".join(parts), _TURN),
                                  np.array([len(p) // 16 for p in parts]), lengths)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(b.num_rows for b in held):
            yield join_paths(pa.Table.from_batches(held))

    def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([opening], pa.binary()), pa.array([digest.hexdigest()])],
                                              names=["opening", "ends_sha256"])

        for batch in batches:
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == opening:
                    digest.update(b",%d" % conv_id)
                    continue
                if opening is not None:
                    yield row()
                opening, digest = key, hashlib.sha256(b"%d" % conv_id)
        if opening is not None:
            yield row()

    # Equal conversations are ordered by id, so that any number of them spreads over several ranges.
    found = written(whole.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                    .mapInArrow(blocks, _BLOCK_SQL), "openings")
    paths = (found.where("kind = 'path'").select("turns", "lengths", *_COUNTS).repartition(1).sortWithinPartitions("turns"))
    # A hash needs its ids one after the other, so those of one opening pass through one task, which holds none of them.
    ends = (found.where("kind = 'end'").select("opening", "conv_id").repartition("opening")
            .sortWithinPartitions("opening", "conv_id").mapInArrow(hash_ends, "opening binary, ends_sha256 string"))
    shared = written(paths.mapInArrow(join, f"{_NODE_SQL}, opening binary").drop("ends_sha256").join(ends, "opening", "left")
                     .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING))), "shared-openings")
    columns = [name for name, _ in _NODE]
    nodes = found.where("kind = 'node'").select(*columns, "opening")
    parents = shared.select("opening", F.col("conv_id").alias("opener"))
    below = nodes.where("opening is not null").join(parents, "opening").withColumn("parent_conv_id", F.col("opener"))
    return (nodes.where("opening is null").select(*columns).unionByName(below.select(*columns))
            .unionByName(shared.select(*columns)))
