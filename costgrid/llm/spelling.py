"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words are compared in dense tiles: two blocks of words become matrices of code
points, and the length of the common prefix and of the common suffix of every
pair follows column by column. A pair is a single edit apart when both together
reach the longer word's length minus one.

Not every block has to meet every other. A single edit leaves two thirds of a
word as they are, so words are dealt out by each two of their thirds and only
those dealt alike are compared. Where very many words agree in these, they are cut
into slices, and every pair of slices is a tile of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costgrid.sources.interim import written

_WORD = re.compile("[a-zÀ-ÿ]+")
_COUNTED = 1_000_000  # words a task counts before it passes them on
_NEAR = "word string, n_near long, best_n long, best string"
_NEAR_ARROW = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def word_counts(documents: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_length`` letters that ``text`` has at least ``min_count`` times: ``word``, ``n``.

    Words are the longest runs of A-Z, a-z and the letters from U+00C0 to
    U+00FF; only A-Z are lower-cased. A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[str] = []
        for batch in batches:
            for text in batch.column(0):
                found += _WORD.findall((text.as_py() or "").encode().lower().decode())
                if len(found) >= _COUNTED:
                    yield table(found)
                    found = []
        yield table(found)

    def table(found: list[str]) -> pa.RecordBatch:
        words, n = pa.array(found, pa.string()).value_counts().flatten()
        kept = pc.greater_equal(pc.utf8_length(words), min_length)
        return pa.RecordBatch.from_arrays([words.filter(kept), n.filter(kept)], names=["word", "n"])

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _code_points(words: list[str], width: int, backwards: bool = False) -> np.ndarray:
    """One row per place, from the start or from the end, and one column per word; short words end in zeros."""
    padded = "".join([(w[::-1] if backwards else w)[:width].ljust(width, "\0") for w in words])
    try:
        flat = np.frombuffer(padded.encode("latin-1"), np.uint8)  # one byte a letter compares fastest
    except UnicodeEncodeError:
        flat = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    return np.ascontiguousarray(flat.reshape(len(words), width).T)


def _common(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many code points the words of every pair share from the first place on."""
    alive = np.ones((rows.shape[1], columns.shape[1]), bool)
    shared = np.zeros(alive.shape, np.uint8 if len(rows) < 128 else np.int32)
    for a, b in zip(rows, columns):
        alive &= a[:, None] == b
        if not alive.any():
            break
        shared += alive
    return shared


def single_edits(rows: list[str], columns: list[str], shorter: int, least: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of words one edit apart that share at least ``least`` but fewer than ``below`` first letters.

    All words have ``shorter`` code points or one more. Pairs of two longer ones are left out.
    """
    before = _common(_code_points(rows, shorter), _code_points(columns, shorter))
    after = _common(_code_points(rows, shorter, True), _code_points(columns, shorter, True))
    extra = [np.array([len(w) - shorter for w in words], before.dtype) for words in (rows, columns)]
    found = before + after >= (extra[0][:, None] | extra[1]) + before.dtype.type(shorter - 1)
    found &= (before >= least) & (before < below) & ((extra[0][:, None] & extra[1]) == 0)
    return np.nonzero(found)


def near_words(words: DataFrame, tile: int = 256) -> DataFrame:
    """For every word with words one edit apart: how many they are (``n_near``) and the most frequent one
    (``best``, ``best_n``), ties going to the smallest.

    ``words`` holds different words as ``word`` with their frequency ``n``. Edits are
    one code point inserted, deleted or replaced. Tiles have about ``tile`` words a side, at most a few times as many.
    """
    length = F.length("word")

    def role(shorter: Column, least: Column, below: Column | None) -> Column:
        # Who shares fewer than ``below`` letters from the start shares all after them, but for the edit.
        alike = F.xxhash64(F.left("word", least), F.right("word", shorter - below) if below is not None else F.lit(""))
        return F.struct(shorter.alias("shorter"), least.alias("least"), (
            below if below is not None else shorter + 1).alias("below"), alike.alias("alike"))

    roles = []
    for shorter in (length, length - 1):
        first, second = F.floor(shorter / 3).cast("int"), F.ceil(shorter * 2 / 3).cast("int")
        roles += [role(shorter, F.lit(0), first), role(shorter, first, second), role(shorter, second, None)]
    key = ["shorter", "least", "below", "bucket"]
    dealt = words.select("word", "n", F.explode(F.array(*roles)).alias("role")).select("word", "n", "role.*")
    # As many buckets as words of a length fill. Slices of a bucket meet in pairs; most are one slice, which meets itself.
    buckets = dealt.groupBy("shorter").agg(F.ceil(F.count("*") / (3 * tile)).alias("buckets"))
    dealt = dealt.join(buckets, "shorter").withColumn("bucket", F.pmod("alike", "buckets"))
    slices = dealt.groupBy(*key).agg(F.ceil(F.count("*") / (2 * tile)).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("word", F.lit("slice")), F.col("slices")).cast("int")
    tiles = (dealt.join(slices, key).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select(*key, F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "own", "word", "n"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        shorter, least, below, _, row, column = (k.as_py() for k in key)
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        own = table["own"].to_numpy()
        sides = np.flatnonzero(own == row), np.flatnonzero(own == column)
        a, b = single_edits(*[[words[i] for i in side] for side in sides], shorter, least, below)
        a, b = sides[0][a], sides[1][b]
        if row != column:  # a slice that meets itself has every pair both ways already
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
        a, b = a[a != b], b[a != b]
        names = np.array(words, object)
        order = sorted(range(len(a)), key=lambda i: (a[i], -n[b[i]], names[b[i]]))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pa.table([names[a[first]], np.diff(first, append=len(a)), n[b[first]], names[b[first]]], schema=_NEAR_ARROW)

    # Comparing takes long for the few bytes it reads, so the tiles keep to all partitions.
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (tiles.repartition(partitions, *key, "row", "column").groupBy(*key, "row", "column").applyInArrow(compare, _NEAR)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("best_n")).alias("order"), "best_n", "best")).alias("top"))
            .select("word", "n_near", "top.best_n", "top.best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that each word's chain of forms leads to: ``word``, ``root``.

    ``forms`` has ``word`` and ``form``, neither null, without circles. Each round doubles the steps taken.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = written(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with the form it is a variant of.

    Reads ``text``; see ``word_counts`` for what counts as a word. Returns
    ``word``; ``form``, the most frequent word one edit away if it is at least
    ``ratio`` times as frequent (ties: the smallest), else null; ``root``, the end
    of the chain of forms, or the word itself; ``n``, its occurrences; ``n_near``,
    the number of words one edit away; and ``form_n``. Repeated rows all count,
    and an empty table gives no words.
    """
    words = written(word_counts(documents, min_length, min_count), "words")
    near = near_words(words)
    is_form = F.col("best_n") >= ratio * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best")).alias("form"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "near-words")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
