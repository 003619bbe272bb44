"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; documents are linked when theirs differ in few.
The bits are cut into segments. Two fingerprints within the allowed distance
differ by at most ``distance // segments`` bits in some segment, so each one
looks up the small Hamming ball around each of its segments in a table of all
segments, and every match is checked on all 64 bits. The work is done on
distinct fingerprints: any number of identical copies counts once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costgrid.llm.components import connected_components
from costgrid.llm.selection import take_rows
from costgrid.sources.interim import written

_BITS = 64
_BLOCK = 1 << 14  # shingles hashed before their bits are added up


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    Words are split at ASCII white space and A-Z lower-cased. A bit is set if
    it is set in over half of the XXH64 hashes of all word shingles, repeats
    included. A text with fewer words is one shingle, one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    shingles, digest = len(columns[-1]), xxhash.xxh64_intdigest
    counts = np.zeros(_BITS, np.int64)
    parts = map(b" ".join, zip(*columns))
    for at in range(0, shingles, _BLOCK):
        hashes = np.fromiter((digest(s, seed) for s, _ in zip(parts, range(min(_BLOCK, shingles - at)))), np.uint64)
        counts += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return fingerprints(text)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct ``fingerprint`` values that differ in 1 to ``max_distance`` bits.

    A pair can appear once for each segment that finds it.
    """
    width = _BITS // segments
    radius = max_distance // segments
    flips = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    parts = F.array(*[
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1).alias("value"))
        for i in range(segments)])
    table = fingerprints.select("fingerprint", F.explode(parts).alias("part")).select(
        F.col("fingerprint").alias("b"), "part.segment", F.col("part.value").alias("value"))
    # Of two segments the smaller one looks for the larger, so each pair meets once.
    probes = (fingerprints.select("fingerprint", F.explode(parts).alias("part"))
              .select(F.col("fingerprint").alias("a"), "part.segment", F.col("part.value").alias("own"),
                      F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
              .select("a", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), "own")
              .where("value >= own"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance) & (
        (F.col("value") > F.col("own")) | (F.col("a") < F.col("b")))
    return probes.join(table, ["segment", "value"]).where(near).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents that chains of near-equal fingerprints connect.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``text_key`` (XXH64 of the text), ``fingerprint`` (signed 64-bit),
    ``component_id``, the smallest ``doc_id`` of the group, and ``root``, one of
    the group's fingerprints. Documents without words share fingerprint 0 and
    are linked like any other; null ids never name a group unless all its ids
    are null. Where ids are null or shared, only ``root`` tells groups apart.
    """
    marked = written(documents.select(
        F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"),
        fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_distance))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")


def text_key(text: Column) -> Column:
    """Tells texts of one id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays."""
    groups = near_duplicates(documents, shingle_words, max_distance)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"))
    return take_rows(documents, first.select("row.doc_id", "row.text_key"), text_key(F.col("text")))
