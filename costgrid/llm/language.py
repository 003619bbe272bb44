"""Language identification by compression.

For every language a raw zstandard dictionary is filled with excerpts of
labelled texts. A text is compressed with each dictionary; its language is the
one whose dictionary makes it smallest. When the runner-up is nearly as small
the answer is marked as not accepted. Only letters count: case, digits and
punctuation say little about a language and are dropped first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_EXCERPT = 256  # characters taken from one labelled text
_BLOCK = 1024  # bytes compressed at a time: the dictionary counts in every part of a long text
_FILLER = b" " * 48  # ends each block; without it zstandard stores the shortest texts uncompressed


def words_only(text: Column) -> Column:
    """The lower-case words of a text, without digits and punctuation."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def learn_dictionaries(labelled: DataFrame, dictionary_bytes: int = 1 << 16, total_bytes: int = 1 << 24) -> dict[str, bytes]:
    """A dictionary for each language, from excerpts of a bounded random sample of its texts.

    Reads ``doc_id``, ``text`` and ``lang``; rows without text or language are
    left out. Every language gets at most ``dictionary_bytes``, and less where there
    are so many that they would exceed ``total_bytes`` together. Excerpts start anywhere
    in a text and are drawn by id and text, so null or shared ids do no harm; repeated
    rows count once. The languages come in order of frequency.
    """
    labelled = labelled.where("text is not null and lang is not null").select(
        "doc_id", "lang", words_only(F.col("text")).alias("text"))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return {}
    dictionary_bytes = max(_EXCERPT, min(dictionary_bytes, total_bytes // len(counts)))
    wanted = 2 * dictionary_bytes // _EXCERPT
    rates = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, wanted / row["count"]))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64(F.lit("start"), "doc_id", "text"), F.greatest(F.length("text") - _EXCERPT, F.lit(1))) + 1
    excerpts = (labelled.where(drawn < rates[F.col("lang")])
                .select("lang", F.col("text").substr(start.cast("int"), F.lit(_EXCERPT)).alias("excerpt"),
                        F.xxhash64("doc_id", "text").alias("place")).distinct()
                .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "excerpt"))).alias("excerpts")))
    found = {row["lang"]: " ".join(e["excerpt"] for e in row["excerpts"]) for row in excerpts.collect()}
    return {row["lang"]: found.get(row["lang"], "").encode()[:dictionary_bytes] for row in counts}


def _compressors(dictionaries: Mapping[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries.values():
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, level=level, write_content_size=False))
    return made


def identify_language(text: Column, dictionaries: Mapping[str, bytes], min_margin: float = 0.0, level: int = 6) -> Column:
    """A struct of ``language``, ``score`` and ``accepted`` for a whole text.

    ``score`` is the share by which the best language's compressed size lies
    below the runner-up's, 0 to 1. The answer is accepted if that is at least
    ``min_margin``. A null text, one without a letter, or an empty set of
    dictionaries gives ``und``, score 0, not accepted. Ties go to the language
    that comes first in ``dictionaries``.
    """
    names = list(dictionaries)

    @F.pandas_udf("language string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = [c.compress for c in _compressors(dictionaries, level)]
        for texts in batches:
            rows = []
            for text in texts:
                if text is None or not names:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                data = text.encode()
                blocks = [data[at:at + _BLOCK] + _FILLER for at in range(0, len(data), _BLOCK)]
                sizes = [sum([len(c(block)) for block in blocks]) for c in compress]
                best = min(sizes)
                others = sorted(sizes)[1:2] or [2 * best]
                score = 1 - best / others[0]
                rows.append((names[sizes.index(best)], score, score >= min_margin))
            yield pd.DataFrame(rows, columns=["language", "score", "accepted"])

    return identify(F.when(text.rlike(r"\p{L}"), words_only(text)))
