"""Remove passages that other documents already contain.

A text is cut into chunks of lines where a hash rolled over two neighbouring
lines meets a condition. Boundaries therefore depend on the lines around them
alone, and a shared passage is cut alike wherever it stands. Of chunks that
repeat anywhere in the corpus, the one in the smallest document id stays.

One cut misses short passages: their first and last chunks reach into the lines
around them. Every text is therefore cut several times with different hashes,
and a line goes if any of its chunks repeats an earlier one.

Longer passages are not left to the cuts. From every line on, and up to every
line, the shortest run of lines with enough words is a chunk as well. Any shared
passage with that many words consists of such runs, so it goes wherever it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costgrid.sources.interim import written

_ROW = ["doc_id", "text_key"]


def _place(start: Column, end: Column) -> Column:
    """Lines ``start`` (from 0) to ``end`` (exclusive) as one number, by which Spark can hash places."""
    return F.shiftleft(start.cast("long"), 32) + end


def _start(place: Column) -> Column:
    return F.shiftright(place, 32).cast("int")


def _end(place: Column) -> Column:
    return place.bitwiseAND(0xFFFFFFFF).cast("int")


def _part(values: Column, first: Column, last: Column) -> Column:
    """The values from one place (from 0) to another, backwards if that comes first.

    ``slice`` copies the whole array each time it is used on every element.
    """
    return F.transform(F.sequence(first, last), lambda i: F.get(values, i))


def chunk_places(hashes: Column, lines_per_chunk: int = 3, cuts: int = 6) -> Column:
    """Where the chunks of a text lie, given the hashes of its lines.

    An array of places (see ``_place``), each once. In each of the ``cuts`` a chunk ends where the hash of the cut's number, a line
    and the one before it is a multiple of ``lines_per_chunk``, its usual length.
    """
    last = F.size(hashes)

    def ends(cut: int) -> Column:
        return F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (
            (i > 1) & (F.pmod(F.xxhash64(F.lit(cut), F.get(hashes, i - 2), F.get(hashes, i - 1)),
                              F.lit(lines_per_chunk)) == 0)))

    def places(of_cut: Column) -> Column:
        return F.transform(of_cut, lambda end, i: _place(F.coalesce(F.get(of_cut, i - 1), F.lit(0)), end))

    return F.array_distinct(F.flatten(F.transform(F.array(*[ends(cut) for cut in range(cuts)]), places)))


def worded_lines(lines: Column) -> Column:
    """The lines that have words: ``at``, counted from 0, and ``words``, how many."""
    return F.filter(F.transform(lines, lambda line, i: F.struct(
        i.alias("at"), F.regexp_count(line, F.lit(r"\S+")).alias("words"))), lambda line: line["words"] > 0)


def run_places(worded: Column, passage_words: int = 50) -> Column:
    """Where the shortest runs of lines with over ``passage_words`` words lie, from and up to each of ``worded_lines``.

    An array like that of ``chunk_places``. A run can be a single line.
    """
    most = passage_words + 1  # lines that a run can have, as each has a word

    def other_end(first: Column, last: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("at"), F.lit(0).alias("words"))
        return F.aggregate(_part(worded, first, last), nothing, lambda run, line: F.when(
            run["words"] > passage_words, run).otherwise(
            F.struct(line["at"].alias("at"), (run["words"] + line["words"]).alias("words"))),
            lambda run: F.when(run["words"] > passage_words, run["at"]))

    onward = F.transform(worded, lambda line, i: _place(
        line["at"], other_end(i, F.least(i + most, F.size(worded)) - 1) + 1))
    back = F.transform(worded, lambda line, i: _place(other_end(i, F.greatest(i - most + 1, F.lit(0))), line["at"] + 1))
    return F.filter(F.array_union(onward, back), lambda place: place.isNotNull())


def drop_repeated_passages(documents: DataFrame, lines_per_chunk: int = 3, cuts: int = 6,
                           passage_words: int = 50) -> DataFrame:
    """``documents`` without passages that an earlier document or place has.

    These are all runs of whole lines with over ``passage_words`` words, and
    chunks of two or more lines with fewer.

    Reads ``doc_id`` and ``text``; all other columns stay as they are. ``text``
    loses the repeated chunks and ``removed_lines`` says how many lines that
    were (a column of that name is replaced). Chunks are compared byte by byte,
    and every removed line still stands in an earlier place. More ``cuts`` find
    more of the short passages. Single lines with fewer words stay, a null text
    stays null, and repeated rows count as one document, so they lose nothing to
    each other.
    """
    documents = documents.drop("removed_lines")
    text_key, lines = F.xxhash64("text"), F.split("text", "\n")
    chunks = written(
        documents.where("text is not null")
        .select("doc_id", text_key.alias("text_key"), F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
                worded_lines(lines).alias("worded"))
        .select(*_ROW, "hashes", F.array_union(
            F.filter(chunk_places(F.col("hashes"), lines_per_chunk, cuts), lambda p: _end(p) - _start(p) > 1),
            run_places(F.col("worded"), passage_words)).alias("places"))
        .select(*_ROW, F.explode(F.transform("places", lambda p: F.struct(
            _start(p).alias("start"), _end(p).alias("end"),
            F.xxhash64(_part(F.col("hashes"), _start(p), _end(p) - 1)).alias("digest")))).alias("chunk"))
        .select(*_ROW, "chunk.*"),
        "chunks")
    place = F.struct(*_ROW, "start", "end")
    # The lists below grow with the corpus. Merge joins keep one plan at every size, and adaptive
    # execution still splits their hot keys.
    repeated = written(
        chunks.groupBy("digest").agg(F.min(F.xxhash64(place)).alias("first"), F.max(F.xxhash64(place)).alias("last"))
        .where("first != last").select("digest"), "repeated-digests")
    suspects = (chunks.join(repeated.hint("merge"), "digest", "left_semi")
                .groupBy(*_ROW).agg(F.collect_set(F.struct("start", "end", "digest")).alias("places"))
                .withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"}))
    texts = documents.select("doc_id", text_key.alias("text_key"), "text")
    copies = written(
        texts.join(suspects.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (
            F.col("text_key") == F.col("_text_key")))
        .select(*_ROW, lines.alias("lines"), F.explode("places").alias("place"))
        .select(*_ROW, "place.*", F.array_join(F.slice(
            "lines", F.col("place.start") + 1, F.col("place.end") - F.col("place.start")), "\n").alias("chunk")),
        "repeated-chunks")
    by_text = copies.groupBy("digest", "chunk").agg(F.min(place).alias("first"))
    firsts = written(by_text.groupBy("digest").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("texts")), "first-chunks")
    # Chunks of equal digests are nearly always equal. Those that are need not be sent along with their text again.
    later = copies.drop("chunk").join(firsts.where("texts = 1").hint("merge"), "digest").drop("texts")
    unequal = firsts.where("texts > 1").select("digest")
    if not unequal.isEmpty():
        later = later.unionByName(copies.join(unequal, "digest", "left_semi").join(
            by_text.join(unequal, "digest", "left_semi").hint("merge"), ["digest", "chunk"]).drop("chunk"))
    surplus = written(
        later.where(place != F.col("first"))
        .select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"),
                F.explode(F.sequence("start", F.col("end") - 1)).alias("line"))
        .groupBy("_doc_id", "_text_key").agg(F.collect_set("line").alias("_surplus")), "surplus-lines")

    marked = documents.join(surplus.hint("merge"), documents["doc_id"].eqNullSafe(surplus["_doc_id"]) & (
        text_key == surplus["_text_key"]), "left")
    lines = F.split(documents["text"], "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), surplus["_surplus"]),
                       lambda i: F.get(lines, i))
    cleaned = F.when(surplus["_surplus"].isNull(), documents["text"]).otherwise(F.array_join(kept, "\n"))
    return marked.select(
        *[cleaned.alias(c) if c == "text" else documents[c] for c in documents.columns],
        F.coalesce(F.when(surplus["_surplus"].isNotNull(), F.size(surplus["_surplus"])), F.lit(0)).alias("removed_lines"))
