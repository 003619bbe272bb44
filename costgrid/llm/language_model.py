"""Score documents by language models learned from the corpus itself.

Word counts over all training documents give a plain frequency score. A gated
recurrent model adds context: it learns from every training document once.
Each task trains a copy on its documents and the copies' weights are averaged,
so no task or driver sees more than its part.

Most words of a text are among a bounded number of frequent ones, which travel
to every task. The counts of all rarer words are joined, however many exist.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costgrid.llm.gated_model import END, GatedModel
from costgrid.sources.interim import written

_END_WORD = b""  # closes every document; no word is empty
_COUNTED = 500_000  # different words a task counts before it passes them on
_SCORED = ("doc_id long, held_out boolean, row long, n_tokens long, n_known long, known_log double, "
           "other_log double, n_other long, model_log double, rare_words array<binary>")
_SCORED_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("row", pa.int64()), ("n_tokens", pa.int64()),
    ("n_known", pa.int64()), ("known_log", pa.float64()), ("other_log", pa.float64()), ("n_other", pa.int64()),
    ("model_log", pa.float64()), ("rare_words", pa.list_(pa.binary()))])
_SCORED_AT_ONCE = 4096


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end of the document."""
    return [*(text or "").encode().lower().split(), _END_WORD]


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each token occurs in ``text``: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) >= _COUNTED:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray, int]:
    """At most about ``most`` words, the end of a document first and then by frequency, with their counts; and
    the count from which on all words are among them."""
    # Counts in steps of a twelfth of a power of two: a few hundred rows however large the corpus.
    sizes = (counts.groupBy(F.floor(F.log2("n") * 12).alias("step"))
             .agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect())
    total, least = 0, 1 << 62
    for size in sizes:
        total += size["words"]
        if total > most:
            break
        least = size["n"]
    rows = counts.where((F.col("n") >= least) | (F.col("word") == F.lit(_END_WORD))).collect()
    rows.sort(key=lambda r: (bytes(r["word"]) != _END_WORD, -r["n"], bytes(r["word"])))
    words = [bytes(r["word"]) for r in rows]
    if words[:1] != [_END_WORD]:
        return [_END_WORD, *words], np.array([0, *[r["n"] for r in rows]]), least
    return words, np.array([r["n"] for r in rows]), least


def train_model(documents: DataFrame, words: list[bytes], model: GatedModel, share: float = 1.0,
                rounds: int = 2) -> GatedModel:
    """Train ``model`` on ``share`` of the documents, each in one of the ``rounds``.

    In a round every task trains a copy on its documents; the copies are averaged.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    ends = [int(share * (1 << 30) * number / rounds) for number in range(rounds + 1)]
    context = documents.sparkSession.sparkContext
    vocabulary = context.broadcast(b"\n".join(words[:model.words]))
    for number in range(rounds):
        start = context.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            ids = {word: i for i, word in enumerate(vocabulary.value.split(b"\n"))}
            own, seen = GatedModel.__new__(GatedModel), 0
            own.__dict__.update(start.value.__dict__, weights={k: v.copy() for k, v in start.value.weights.items()})
            for batch in batches:
                texts = [np.fromiter(map(ids.get, tokens(t.as_py()), repeat(own.words)), np.int64) for t in batch.column(0)]
                if texts:
                    text = np.concatenate(texts)
                    own.train(text)
                    seen += len(text)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(seen)]), pa.array([own.vector()], pa.list_(pa.float32()))], names=["seen", "weights"])

        drawn = (place >= ends[number]) & (place < ends[number + 1])
        copies = documents.where(drawn).select("text").mapInArrow(train, "seen double, weights array<float>")
        mean = (copies.select("seen", F.posexplode("weights")).groupBy("pos")
                .agg((F.sum(F.col("seen") * F.col("col")) / F.sum("seen")).alias("mean")).toPandas())
        if len(mean):
            model.load(mean.sort_values("pos")["mean"].to_numpy())
    return model


def score_documents(documents: DataFrame, frequent: int = 200_000, modelled: int = 2048, share: float = 1.0,
                    rounds: int = 2) -> DataFrame:
    """Log10 probability of every whole text under both models.

    Reads ``doc_id``, ``text`` (null counts as empty) and ``held_out``; rows
    where that is true are scored but not learned from, null counts as false.
    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (with
    the end), ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (add-one frequencies) and ``score`` (the recurrent model).
    The recurrent model learns from ``share`` of the other rows, by default from
    all, in ``rounds`` parts. It tells ``modelled`` words apart; others share one class
    and there have their add-one frequency. Without training texts every token
    has probability one in ``base_score``.
    """
    context = documents.sparkSession.sparkContext
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    training = documents.where("not held_out")
    counts = written(word_counts(training), "word-counts")
    words, frequencies, least = frequent_words(counts, frequent)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = frequencies[:modelled]
    model = train_model(training, words, GatedModel(head, total - int(head.sum())), share, rounds)
    others = total - int(head.sum()) + distinct - int(np.count_nonzero(head)) + 1
    shared = context.broadcast((b"\n".join(words), frequencies, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, frequencies, model = shared.value
        ids = {word: i for i, word in enumerate(listed.split(b"\n"))}
        rare, logs, known = len(ids), np.append(np.log10(frequencies + 1.0), 0.0), np.append(frequencies > 0, False)
        for batch in batches:
            for at in range(0, batch.num_rows, _SCORED_AT_ONCE):
                part = batch.slice(at, _SCORED_AT_ONCE)
                rows, texts = [], []
                for text in part.column(3):
                    text = tokens(text.as_py())
                    numbers = np.fromiter(map(ids.get, text, repeat(rare)), np.int64, len(text))
                    other = numbers >= model.words
                    found = logs[numbers]
                    unlisted = [text[i] for i in np.flatnonzero(numbers == rare)]
                    rows.append((len(text), int(known[numbers].sum()), found.sum(), found[other].sum(), int(other.sum()),
                                 unlisted))
                    texts.append(np.minimum(numbers, model.words))
                *columns, unlisted = zip(*rows)
                columns += [model.log_likelihoods(texts) / math.log(10), unlisted]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], *[pa.array(c, f.type) for c, f in zip(columns, list(_SCORED_ARROW)[3:])]],
                    schema=_SCORED_ARROW)

    scored = written(documents.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text")
                     .mapInArrow(score, _SCORED), "scored-documents")
    rare = (scored.select("row", F.explode("rare_words").alias("word"))
            .join(counts.where(F.col("n") < least), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"),
                                F.count("n").alias("rare_known")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") + rare_log - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("model_log") + F.col("other_log") + rare_log - F.col("n_other") * math.log10(others)).alias("score"))
