"""From raw documents to packed training sequences, one written table per stage.

``run`` applies ``STAGES`` to the ``documents`` table of a folder. Each stage
is written as Parquet in the shared folder and read again by the next, so a
lost executor costs at most part of one stage. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costgrid.llm import exact_dedup, language, mixing, packing, simhash
from costgrid.llm.tokens import default_tokenizer
from costgrid.sources.interim import written

# Only texts that two languages compress almost equally well are turned away.
MIN_LANGUAGE_MARGIN = 0.002


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language compression tells apart; without any labelled text to learn from, keep all."""
    dictionaries = language.learn_dictionaries(docs)
    if not dictionaries:
        return docs
    found = language.identify_language(F.col("text"), dictionaries, MIN_LANGUAGE_MARGIN)
    return docs.where(found["accepted"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_one_per_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal fingerprints."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their shares; a copy is a row like any other."""
    return mixing.mix_sources(docs.select("doc_id", "source", "text", F.struct("*").alias("row"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the mixture with their token ids, sequence and offset."""
    return packing.pack_pieces(packing.encode_pieces(docs, default_tokenizer()))


STAGES = [
    ("language", drop_unknown_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
