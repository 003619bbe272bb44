"""The operators applied to whole tables of a folder, one function per query.

Each takes a session and a folder with ``documents.parquet`` and
``embeddings.parquet`` and returns one row per document, piece or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costgrid.llm import (
    bpe, exact_dedup, language, language_model, licenses, line_dedup, mixing, packing, simhash, token_files, topk)
from costgrid.llm.tokens import default_tokenizer
from costgrid.sources.interim import new_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.encode_pieces(_documents(spark, folder), default_tokenizer())
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                             F.crc32("token_ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned on two thirds of them."""
    documents = _documents(spark, folder).select(
        "doc_id", "text", "lang", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"))
    dictionaries = language.learn_dictionaries(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", language.identify_language(F.col("text"), dictionaries).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list the documents read back from them."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), default_tokenizer(), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources mixed by the square root of their sizes."""
    return mixing.mix_sources(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return topk.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(_documents(spark, folder)).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without passages of several lines that it already contains."""
    return line_dedup.drop_repeated_passages(_documents(spark, folder))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned on six sevenths of them."""
    documents = _documents(spark, folder).select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    return language_model.score_documents(documents)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = default_tokenizer()
    decoded = bpe.decode_texts(bpe.encode_texts(_documents(spark, folder), path), path)
    return decoded.select(
        "doc_id", F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
