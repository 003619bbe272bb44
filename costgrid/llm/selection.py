"""Pick single rows of a document table by what a deduplication step decided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def take_rows(documents: DataFrame, chosen: DataFrame, text_key: Column) -> DataFrame:
    """One whole row of ``documents`` for each row of ``chosen`` (``doc_id``, ``text_key``).

    A row is found by its id together with ``text_key``, an expression over its
    text, so rows that share an id but not a text stay apart. Of rows that
    repeat both, one is returned.
    """
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
    # Whole rows travel as one column, so their names cannot clash with those used here.
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text_key.alias("text_key"))
    found = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_key")),
                      "left_semi")
    repeats = Window.partitionBy("doc_id", "text_key").orderBy("text_key")
    return found.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("row.*")
