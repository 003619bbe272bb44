"""Find license notices in texts by diagonal voting.

Every run of three words of a text is looked up among the runs of known
notices. A match at word ``p`` of the text and word ``t`` of a notice votes
for the diagonal ``p - t``, the place where the notice would begin. A whole
notice fills one diagonal; inserted or missing words spread its votes over
neighbouring ones, which are counted together. Matches compare the words
themselves, so a full diagonal is a verified copy.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of letters, digits and other non-ASCII signs.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3


@dataclass(frozen=True)
class Notice:
    """Lower-case words that point to a license; ``exact`` ones count only as a whole."""

    label: str
    text: str
    exact: bool = False


#: Short phrases whose every full occurrence is reported.
PHRASES = (
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
)
#: Opening words of common notices; a copy with small changes counts too.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files to deal in the software without restriction"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                       "license at http www apache org licenses license 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    Notice("gpl-3", "licensed under the gnu general public license version 3"),
    Notice("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                    "published by the free software foundation either version 3 of the license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike"),
)


def lower_ascii(text: Column) -> Column:
    """Lower case in which only A-Z become a-z.

    Other letters change case too but never into ASCII: the Kelvin sign, which
    ``lower`` would turn into a k, is replaced by another non-ASCII letter first.
    """
    return F.lower(F.replace(text, F.lit("K"), F.lit("Å")))


def _runs_of(notices: Iterable[Notice]) -> Column:
    """An array with one entry for each run of words of each notice."""
    rows = []
    for number, notice in enumerate(notices):
        words = notice.text.split()
        for at in range(len(words) - RUN + 1):
            rows.append(F.struct(
                F.lit(number).alias("notice"), F.lit(notice.label).alias("label"), F.lit(notice.exact).alias("exact"),
                F.lit(len(words) - RUN + 1).alias("runs"), F.lit(at).alias("at"),
                *[F.lit(w).alias(f"w{i}") for i, w in enumerate(words[at:at + RUN])]))
    return F.array(*rows)


def scan_licenses(documents: DataFrame, notices: Iterable[Notice] = PHRASES + NOTICES, min_covered: float = 0.8,
                  max_shift: int = 2) -> DataFrame:
    """License notices of every document.

    Reads ``doc_id`` and ``text`` (null counts as empty) and returns one row per
    input row: ``doc_id``, ``n_words``, ``n_phrases`` (places of exact notices),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``phrase_labels``, ``labels`` (sorted arrays; a notice that is not
    exact adds its label if ``min_covered`` of its runs are found within
    ``max_shift`` words of each other's place) and ``score``, the largest share
    found of any notice. Notices have three words or more.
    """
    # The notices are a parameter: a few hundred rows.
    known = documents.sparkSession.range(1).select(F.inline(_runs_of(notices))).withColumn(
        "run_hash", F.xxhash64("w0", "w1", "w2"))
    words = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    places = (words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "words",
                           F.posexplode_outer("words").alias("p", "v0"))
              .withColumn("v1", F.get("words", F.col("p") + 1)).withColumn("v2", F.get("words", F.col("p") + 2)))
    found = places.join(F.broadcast(known), (F.xxhash64("v0", "v1", "v2") == F.col("run_hash")) & (
        F.col("v0") == F.col("w0")) & (F.col("v1") == F.col("w1")) & (F.col("v2") == F.col("w2")), "left")
    # A text's first place stays without a match, so that every row appears in the result.
    document = ["row", "doc_id", "n_words"]
    diagonals = (found.where("notice is not null or p is null or p = 0")
                 .groupBy(*document, "notice", "label", "exact", "runs", (F.col("p") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("ats")))
    near = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(-max_shift, max_shift)
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("ats").over(near)))) / F.col("runs")
    whole = F.col("exact") & (F.size("ats") == F.col("runs"))
    judged = diagonals.select(*document, "label", "diagonal", "exact", F.coalesce(whole, F.lit(False)).alias("whole"),
                              F.when(F.col("exact"), F.size("ats") / F.col("runs")).otherwise(covered).alias("covered"))
    place = F.when(F.col("whole"), F.col("diagonal").cast("long"))
    wide = ~F.col("exact") & (F.col("covered") >= min_covered)
    return judged.groupBy(*document).agg(
        F.count_if("whole").alias("n_phrases"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(F.col("whole") | wide, F.col("label")))).alias("labels"),
        F.coalesce(F.max("covered"), F.lit(0.0)).alias("score")).drop("row")
