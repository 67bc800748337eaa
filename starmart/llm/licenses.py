"""License notices in texts, found by diagonal voting.

Every text is cut into rolling word pairs, whose hashes are joined to the positions they have in
the known phrases and notices. Matches of one notice lie on a diagonal: the position in the
text minus the position in the notice is constant. Votes are summed per diagonal, diagonals
shifted by a few inserted or missing words are merged, and a span counts if enough of the notice
stands there. A place of the notice has one vote in a span, so repeating a few of its words does
not make a notice. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that must stand word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Characteristic sentences of license notices, and the labels they give.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution": "cc",
}
# Pairs of two such words stand in every text and say nothing about a license.
COMMON = ("a", "and", "any", "at", "by", "for", "in", "is", "it", "may", "not", "of", "on", "or",
          "that", "the", "this", "to", "under", "with", "you")
# Diagonals this many words apart belong to one copy of a notice, of which this share must match.
SHIFT, LEAST_SHARE = 3, 0.6
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters, digits and any characters beyond ASCII."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _pairs(words: Column) -> Column:
    """Each word with the one after it, preceded by an element that stands for the whole text."""
    padded = F.concat(F.array(F.lit("")), words)
    return F.arrays_zip(padded.alias("first"), words.alias("second"))


def known_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of all phrases and notices with their hashes: a fixed table of about a
    hundred rows. Its row with the hash 0 stands for a text as such."""
    entries = [F.struct(F.lit(text).alias("notice"), F.lit(label).alias("label"),
                        F.lit(exact).alias("exact"))
               for exact, known in ((True, PHRASES), (False, NOTICES))
               for text, label in known.items()]
    listed = spark.range(1).select(F.inline(F.array(*entries)))
    words = F.split("notice", " ")
    pairs = listed.select("notice", "label", "exact", F.posexplode(F.arrays_zip(
        words.alias("first"), F.slice(words, 2, F.size(words)).alias("second")))).select(
        "notice", "label", "exact", F.col("pos").alias("at"), "col.*")
    telling = pairs.where(F.col("second").isNotNull() & ~(
        F.col("first").isin(*COMMON) & F.col("second").isin(*COMMON)))
    sizes = telling.groupBy("notice").agg(F.count(F.lit(1)).alias("n_pairs"))
    whole = telling.join(F.broadcast(sizes), "notice").select(
        F.xxhash64("first", "second").alias("hash"), "notice", "label", "exact", "n_pairs", "at",
        F.col("first").alias("known_first"), F.col("second").alias("known_second"))
    text = spark.range(1).select(F.lit(0).cast("long").alias("hash"), *[
        F.lit(None).cast(whole.schema[c].dataType).alias(c) for c in whole.columns[1:]])
    return whole.union(text)


def find_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every row of ``docs`` (``doc_id, text``).

    Returns per row ``doc_id, n_words``; ``n_base, first_word, last_word, base_labels`` for the
    places where a phrase stands word for word; ``labels`` with those of notices added; and
    ``score``, the largest share of a phrase or notice found. A null or empty text has no words,
    no labels and the score 0; repeated rows are scanned each on its own.
    """
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        words_of(F.col("text")).alias("words"))
    paired = split.select("row", "doc_id", F.size("words").alias("n_words"),
                          _pairs(F.col("words")).alias("pairs"))
    pairs = paired.select("row", "doc_id", "n_words", F.posexplode("pairs")).select(
        "row", "doc_id", "n_words", (F.col("pos") - 1).alias("start"),
        "col.first", "col.second")
    hashed = pairs.withColumn("hash", F.when(F.col("start") < 0, F.lit(0)).otherwise(
        F.xxhash64("first", "second")))
    verified = F.col("notice").isNull() | (
        (F.col("first") == F.col("known_first")) & (F.col("second") == F.col("known_second")))
    hits = hashed.join(F.broadcast(known_pairs(docs.sparkSession)), "hash").where(verified)
    document = ["row", "doc_id", "n_words"]
    diagonals = hits.groupBy(*document, "notice", "label", "exact", "n_pairs",
                             (F.col("start") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "at")).alias("places"),
        F.min("start").alias("start"))
    beside = Window.partitionBy("row", "notice").orderBy("diagonal")
    exact = F.col("exact")
    apart = exact | (F.col("diagonal") - F.lag("diagonal").over(beside) > SHIFT)
    numbered = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("apart").over(beside))
    spans = numbered.groupBy(*document, "notice", "label", "exact", "n_pairs", "span").agg(
        F.bit_count(F.bit_or("places")).alias("votes"), F.min("start").alias("start"))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("n_pairs"))
    phrase = exact & (F.col("votes") == F.col("n_pairs"))
    found = phrase | (~exact & (share >= LEAST_SHARE))
    place = F.when(phrase, F.col("start").cast("long"))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(
        F.when(which, F.col("label")))), ",")
    return spans.groupBy(*document).agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"),
        F.max(place).alias("last_word"), joined(phrase).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word",
        "last_word", "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in all ``documents`` of ``source_dir``."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
