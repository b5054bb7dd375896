"""Finds licence texts and phrases in documents by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where the
licence templates have that pair.  A document that holds a template, or a part of
it, has many matches with the same offset between its own word position and the
template's: they lie on one diagonal.  Matches are gathered by diagonal, diagonals a
few words apart are merged, which bridges inserted and missing words, and a span
counts when it covers enough of the template, each place of which counts once.

The templates are a fixed table of a few hundred pairs and are broadcast.  The
places found are combined within each task as the bits of one number, so only these
numbers are shuffled, never words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Label and words of the phrases that must stand in full.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
#: Label and words of the passages of well-known licences, found in part as well.  None
#: has more than 64 pairs of words.
PASSAGES = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy "
        "of the license at",
    ),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license as published by the free software foundation",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ),
]
#: Share of a passage's word pairs that a span must cover.
MIN_COVER = 0.6
#: Diagonals at most this many words apart belong to one span.
MERGE_GAP = 3

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per pair of neighbouring words of each phrase and passage."""
    texts = [(i, label, words, i < len(PHRASES)) for i, (label, words) in enumerate(PHRASES + PASSAGES)]
    values = ", ".join(f"({i}, '{label}', '{words}', {whole})" for i, label, words, whole in texts)
    return spark.sql(
        f"""
        SELECT xxhash64(w, words[at + 1]) AS pair, w AS left_word, words[at + 1] AS right_word,
               template, label, whole, at, size(words) - 1 AS pairs
        FROM (SELECT *, split(text, ' ') AS words FROM VALUES {values} AS t(template, label, text, whole))
        LATERAL VIEW posexplode(words) p AS at, w
        WHERE at + 1 < size(words)
        """
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document (doc_id, text) names or holds, one row each.

    ``n_words`` counts words of letters and digits.  ``n_base``, ``first_word`` and
    ``last_word`` tell how often the phrases of ``PHRASES`` stand in the text and
    where the first and the last begin, from 0; ``base_labels`` are their labels.
    ``labels`` adds those of the passages found, and ``score`` is the largest share
    of a phrase or passage found.  Null and empty texts have no words and no labels;
    repeated rows and ids are judged separately.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _NOT_WORD), "")
    pairs = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
        .select("row", "doc_id", "words", F.posexplode_outer("words").alias("word_at", "word"))
        .select(
            "row",
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "word_at",
            "word",
            F.get("words", F.col("word_at") + 1).alias("next_word"),
        )
        .withColumn("pair", F.xxhash64("word", "next_word"))
    )
    found = pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair", "left")
    same = (F.col("word") == F.col("left_word")) & (F.col("next_word") == F.col("right_word"))
    diagonals = (
        found.withColumn("template", F.when(same, F.col("template")))
        .groupBy(
            "row",
            "doc_id",
            "n_words",
            "template",
            F.when(F.col("template").isNotNull(), F.col("word_at") - F.col("at")).alias("diagonal"),
        )
        .agg(
            F.bit_or(F.expr("shiftleft(1L, at)")).alias("places"),
            F.max("label").alias("label"),
            F.max("pairs").alias("pairs"),
            F.max("whole").alias("whole"),
        )
    )
    ordered = W.partitionBy("row", "template").orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > MERGE_GAP, F.lit(False))
    spans = (
        diagonals.withColumn("starts", (starts | F.col("whole")).cast("int"))
        .withColumn("span", F.sum("starts").over(ordered))
        .groupBy("row", "doc_id", "n_words", "template", "span", "label", "whole")
        .agg(
            (F.bit_count(F.bit_or("places")) / F.max("pairs")).alias("cover"),
            F.min("diagonal").cast("long").alias("start"),
        )
    )
    base = F.col("whole") & (F.col("cover") == 1)
    counts = base | (~F.col("whole") & (F.col("cover") >= MIN_COVER))
    labels = lambda which: F.array_join(
        F.array_sort(F.collect_set(F.when(which, F.col("label")))), ","
    )
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            labels(base).alias("base_labels"),
            labels(counts).alias("labels"),
            F.coalesce(F.max(F.when(counts, F.col("cover"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and passages of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
