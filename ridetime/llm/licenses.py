"""License mentions and notices in documents, by diagonal voting.

Every pair of neighbouring words of every document is joined by its hash to the
places where it stands in license templates. Each hit votes for a diagonal
(document place minus template place): an unchanged template puts all its votes
on one diagonal, an edited one spreads them over neighbours, which are merged.
A merged span counts by the different template places it hits, so repeated words
do not stand in for missing ones.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.sources.tables import read_table

#: A word: ASCII letters and digits, and every other character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short mentions, which must stand word for word: phrase, label.
PHRASES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

#: First sentences of common license notices, which may be edited: text, label.
#: Each has at most 64 word pairs, one bit for each.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance", "apache"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("this work is licensed under a creative commons attribution license", "cc-by"),
]

#: Share of a notice's word pairs that must be found.
LEAST_COVERAGE = 0.7
#: Inserted or missing words between merged diagonals.
MERGED_GAP = 3


def _pairs(words: str) -> str:
    return f"transform({words}, (word, i) -> xxhash64(word, get({words}, i + 1)))"


def template_places(spark: SparkSession) -> DataFrame:
    """(pair, template, label, exact, template_at, pairs) of every word pair
    of every template; its size is fixed by the two lists above."""
    rows = [(i, text, label, i < len(PHRASES)) for i, (text, label) in enumerate(PHRASES + NOTICES)]
    templates = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    return (
        templates.withColumn("words", F.split("text", " "))
        .select("template", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(F.expr(_pairs("words"))).alias("template_at", "pair"))
        .where("template_at < pairs")
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License labels of every row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the short phrases), first_word
    and last_word (least and greatest start of one, counted in words; null
    without any), base_labels, labels (with those of notices; both distinct,
    sorted and joined by commas, '' for none) and score (largest share of a
    template that was found, 0 to 1). Null and empty texts have no words and
    no labels. Repeated rows stay separate. Further columns are ignored.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
    pairs = (
        documents.select("doc_id", F.monotonically_increasing_id().alias("document"), words.alias("words"))
        .select("doc_id", "document", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(F.expr(_pairs("words"))).alias("at", "pair"))
    )
    votes = (
        pairs.join(F.broadcast(template_places(documents.sparkSession)), "pair", "left")
        .groupBy("document", "doc_id", "n_words", "template", "label", "exact", "pairs", (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.expr("bit_or(shiftleft(1L, template_at))").alias("hit"))
    )
    neighbours = Window.partitionBy("document", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(neighbours) > F.when(F.col("exact"), 0).otherwise(MERGED_GAP)
    spans = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(neighbours))
        .groupBy("document", "doc_id", "n_words", "template", "label", "exact", "pairs", "span")
        .agg(F.min("diagonal").cast("long").alias("start"), (F.bit_count(F.bit_or("hit")) / F.col("pairs")).alias("coverage"))
    )
    phrase = F.col("exact") & (F.col("coverage") == 1)
    notice = ~F.col("exact") & (F.col("coverage") >= LEAST_COVERAGE)

    def joined(found: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(found, F.col("label")))), ",")

    return (
        spans.groupBy("document", "doc_id", "n_words")
        .agg(
            F.count_if(phrase).alias("n_base"),
            F.min(F.when(phrase, F.col("start"))).alias("first_word"),
            F.max(F.when(phrase, F.col("start"))).alias("last_word"),
            joined(phrase).alias("base_labels"),
            joined(phrase | notice).alias("labels"),
            F.coalesce(F.max(F.when(phrase | notice, F.col("coverage"))), F.lit(0.0)).alias("score"),
        )
        .drop("document")
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document of the folder."""
    return scan_licenses(read_table(spark, tables, "documents"))
