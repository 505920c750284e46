"""Find licence mentions and notices in texts by voting on diagonals.

Every pair of neighbouring words is looked up among the pairs of known licence texts. Hits
on one diagonal (position in the document less position in the licence text) belong to one
copy of it. Diagonals close to each other are merged, because a word added or left out
moves the rest of the copy to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import table_path

# Names that always count when their words stand side by side.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Opening words of common notices; a share of NOTICE_SHARE of their word pairs must occur.
NOTICES = [
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files",
        "mit",
    ),
    ("unless required by applicable law or agreed to in writing software distributed under the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl"),
    (
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
        "bsd",
    ),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
]
NOTICE_SHARE = 0.8
SHIFT = 2  # words by which neighbouring diagonals of one copy may differ
# These notices differ from others by a word or two, so their licence's name must occur in full.
NAMES = {"cc-by": "by 4", "cc-by-sa": "by sa 4", "cc-by-nc": "by nc 4"}

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def licence_words(text: Column) -> Column:
    """Words of a text in lower case: runs of ASCII letters, digits and all other scripts."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NO_WORD), lambda w: w != "")


def template_pairs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """All word pairs of the licence texts with their places."""
    rows = []
    for number, (text, label) in enumerate([*phrases, *notices]):
        words, name = text.split(), "" if number < len(phrases) else NAMES.get(label, "")
        for place, (word, following) in enumerate(zip(words, words[1:], strict=False)):
            named = f" {word} {following} " in f" {name} "
            rows.append((number, label, number < len(phrases), len(words) - 1, name.count(" "), place, named, word, following))
    table = spark.createDataFrame(
        rows,
        "template int, label string, phrase boolean, pairs int, names int, place int, named boolean,"
        " word string, following string",
    )
    return table.withColumn("key", F.xxhash64("word", "following"))


def licence_spans(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Spans of licence texts in ``docs`` (doc_id, text): ``doc_id``, ``label``, ``phrase``
    (whether it is one of ``phrases``), ``first_word``, ``last_word`` and ``share``, the part of
    the licence text's word pairs found there."""
    words = docs.select("doc_id", licence_words(F.col("text")).alias("words"))
    pair = F.transform("words", lambda word, i: F.struct(word.alias("one"), F.get("words", i + 1).alias("two")))
    pairs = words.select("doc_id", F.posexplode(pair).alias("at", "pair")).select(
        "doc_id", "at", "pair.one", "pair.two", F.xxhash64("pair.one", "pair.two").alias("key")
    )
    known = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))  # a few hundred rows
    hits = pairs.join(known, "key").where("one = word and two = following")  # no hit by a chance equal hash
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal", "at")
    shift = F.when(F.col("phrase"), 0).otherwise(SHIFT)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > shift, F.lit(True))
    copies = (
        hits.withColumn("diagonal", F.col("at") - F.col("place"))
        .withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(order))
        .groupBy("doc_id", "template", "label", "phrase", "pairs", "names", "copy")
        .agg(
            F.size(F.collect_set("place")).alias("votes"),  # a pair that occurs again adds nothing
            F.size(F.collect_set(F.when(F.col("named"), F.col("place")))).alias("named"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    least = F.when(F.col("phrase"), F.col("pairs")).otherwise(NOTICE_SHARE * F.col("pairs"))
    return copies.where((F.col("votes") >= least) & (F.col("named") == F.col("names"))).selectExpr(
        "doc_id", "label", "phrase", "first first_word", "last + 1 last_word", "votes / pairs share"
    )


def document_licences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licences named or quoted in each document of the whole table.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of exact names alone;
    ``labels`` adds those of notices. ``score`` is the largest share of a licence text found.
    A null text is empty; documents without a licence have no words or labels to show.
    """
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    found = licence_spans(docs)
    name = F.when(F.col("phrase"), F.col("label"))
    start = F.when(F.col("phrase"), F.col("first_word"))
    joined = found.groupBy("doc_id").agg(
        F.count(start).alias("n_base"),
        F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(name)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    sizes = docs.select("doc_id", F.size(licence_words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(joined, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
