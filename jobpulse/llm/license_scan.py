"""Finding licence notices by a positional index of rare template words.

The index holds, for each word of a set of licence templates, where it stands in
each template. Word frequencies over all documents give the words' weights
(inverse document frequency), and only the rarest words of each template are
indexed. Looking up a file's words in it, each posting says where the template
would begin; a place on which several words agree is verified by the template's
mandatory key phrase.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.columns import with_computed
from jobpulse.session import cut_lineage

# Wording of common notices, each with its label and the key phrase it must hold.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "licensed under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation", "general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
]
# Phrases whose every place is reported, with their labels.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

RARE_WORDS = 4  # words of each template that are indexed, the rarest first, and at least MIN_AGREEING of its key phrase
MIN_AGREEING = 2  # of them that must put a template at the same place
NEAR = 20  # words kept on each side of a looked-up word, for the key phrase


def file_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, in lower case."""
    # the only two non-ASCII letters whose lower case has an ASCII letter keep their own
    safe = F.when(F.contains(text, F.lit("\u0130")) | F.contains(text, F.lit("\u212a")), F.translate(text, "\u0130\u212a", "\u00ec\u00ec")).otherwise(text)
    return F.array_remove(F.split(F.lower(F.coalesce(safe, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _postings(spark: SparkSession, weight: dict[str, float]) -> DataFrame:
    """``word, template, label, phrase, offset, weight, whole``: one row for each place of an indexed word.

    Whole phrases to report have no key phrase to verify; all their words must agree.
    """
    rows = []
    for n, (label, template, phrase) in enumerate(TEMPLATES):
        words = template.split()
        by_weight = lambda some: sorted(set(some), key=lambda w: (-weight[w], w))
        rarest = {*by_weight(words)[:RARE_WORDS], *by_weight(phrase.split())[:MIN_AGREEING]}
        indexed = [(i, w) for i, w in enumerate(words) if w in rarest]
        whole = sum(weight[w] for _, w in indexed)
        rows += [(w, n, label, phrase, i, weight[w], whole, MIN_AGREEING) for i, w in indexed]
    for n, (label, phrase) in enumerate(PHRASES, len(TEMPLATES)):
        words = phrase.split()
        rows += [(w, n, label, None, i, weight[w], None, len(words)) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "word string, template int, label string, phrase string, offset int, weight double, whole double, least int")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, n_words, places, template_labels, score``.

    ``places`` has each place of a phrase of ``PHRASES`` (label and word number
    from 0); ``template_labels`` are the labels of verified templates. ``score``
    is the best template's share of agreeing words by weight: 1 for a whole
    notice, 0 for none. Null text counts as empty, and empty text has no word.
    Ids are passed on as they are, null or repeated.
    """
    vocabulary = sorted({w for _, template, _ in TEMPLATES for w in template.split()} | {w for _, phrase in PHRASES for w in phrase.split()})
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    files = with_computed(texts, words=file_words(F.col("body"))).drop("body")

    # document frequency of each template word, over all files
    counted = files.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect("words", F.array(*map(F.lit, vocabulary))))).alias("word"))
    frequency = {r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}  # a row per template word
    weight = {w: math.log((1 + frequency.get("", 0)) / (1 + frequency.get(w, 0))) + 1e-6 for w in vocabulary}
    postings = _postings(docs.sparkSession, weight)
    indexed = [r["word"] for r in postings.select("word").distinct().collect()]

    near = lambda at: F.array_join(F.slice("words", F.greatest(at - NEAR, F.lit(0)) + 1, 2 * NEAR + 1), " ")
    at_words = F.filter(F.transform("words", lambda w, at: F.when(w.isin(indexed), at)), lambda at: at.isNotNull())
    places = F.when(F.arrays_overlap("words", F.array(*map(F.lit, indexed))), at_words).otherwise(F.array().cast("array<int>"))
    looked_up = cut_lineage(
        with_computed(files, n_words=F.size("words").cast("long"), at=places)
        .select("id", "n_words", F.transform("at", lambda at: F.struct(at.alias("at"), F.get("words", at).alias("word"), near(at).alias("near"))).alias("hits"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    placed = (
        looked_up.select("row", F.explode("hits").alias("hit"))
        .select("row", "hit.*")
        .join(F.broadcast(postings), "word")
        .where(F.col("phrase").isNull() | F.contains(F.concat(F.lit(" "), "near", F.lit(" ")), F.concat(F.lit(" "), "phrase", F.lit(" "))))
        .groupBy("row", "template", "label", "whole", "least", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.count(F.lit(1)).alias("agreeing"), F.sum("weight").alias("weight"))
        .where("agreeing >= least")
    )
    is_template = F.col("whole").isNotNull()
    by_file = placed.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(~is_template, F.struct(F.col("start").cast("long").alias("start"), "label")))).alias("places"),
        F.sort_array(F.collect_set(F.when(is_template, F.col("label")))).alias("template_labels"),
        F.least(F.max(F.col("weight") / F.col("whole")), F.lit(1.0)).alias("score"),
    )
    return looked_up.join(by_file, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("places", F.array().cast("array<struct<start:bigint,label:string>>")).alias("places"),
        F.coalesce("template_labels", F.array().cast("array<string>")).alias("template_labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
