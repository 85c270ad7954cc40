"""Find licence notices in text by an exact set-similarity join of text blocks with templates.

Blocks are overlapping stretches of a document's words.  A block matches a template if it holds at
least a given share of the template's distinct words.  Words are ordered by how many documents hold
them, rarest first, so a match must share one of the template's first few words; the number of
words and their positions in that order exclude most other pairs before any sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.tables import read


class Template(NamedTuple):
    """A licence label with words that stand for it; a `phrase` counts only where its words follow each other."""

    label: str
    text: str
    phrase: bool = False


TEMPLATES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"),
    Template("cc-by-sa", "licensed under the creative commons attribution sharealike license"),
    Template("cc-by-nc", "licensed under the creative commons attribution noncommercial license"),
    Template("cc0", "released into the public domain under cc0"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)
MIN_CONTAINMENT = 0.9
# Blocks begin every STRIDE words and are twice as long, so each template's words fit in one.
STRIDE = 32
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def licence_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and characters outside ASCII."""
    # lower() also folds letters outside ASCII, which neither splits words nor makes one a template's word.
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NO_WORD), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def find_licences(documents: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """Licence labels of every document.

    Takes `doc_id` and `text`; other columns are ignored.  Returns `doc_id`, `n_words`, `n_base`
    (places of the templates that are phrases), `first_word` and `last_word` (the first and last such
    place, words counted from 0, or null), `base_labels` and `labels` (sorted, joined by commas, empty
    if none; the second also has the labels of the other templates) and `score` (the highest share of
    a found template's words, 0 if none).  A missing text has no words.  Rows with equal id and text
    are reported once.  Templates have at most 32 words.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
        licence_words(F.col("text").cast("string")).alias("words"),
    )
    vocabulary = sorted({word for template in templates for word in template.text.split()})
    counted = texts.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word")).groupBy("word").count()
    frequency = {row["word"]: row["count"] for row in counted.collect()}
    ordered = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))

    postings, prefixes = [], set()
    for number, template in enumerate(templates):
        own = [word for word in ordered if word in template.text.split()]
        needed = len(own) if template.phrase else math.ceil(threshold * len(own) - 1e-9)
        for place, word in enumerate(own[: len(own) - needed + 1]):
            prefixes.add(word)
            postings.append((word, number, place, own, needed, template.label, template.text.split() if template.phrase else None))
    postings = documents.sparkSession.createDataFrame(
        postings, "word string, template int, place int, own array<string>, needed int, label string, phrase array<string>"
    )
    prefix = _strings([word for word in ordered if word in prefixes])

    stretches = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("words") - 1) / STRIDE).cast("int")),
        lambda i: F.struct((i * STRIDE).alias("start"), F.slice(F.col("words"), i * STRIDE + 1, 2 * STRIDE).alias("words")),
    )
    with_prefix = F.when(F.arrays_overlap("words", prefix), F.filter(stretches, lambda block: F.arrays_overlap(block["words"], prefix)))
    blocks = texts.select("doc_id", "text_key", F.size("words").alias("n_words"), F.explode_outer(with_prefix).alias("block")).select(
        "doc_id", "text_key", "n_words", "block", F.array_intersect(_strings(ordered), F.col("block.words")).alias("known")
    )
    candidates = blocks.withColumn("word", F.explode_outer(F.array_intersect("known", prefix)))
    place_in_block = F.array_position("known", F.col("word")) - 1
    most_in_common = F.least(F.size("own") - F.col("place"), F.size("known") - place_in_block)
    joined = candidates.join(F.broadcast(postings), "word", "left").withColumn(
        "possible",
        (F.size("known") >= F.col("needed"))
        & (most_in_common >= F.col("needed"))
        # Of several shared words, the rarest one stands for the pair.
        & (F.element_at(F.array_intersect("own", "known"), 1) == F.col("word")),
    )
    common = F.when(F.col("possible"), F.size(F.array_intersect("own", "known")))
    starts = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(STRIDE), F.size("block.words")) - 1),
        lambda i: F.slice(F.col("block.words"), i + 1, F.size("phrase")) == F.col("phrase"),
    )
    places = F.when(common >= F.col("needed"), F.transform(F.when(F.col("phrase").isNotNull(), starts), lambda i: i + F.col("block.start")))
    checked = joined.select("doc_id", "text_key", "n_words", "label", "own", "needed", "phrase", common.alias("common"), places.alias("places"))
    found = (F.col("common") >= F.col("needed")) & (F.col("phrase").isNull() | (F.size("places") > 0))
    base = found & F.col("phrase").isNotNull()
    # A place is counted once for each phrase that stands there.
    stands = F.transform("places", lambda i: F.struct(i.alias("at"), F.col("label").alias("label"), F.size("phrase").alias("size")))
    grouped = checked.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list(F.when(base, stands)))).alias("places"),
        F.array_sort(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("common") / F.size("own"))), F.lit(0.0)).alias("score"),
    )
    return grouped.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places")["at"].cast("long").alias("first_word"),
        F.array_max("places")["at"].cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_licences(read(spark, folder, "documents"))
