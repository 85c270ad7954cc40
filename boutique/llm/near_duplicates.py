"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document is the set of its distinct word shingles.  Two small collections of sub-keys, each made
of a few MinHash values, stand for it; every pair of one sub-key from either collection is the key
of one hash table.  Sixteen sub-keys a side give 256 tables for the hashing work of 32.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.tables import connected_components, read, stored
from boutique.llm.words import hash_words, mix, shingles, text_blocks, text_bytes

SIDE_KEYS = 16
HASHES_PER_KEY = 4
# Of 128 one-bit hashes, so many may differ between a table's first document and another one in it.
# Texts of similarity 0.85 differ in about 10; texts that share one passage in about 50.
MAX_DIFFERENT_BITS = 32
# A cluster with more shingles than this is compared in pairs of blocks, each in a task of its own.
BLOCK_SHINGLES = 1_000_000

_HASHES = 2 * SIDE_KEYS * HASHES_PER_KEY
_MULTIPLIERS = np.random.RandomState(6).randint(1, 2**62, _HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SUBKEY_SALTS = mix(np.arange(1, 2 * SIDE_KEYS + 1, dtype=np.uint64))
_SKETCH = "doc_id long, n_shingles long, set_1 long, set_2 long, bits_1 long, bits_2 long, sub_a array<long>, sub_b array<long>"


def _sketch(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sub-keys and 128 one-bit hashes of one non-empty shingle set."""
    lowest = np.full(_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(elements), 4096):
        part = elements[None, start : start + 4096] * _MULTIPLIERS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    lowest = mix(lowest)
    keys = _SUBKEY_SALTS.copy()
    for column in lowest.reshape(-1, HASHES_PER_KEY).T:
        keys = mix(keys + column)
    return keys.view(np.int64), np.packbits((lowest & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            rows = []
            for first, end in text_blocks(texts):
                hashes, at = hash_words(texts[first:end], lower=True)
                for low, high in zip(at[:-1], at[1:], strict=True):
                    elements = np.unique(shingles(hashes[low:high], width))
                    if len(elements):
                        keys, bits = _sketch(elements)
                        sums = np.array([elements.sum(), mix(elements + np.uint64(1)).sum()], dtype=np.uint64).view(np.int64)
                        rows.append((len(elements), *sums.tolist(), *bits.tolist(), keys[:SIDE_KEYS], keys[SIDE_KEYS:]))
                    else:
                        rows.append((0, None, None, None, None, None, None))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 7
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
            names = ["n_shingles", "set_1", "set_2", "bits_1", "bits_2", "sub_a", "sub_b"]
            arrays = [pa.array(list(values), kind) for values, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *names])

    return run


def _candidate_links(sketches: DataFrame) -> DataFrame:
    """Links from each document to the first one of every hash table that it shares with others."""
    sides = sketches.select("doc_id", F.explode("sub_a").alias("sub"), F.lit(True).alias("left")).unionByName(
        sketches.select("doc_id", F.explode("sub_b").alias("sub"), F.lit(False).alias("left"))
    )
    shared = sides.groupBy("sub").count().where("count > 1").select("sub")
    met = (
        sides.join(shared, "sub", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("left"), F.col("sub"))).alias("sub_a"),
            F.collect_list(F.when(~F.col("left"), F.col("sub"))).alias("sub_b"),
        )
        .where("size(sub_a) > 0 AND size(sub_b) > 0")
        .join(sketches.select("doc_id", "bits_1", "bits_2"), "doc_id")
    )
    tables = stored(
        met.withColumn("sub_a", F.explode("sub_a"))
        .withColumn("sub_b", F.explode("sub_b"))
        .select(F.xxhash64("sub_a", "sub_b").alias("key"), "doc_id", "bits_1", "bits_2")
    )
    first = (
        tables.groupBy("key")
        .agg(F.min(F.struct("doc_id", "bits_1", "bits_2")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    different = F.bit_count(F.col("bits_1").bitwiseXOR(F.col("first.bits_1"))) + F.bit_count(
        F.col("bits_2").bitwiseXOR(F.col("first.bits_2"))
    )
    return (
        tables.join(first, "key")
        .where((different <= MAX_DIFFERENT_BITS) & (F.col("doc_id") != F.col("first.doc_id")))
        .select(F.col("doc_id").alias("u"), F.col("first.doc_id").alias("v"))
        .distinct()
    )


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of one set that stands for all those linked to it, directly or in a chain.

    Sets are linked if 100 * |intersection| >= percent * |union|.  The set whose elements are the most
    common is compared with all others; then each set not linked to it is.  Two sets that are both
    linked to the first need no comparison, so the result is that of comparing all pairs.
    """
    sizes = np.array([len(x) for x in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(element, kind="stable")]
    counts = np.bincount(element)
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(sets))

    def linked_to(i: int) -> np.ndarray:
        own = element[at[i] : at[i + 1]]
        lengths = counts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(owners[places], minlength=len(sets))
        return np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))

    centre = int(np.argmax(np.add.reduceat(counts[element], at[:-1]) / sizes))
    root[linked_to(centre)] = centre
    for i in np.flatnonzero(root != centre):
        roots = np.unique(root[linked_to(i)])
        root[np.isin(root, roots)] = roots[0]
    return root


def _confirmed_links(documents: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links, confirmed on full sets, that join the documents of each candidate cluster."""
    sizes = clusters.groupBy("component_id").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        clusters.join(sizes, "component_id")
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("id").alias("doc_id"),
            "component_id",
            F.least("own", "other").alias("block_1"),
            F.greatest("own", "other").alias("block_2"),
        )
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        texts = [text_bytes(text) for text in group["text"]]
        hashes, at = hash_words(texts, lower=True)
        sets = [np.unique(shingles(hashes[low:high], width)) for low, high in zip(at[:-1], at[1:], strict=True)]
        ids = group["doc_id"].to_numpy()
        linked = pd.DataFrame({"u": ids, "v": ids[linked_sets(sets, percent)]})
        return linked[linked["u"] != linked["v"]]

    return (
        documents.join(dealt, "doc_id")
        .groupBy("component_id", "block_1", "block_2")
        .applyInPandas(links, "u long, v long")
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent` / 100.

    Takes `doc_id` (long) and `text`; other columns are ignored.  A-Z is lower-cased, a word is a run
    without ASCII white space, and a document with fewer than `width` words is one shingle.  Returns
    one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id reachable over
    links, its own included) and `kept` (true for that smallest one).  A document without words, or
    without an id, is linked to nothing and kept.  Rows that repeat an id should carry the same text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketch_batches(width), _SKETCH))
    same_set = ["set_1", "set_2", "n_shingles"]
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    firsts = stored(filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    clusters = stored(
        connected_components(_candidate_links(firsts)).join(
            firsts.select(F.col("doc_id").alias("id"), "n_shingles"), "id"
        )
    )
    links = _confirmed_links(texts.where("doc_id IS NOT NULL"), clusters, width, percent)
    components = connected_components(links).withColumnRenamed("id", "first_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id", "doc_id"))
    return (
        sketches.join(classes, same_set, "left")
        .join(components, "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(read(spark, folder, "documents"), width=3, percent=85)
