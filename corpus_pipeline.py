"""From raw documents to packed training sequences, one stored table after another.

Each stage takes the documents that the one before kept.  All but the last return documents with
their own columns; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.languages import UNDETERMINED, identify_languages
from boutique.llm.mixing import labelled_domains, mixing_rates
from boutique.llm.near_duplicates import near_duplicates
from boutique.llm.packing import pack_documents, public_tokenizer
from boutique.llm.quality import judge_quality
from boutique.llm.tables import read
from boutique.session import run_folder


def _row_key() -> Column:
    """A key of id and text, which rows without an id and different texts under one id have too.

    Only rows that repeat both share a key, and they are the same document.
    """
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _by_key(docs: DataFrame) -> DataFrame:
    """Row keys, as `doc_id`, and texts."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Labels of the documents, with row keys as `doc_id`."""
    keys = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key")).distinct()
    labels = read(spark, sf_dir, "labels").withColumn("doc_id", F.col("doc_id").cast("long"))
    return labels.join(keys, "doc_id").drop("doc_id").withColumnRenamed("row_key", "doc_id")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row key isn't among the rejected ones."""
    keys = rejected.select(F.col("doc_id").alias("rejected_key"))
    return docs.join(keys, _row_key() == keys["rejected_key"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, judge_quality(_by_key(docs), _labels(spark, docs, sf_dir)).where(~F.col("kept")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents are labelled with."""
    languages = identify_languages(_by_key(docs), docs, public_tokenizer("piece_bpe_32k.model"))
    return _without(docs, languages.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < 0.5)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = near_duplicates(_by_key(docs)).select(F.col("doc_id").alias("row_key"), "component_id")
    ids = docs.select(_row_key().alias("row_key"), F.col("doc_id").cast("long").alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))
    kept = groups.distinct().join(ids, "row_key").groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return docs.join(kept, _row_key() == kept["row_key"], "left_semi").dropDuplicates(["doc_id", "text"])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that good, poor and toxic text have their target shares."""
    rates = mixing_rates(_by_key(docs), labelled_domains(_labels(spark, docs, sf_dir)))
    return _without(docs, rates.where(~F.col("used")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return pack_documents(docs, public_tokenizer())


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("mixing to target weights", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored in the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
