"""Steps that several text operators share: cut lineage in the shared folder, link groups, apply Arrow functions."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.session import run_folder, shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table `table` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the session's shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as a Parquet table in a new shared folder, so that columns can be read alone."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def fitted_in_task(sample: DataFrame, fit: Callable[[Iterator[dict]], Any]) -> Any:
    """What `fit` makes of the rows of a bounded sample, in a task, so that the Spark driver holds the model only.

    The rows come in the order of their columns, whichever task read them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(row for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(*sample.columns)
    found = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else fit(iter(()))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    `edges` has long columns `u` and `v`.  Each round hangs every node's larger neighbours, then
    its smaller ones, on its smallest neighbour, until only stars are left; the number of rounds
    grows with the logarithm of the longest chain.  Returns `id` and `component_id`.
    """
    links = stored(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        moved = hung.join(lowest, "u")
        links = stored(
            moved.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(lowest.select("u", F.col("low").alias("v")))
            .distinct()
        )
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        state = found
