"""Streaming jobs: Structured Streaming queries over folders of raw Parquet files.

Each job reads its source with the declared raw schema, keeps its aggregate state in the
checkpointed state store, and after every micro-batch merges the changed rows into a
keyed table (``boutique.sources.keyed``).  A merge replaces rows by key, so a
micro-batch re-executed after a restart leaves the table as it was: restarting from the
checkpoint neither loses nor double-counts a row.  No watermark is set, so no row is
dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boutique.sources.raw import RAW_SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_raw_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the raw Parquet files dropped into ``folder``, oldest first."""
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than in executor memory,
    unless the session already chose a state store.  Takes effect for queries started afterwards
    with a new checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything it found, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
