"""Keyed tables: Parquet tables whose rows are replaced by key without rewriting the others.

Each merge writes one new folder with its own rows and a marker for every key it replaces, and then
one commit row.  Readers see committed folders only and take each key's rows from the newest folder
that names the key.  A merge therefore costs as much as its batch, whatever the table holds; one that
dies before its commit changes nothing, and running it again gives the same table.  A table has one
writer at a time.  After a number of merges all batches are folded into one, so a read never opens
more than that many; the older folders are left for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_COMMITS = "version long, batch string, whole boolean, keys array<string>"
# Merges after which the batches are folded into one.
_MERGES = 50
_VERSION, _LIVE = "_version", "_live"


def _commits(spark: SparkSession, path: str) -> list[Row]:
    """Commits since the table was last written whole, oldest first: one small row per merge.

    They lie in a folder named after the first of them, so earlier ones are listed but not read.
    """
    try:
        files = spark.read.schema(_COMMITS).parquet(f"{path}/commits").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    first = max((int(file.rsplit("/", 2)[-2].removeprefix("since=")) for file in files), default=None)
    if first is None:
        return []
    return sorted(spark.read.schema(_COMMITS).parquet(f"{path}/commits/since={first}").collect(), key=lambda row: row.version)


def write_batch(path: str, rows: DataFrame, replaced: DataFrame | None, version: int) -> str:
    """Write a batch that readers don't see yet; returns its name."""
    batch = uuid.uuid4().hex
    stored = rows.withColumn(_LIVE, F.lit(True))
    if replaced is not None:
        stored = stored.unionByName(replaced.distinct().withColumn(_LIVE, F.lit(False)), allowMissingColumns=True)
    stored.withColumn(_VERSION, F.lit(version).cast("long")).write.parquet(f"{path}/batches/{batch}")
    return batch


def _commit(spark: SparkSession, path: str, first: int, version: int, batch: str, whole: bool, keys: list[str]) -> None:
    commit = spark.createDataFrame([(version, batch, whole, keys)], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits/since={first}")


def _next_version(commits: list[Row]) -> int:
    return commits[-1].version + 1 if commits else 1


def write_keyed_table(df: DataFrame, path: str, keys: list[str]) -> None:
    """Make ``df`` the whole content of the table at ``path``."""
    spark = df.sparkSession
    version = _next_version(_commits(spark, path))
    _commit(spark, path, version, version, write_batch(path, df, None, version), True, keys)


def merge_keyed_table(path: str, new_rows: DataFrame, keys: list[str], replaced: DataFrame | None = None) -> None:
    """Replace the stored rows of every key in ``new_rows`` and ``replaced`` by ``new_rows``.

    A key that only ``replaced`` names loses its rows.  A NULL key part is a value of its own.  A
    table that does not exist yet is created.
    """
    spark = new_rows.sparkSession
    commits = _commits(spark, path)
    version = _next_version(commits)
    batch = write_batch(path, new_rows, None if replaced is None else replaced.select(*keys), version)
    _commit(spark, path, commits[0].version if commits else version, version, batch, False, keys)
    if len(commits) + 1 >= _MERGES:
        compact_keyed_table(spark, path)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table."""
    commits = _commits(spark, path)
    if not commits:
        raise ValueError(f"no table was committed at {path}")
    folders = [f"{path}/batches/{row.batch}" for row in commits]
    stored = spark.read.parquet(*folders)
    live = stored.where(_LIVE)
    if len(commits) > 1:
        # Nothing replaces rows of the last folder, so only the earlier ones are compared, and only with keys named after the first.
        keys = commits[0]["keys"]
        newest = (spark.read.parquet(*folders[1:]).groupBy(*[F.col(k).alias(f"_new_{k}") for k in keys])
                  .agg(F.max(_VERSION).alias("_newest")))
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
        earlier = spark.read.schema(stored.schema).parquet(*folders[:-1]).where(_LIVE)
        last = spark.read.schema(stored.schema).parquet(folders[-1]).where(_LIVE)
        live = earlier.join(newest, [*same, F.col("_newest") > F.col(_VERSION)], "left_anti").unionByName(last)
    return live.select([c for c in stored.columns if c not in (_VERSION, _LIVE)])


def compact_keyed_table(spark: SparkSession, path: str) -> None:
    """Write the current rows as one batch, so that later reads need no older one."""
    write_keyed_table(read_keyed_table(spark, path), path, list(_commits(spark, path)[0]["keys"]))
