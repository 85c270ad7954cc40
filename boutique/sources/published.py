"""Sets of tables that are published together: readers see those of one run, never of two.

Each run writes its tables to a folder of its own and then one small file that names the folder.  That file
appears all at once, and readers follow the newest one, so a run that stops part-way changes nothing for
them.  Earlier folders stay for readers that still use them.  A set has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

_RELEASES = "version long, run string, tables array<string>"


def _newest_release(spark: SparkSession, path: str) -> Row | None:
    try:
        releases = spark.read.schema(_RELEASES).parquet(f"{path}/releases")
        return releases.orderBy("version", ascending=False).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write all tables and make them visible together at ``path``; returns the stored tables."""
    newest = _newest_release(spark, path)
    run = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(f"{path}/runs/{run}/{name}")
    release = spark.createDataFrame([(newest.version + 1 if newest else 1, run, list(tables))], _RELEASES)
    release.coalesce(1).write.mode("append").parquet(f"{path}/releases")
    return {name: spark.read.parquet(f"{path}/runs/{run}/{name}") for name in tables}


def published_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables that were last published at ``path``, all from one run; none if nothing was."""
    newest = _newest_release(spark, path)
    return {name: spark.read.parquet(f"{path}/runs/{newest.run}/{name}") for name in newest.tables} if newest else {}
