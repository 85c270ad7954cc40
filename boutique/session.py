"""Session settings and the shared working folder.

Jobs that store tables, checkpoints or exports need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; it is
read from the session, never invented.  Only a local session without that
setting (a laptop or a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library relies on: adaptive execution re-plans joins from measured
# sizes, splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "boutique", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (command-line use)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local session without one gets a new temporary folder, which is also
    set as its checkpoint folder.  A cluster session without one is an error: a folder
    on one machine would be invisible to the executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    current = sc.getCheckpointDir()
    if folder:
        if current is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if current:
        # setCheckpointDir adds a unique child folder; its parent is the shared folder.
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="boutique-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    base = shared_folder(spark)
    return f"{base}/{name}/run-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str) -> str:
    """The stable folder under the shared folder where job ``name`` keeps its tables."""
    return f"{shared_folder(spark)}/{name}"
