"""Session-level helpers: where jobs may write, and run-scoped folders.

Jobs that save results or cut lineage write under the shared folder named by the
session's ``spark.checkpoint.dir`` (or the folder set with ``setCheckpointDir``). That
folder must be reachable from every executor (HDFS, object store, shared volume); a
machine-local temporary folder would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so its own temporary space is shared by them all.
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir to a location every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
