"""Versioned results that are safe to rewrite after a stop.

A version is written to its own ``version=<n>/attempt=<id>`` folder and only then
recorded in the ``commits`` table beside it. Readers follow the commits table, so a
write cut short (a lost driver, a stopped stream) is never read, and redoing it never
touches files already written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version BIGINT, path STRING"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` under ``root`` and commit it; returns the folder."""
    path = f"{root}/version={version}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return _commit(df.sparkSession, root, version, path)


def write_version_tables(tables: dict[str, DataFrame], root: str, version: int, compression: str = "snappy") -> str:
    """Write several tables as one version, each in a folder of its name, and commit them together."""
    path = f"{root}/version={version}/attempt={uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}", compression=compression)
    return _commit(df.sparkSession, root, version, path)


def _commit(spark: SparkSession, root: str, version: int, path: str) -> str:
    entry = spark.createDataFrame([(version, path)], COMMIT_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return path


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of every committed version, ascending. A version that was committed again after a stop
    counts once."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
        return {r["version"]: r["path"] for r in commits.groupBy("version").agg(F.min("path").alias("path")).orderBy("version").collect()}
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, folder) of the newest committed version, or None before the first."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
        row = commits.orderBy(F.col("version").desc()).limit(1).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if row is None else (int(row["version"]), row["path"])


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version; an empty frame with ``schema`` before the first."""
    latest = latest_version(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1])
