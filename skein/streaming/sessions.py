"""Visits of each host in the access log, kept up to date over a stream.

A visit is a run of one host's requests with no more than ``IDLE_SECONDS`` between neighbours. Lines may be
late by ``LATE_SECONDS``, so a visit stays open until no line that still counts can reach it. Only open
visits are read again; closed ones are written once.

Each micro-batch first folds a host's lines by half hours. The lines of one half hour always belong to
one visit, so a host that sends a third of all lines brings a few rows a day to the merge, not
millions. Every batch commits its closed and open visits and the lines it set aside as one version. A
batch that is run again after a stop starts from the version before it and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.logs import HOST_PATTERN, request_time
from skein.sources.versions import committed_versions, write_version_tables
from skein.streaming.logs import LANDING_SCHEMA, read_log_stream, trigger

IDLE_SECONDS = 30 * 60
LATE_SECONDS = 24 * 60 * 60
SESSION_SCHEMA = "host STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT"


def timed_requests(lines: DataFrame) -> DataFrame:
    """``lines`` with ``host``, ``time`` (Unix seconds) and ``counts``: whether a line has both, and its time is
    neither after its arrival nor more than ``LATE_SECONDS`` before it."""
    time = request_time("value")
    late = F.unix_micros("received_at") - F.unix_micros(time)
    timed = lines.select("*", F.regexp_extract("value", HOST_PATTERN, 1).alias("host"), F.unix_seconds(time).alias("time"), late.alias("_late"))
    counts = (F.col("host") != "") & F.col("_late").between(0, LATE_SECONDS * 1_000_000)
    return timed.withColumn("counts", F.coalesce(counts, F.lit(False))).drop("_late")


def fold_requests(requests: DataFrame) -> DataFrame:
    """(host, first, last, requests) for each host and half hour with requests (``host``, ``time``)."""
    return requests.groupBy("host", F.floor(F.col("time") / IDLE_SECONDS).alias("_bin")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("requests")
    ).drop("_bin")


def merge_visits(parts: DataFrame) -> DataFrame:
    """Join parts of visits (``host``, ``first``, ``last``, ``requests``) that lie no more than
    ``IDLE_SECONDS`` apart."""
    before = Window.partitionBy("host").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("_new", F.coalesce((F.col("first") - reached > IDLE_SECONDS).cast("int"), F.lit(0)))
    numbered = starts.withColumn("_visit", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("host", "_visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests")
    ).drop("_visit")


def as_sessions(visits: DataFrame) -> DataFrame:
    """Visits with their ends as timestamps."""
    return visits.select("host", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end"), "requests")


def request_sessions(lines: DataFrame) -> DataFrame:
    """(host, session_start, session_end, requests) of all visits in a table of raw ``lines``
    (``received_at``, ``value``)."""
    return as_sessions(merge_visits(fold_requests(timed_requests(lines).where("counts"))))


def stream_sessions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the visits under ``output_dir`` up to date with the lines that arrive in ``landing_dir``, in order
    of ``received_at`` from one batch to the next. :func:`read_sessions` returns them, and
    :func:`read_set_aside` the lines that don't count."""

    def extend(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = [path for version, path in committed_versions(session, output_dir).items() if version < batch_id]
        lines = timed_requests(batch).persist()
        parts = fold_requests(lines.where("counts"))
        if earlier:
            parts = parts.unionByName(session.read.parquet(f"{earlier[-1]}/open"))
        latest = lines.agg(F.unix_seconds(F.max("received_at"))).first()[0]
        visits = merge_visits(parts).persist()
        reachable = F.col("last") >= F.lit((latest or 0) - LATE_SECONDS - IDLE_SECONDS)
        tables = {"open": visits.where(reachable), "closed": visits.where(~reachable), "set_aside": lines.where("NOT counts").drop("host", "time", "counts")}
        write_version_tables(tables, output_dir, batch_id)
        visits.unpersist()
        lines.unpersist()

    lines = read_log_stream(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(extend).option("checkpointLocation", checkpoint_dir)
    return trigger(writer, available_now, processing_time).start()


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All visits so far, open ones included."""
    paths = list(committed_versions(spark, output_dir).values())
    if not paths:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return as_sessions(spark.read.parquet(*[f"{p}/closed" for p in paths], f"{paths[-1]}/open"))


def read_set_aside(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines without a host or a believable time, as they arrived."""
    paths = [f"{p}/set_aside" for p in committed_versions(spark, output_dir).values()]
    return spark.read.schema(LANDING_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LANDING_SCHEMA)
