"""Access-log streams: parsed rows appended to a table, and running counts per status.

Input is a landing folder that receives Parquet files of raw lines
(log_id, file_name, received_at, value); every new file is read once, edits and
deletions of old files are ignored. Progress lives in a checkpoint location, so a query
stopped and started again with the same checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skein.functions.logs import log_fields, request_hour, status
from skein.sources.versions import read_latest, write_version

LANDING_SCHEMA = "log_id BIGINT, file_name STRING, received_at TIMESTAMP, value STRING"
PARSED_SCHEMA = (
    "log_id BIGINT, host STRING, timestamp STRING, method STRING, endpoint STRING, "
    "protocol STRING, status INT, content_size BIGINT"
)
COUNTS_SCHEMA = "status INT, count BIGINT"
STATE_PARTITIONS = 8  # of streams that count by few keys
HOURLY_SCHEMA = "hour TIMESTAMP, status INT, count BIGINT"


def read_log_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Streaming frame of raw lines from the files arriving in ``landing_dir``.

    ``fmt="parquet"``: files of (log_id, file_name, received_at, value) rows.
    ``fmt="text"``: plain log files, one line per row; ``file_name`` is the file the line
    came from and ``log_id`` is NULL, since text files carry no line ids."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(LANDING_SCHEMA).parquet(landing_dir)
    if fmt == "text":
        lines = reader.text(landing_dir)
        return lines.select(
            F.lit(None).cast("bigint").alias("log_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("timestamp").alias("received_at"),
            "value",
        )
    raise ValueError(f"unknown landing format {fmt!r}; expected 'parquet' or 'text'")


def stream_access_log(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append every arriving line, parsed, to the Parquet table ``output_dir``.

    The file sink commits each micro-batch together with the checkpoint, so rows are
    written exactly once across restarts. Late lines are kept: there is no watermark."""
    lines = read_log_stream(spark, landing_dir, max_files_per_trigger, fmt)
    keep = ["log_id"] if fmt == "parquet" else ["file_name"]
    parsed = lines.select(*keep, *log_fields("value"))
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    return trigger(writer, available_now, processing_time).start()


def trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    """Run at an interval, or once over what has arrived, or else as fast as lines come until
    stopped."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer


def stream_status_counts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    sink: str = "versions",
    query_name: str | None = None,
) -> StreamingQuery:
    """Running count of lines per HTTP status since the query began (NULL status is its
    own group), republished in full after every trigger.

    The state store keeps one row per distinct status, at most a thousand codes and
    NULL. With ``sink="versions"`` each trigger's complete result is committed as a new
    version under ``output_dir`` and :func:`read_status_counts` returns the newest;
    ``"memory"`` (an in-memory table named ``query_name``) and ``"console"`` suit
    interactive use."""
    lines = read_log_stream(spark, landing_dir, max_files_per_trigger, fmt)
    counts = lines.select(status("value").alias("status")).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    return publish_complete(counts, output_dir, checkpoint_dir, sink, query_name, available_now, processing_time)


def stream_hourly_status_counts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Running count of lines per UTC hour in the line and HTTP status, republished in full after
    every trigger; :func:`read_hourly_counts` returns the newest.

    There is no watermark, so a line counts in its own hour however late it comes. The state keeps
    one row per hour and status."""
    lines = read_log_stream(spark, landing_dir, fmt=fmt)
    keys = lines.select(request_hour("value").alias("hour"), status("value").alias("status"))
    counts = keys.groupBy("hour", "status").agg(F.count(F.lit(1)).alias("count"))
    return publish_complete(counts, output_dir, checkpoint_dir, available_now=available_now, processing_time=processing_time)


@contextlib.contextmanager
def _few_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in ``STATE_PARTITIONS`` partitions. A stream takes over the
    session's settings as it starts; one that goes on from its checkpoint keeps the number that it began with."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, min(int(usual), STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def publish_complete(
    counts: DataFrame,
    output_dir: str | None,
    checkpoint_dir: str,
    sink: str = "versions",
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a complete-mode query that republishes the whole aggregate, of few keys, at each trigger."""
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if sink == "versions":

        def publish(batch: DataFrame, batch_id: int) -> None:
            write_version(batch.coalesce(1), output_dir, batch_id)

        writer = writer.foreachBatch(publish)
    elif sink in ("memory", "console"):
        writer = writer.format(sink)
    else:
        raise ValueError(f"unknown sink {sink!r}; expected 'versions', 'memory' or 'console'")
    with _few_partitions(counts.sparkSession):
        return trigger(writer, available_now, processing_time).start()


def read_status_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest published complete counts."""
    return read_latest(spark, output_dir, COUNTS_SCHEMA)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest published counts per hour and status."""
    return read_latest(spark, output_dir, HOURLY_SCHEMA)


def read_parsed_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """The table written by :func:`stream_access_log` (only committed batches)."""
    return spark.read.schema(PARSED_SCHEMA).parquet(output_dir)
