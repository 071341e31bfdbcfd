"""Daily summaries of a raw access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.logs import FIELDS, log_fields, request_time

# The size after the status, also where a quoted referrer and agent follow it.
BYTES_PATTERN = r"\"\s\d{3}\s(\d+)(?:\s|\z)"


def without_second_deliveries(lines: DataFrame, suffix: str = ".1") -> DataFrame:
    """Log lines but for those of files delivered again: a ``file_name`` that ends in ``suffix``
    while the name without it occurs too."""
    names = lines.select("file_name").distinct()
    first = names.select(F.concat("file_name", F.lit(suffix)).alias("file_name"))
    return lines.join(names.join(first, "file_name", "left_semi"), "file_name", "left_anti")


def daily_traffic(lines: DataFrame) -> DataFrame:
    """One row for each UTC day with requests: their number, the different hosts, the bytes sent, the
    server errors and the endpoint asked for most (the first of equals) with its requests.

    Lines without a real date and time are left out. Requests are counted per day and host and per day
    and endpoint in one pass, so that a busy day spreads over many tasks before its few rows meet."""
    fields = dict(zip(FIELDS, log_fields("value")))
    day = F.date_from_unix_date(F.floor(F.unix_timestamp(request_time("value")) / 86400).cast("int"))
    size = F.coalesce(F.regexp_extract("value", BYTES_PATTERN, 1).try_cast("bigint"), F.lit(0))
    parsed = lines.select(day.alias("day"), *[fields[c] for c in ("host", "endpoint", "status")], size.alias("size")).where("day IS NOT NULL")
    day, host, endpoint = F.col("day"), F.col("host"), F.col("endpoint")
    counted = parsed.groupingSets([[day, host], [day, endpoint]], day, host, endpoint).agg(
        F.grouping("endpoint").alias("_by_host"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("size").alias("_size"),
        F.count_if(F.col("status").between(500, 599)).alias("_errors"),
    )
    by_host = F.col("_by_host") == 1
    rows = F.col("_rows")
    top = F.min(F.when(~by_host & (endpoint != ""), F.struct((-rows).alias("less"), endpoint.alias("endpoint"))))
    days = counted.groupBy("day").agg(
        F.sum(F.when(by_host, rows)).alias("requests"),
        F.count_if(by_host & (host != "")).alias("hosts"),
        F.sum(F.when(by_host, F.col("_size"))).alias("bytes"),
        F.sum(F.when(by_host, F.col("_errors"))).alias("server_errors"),
        top.alias("_top"),
    )
    return days.select(
        "day", "requests", "hosts", "bytes", "server_errors",
        F.col("_top.endpoint").alias("top_endpoint"), F.coalesce(-F.col("_top.less"), F.lit(0)).alias("top_requests"),
    )
