"""Batch parsing and daily summaries of the ``access_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.functions.logs import parse_access_log
from skein.operators.traffic import daily_traffic, without_second_deliveries
from skein.runtime import table

PARSE_ACCESS_LOG_SQL = r"""
SELECT log_id,
       regexp_extract(value, '^([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]', 1) AS host,
       regexp_extract(value, '\[([0-9]{2}/[A-Za-z0-9_]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1) AS timestamp,
       regexp_extract(value, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 1) AS method,
       regexp_extract(value, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 2) AS endpoint,
       regexp_extract(value, '"([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]([^ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]*([^ \t\n\x0B\f\r]*)"', 3) AS protocol,
       TRY_CAST(nullif(regexp_extract(value, '[ \t\n\x0B\f\r]([0-9]{3})[ \t\n\x0B\f\r]', 1), '') AS INTEGER) AS status,
       TRY_CAST(nullif(regexp_extract(value, '[ \t\n\x0B\f\r]([0-9]+)$', 1), '') AS BIGINT) AS content_size
FROM access_log
"""
DAILY_TRAFFIC_REPORT_SQL = rf"""
WITH parsed AS ({PARSE_ACCESS_LOG_SQL}), kept AS (
  SELECT CAST(timezone('UTC', try_strptime(p.timestamp, '%d/%b/%Y:%H:%M:%S %z')) AS DATE) AS day, p.host, p.endpoint, p.status,
         coalesce(TRY_CAST(nullif(regexp_extract(l.value, '"[ \t\n\f\r][0-9]{{3}}[ \t\n\f\r]([0-9]+)([ \t\n\f\r]|$)', 1), '') AS BIGINT), 0) AS size
  FROM access_log l JOIN parsed p USING (log_id)
  WHERE NOT (l.file_name LIKE '%.1' AND left(l.file_name, -2) IN (SELECT file_name FROM access_log))
), days AS (
  SELECT day, count(*) AS requests, count(DISTINCT nullif(host, '')) AS hosts, CAST(sum(size) AS BIGINT) AS bytes,
         count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
  FROM kept WHERE day IS NOT NULL GROUP BY day
), top AS (
  SELECT day, endpoint, count(*) AS n FROM kept WHERE endpoint <> '' GROUP BY day, endpoint
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, endpoint) = 1
)
SELECT day, requests, hosts, bytes, server_errors, top.endpoint AS top_endpoint, coalesce(top.n, 0) AS top_requests FROM days LEFT JOIN top USING (day)
"""


def parse_access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_access_log(table(spark, tables_dir, "access_log"))


def daily_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, hosts, bytes, errors and busiest endpoint of each day, every file counted once."""
    return daily_traffic(without_second_deliveries(table(spark, tables_dir, "access_log")))
