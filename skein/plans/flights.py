"""Flight report jobs over the ``flights`` table.

Each ranked summary is a filter pushed into the Parquet scan, a grouped count with
partial aggregation, and a top-10 merged from per-partition top-10s. The whole report
computes all six summaries from one scan with grouping sets, then saves each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import delays
from skein.operators import flights as ops
from skein.operators.ranking import top_k
from skein.runtime import ensure_checkpoint_dir, run_folder, table
from skein.sources.sinks import write_text

# Reference SQL (DuckDB) over a view named after each table, used to test the jobs.
TOP_DEPARTURE_AIRPORTS_SQL = """
SELECT origin, count(*) AS total_departures FROM flights WHERE year >= 2000
GROUP BY origin ORDER BY total_departures DESC, origin LIMIT 10
"""
TOP_DELAY_AIRPORTS_SQL = """
SELECT origin, count(*) AS cnt FROM flights WHERE year >= 2000 AND dep_delay >= 15
GROUP BY origin ORDER BY cnt DESC, origin LIMIT 10
"""
FLIGHTS_NEAR_CANCELLATIONS_SQL = """
WITH f AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS TIMESTAMP) + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) AS departure
  FROM flights WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
), c AS (SELECT origin, departure AS gone, count(*) AS n FROM f WHERE cancelled = 1 GROUP BY ALL),
d AS (SELECT DISTINCT origin, departure FROM f WHERE cancelled = 0),
near AS (
  SELECT d.origin, d.departure, sum(c.n)::BIGINT AS cancellations, min(abs(date_diff('minute', gone, departure)))::INTEGER AS nearest_minutes
  FROM d JOIN c ON c.origin = d.origin AND gone BETWEEN departure - INTERVAL 60 MINUTE AND departure + INTERVAL 60 MINUTE GROUP BY ALL
)
SELECT carrier, flight_num, origin, dest, departure, dep_delay, cancellations, nearest_minutes
FROM f JOIN near USING (origin, departure) WHERE cancelled = 0
"""
TOP_LONG_DELAY_AIRPORTS_SQL = """
SELECT origin, count(*) AS total_delays FROM flights WHERE year >= 2000 AND dep_delay > 60
GROUP BY origin ORDER BY total_delays DESC, origin LIMIT 10
"""
TOP_CANCELLATION_AIRPORTS_SQL = """
SELECT origin, count(*) AS total_cancellations FROM flights WHERE year >= 2000 AND cancelled = 1
GROUP BY origin ORDER BY total_cancellations DESC, origin LIMIT 10
"""
CANCELLATIONS_BY_QUARTER_SQL = """
SELECT quarter, count(*) AS total_cancellations FROM flights WHERE cancelled = 1
GROUP BY quarter ORDER BY total_cancellations DESC, quarter LIMIT 10
"""
TOP_ROUTES_SQL = """
SELECT origin, dest, count(*) AS total_flights FROM flights WHERE year >= 2000
GROUP BY origin, dest ORDER BY total_flights DESC, origin, dest LIMIT 10
"""
FLIGHT_REPORT_SQL = """
WITH r AS (
  SELECT 'top_departures' AS report, origin, NULL::VARCHAR AS dest, NULL::INTEGER AS quarter, count(*) AS total
  FROM flights WHERE year >= 2000 GROUP BY origin
  UNION ALL
  SELECT 'top_short_delays', origin, NULL, NULL, count(*) FROM flights
  WHERE year >= 2000 AND dep_delay >= 15 GROUP BY origin
  UNION ALL
  SELECT 'top_long_delays', origin, NULL, NULL, count(*) FROM flights
  WHERE year >= 2000 AND dep_delay > 60 GROUP BY origin
  UNION ALL
  SELECT 'top_cancellations', origin, NULL, NULL, count(*) FROM flights
  WHERE year >= 2000 AND cancelled = 1 GROUP BY origin
  UNION ALL
  SELECT 'rank_quarter_cancellations', NULL, NULL, quarter, count(*) FROM flights
  WHERE cancelled = 1 GROUP BY quarter
  UNION ALL
  SELECT 'popular_flights', origin, dest, NULL, count(*) FROM flights
  WHERE year >= 2000 GROUP BY origin, dest
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report ORDER BY total DESC, origin, dest, quarter) AS rank
  FROM r
)
SELECT report, CAST(rank AS INTEGER) AS rank, origin, dest, quarter, total FROM ranked WHERE rank <= 10
"""

# The six summaries as Spark SQL over the ``flights`` view: one scan, one shuffle.
REPORT_COUNTS_SPARK_SQL = """
SELECT origin, dest, quarter,
       grouping(origin) = 0 AS by_origin, grouping(dest) = 0 AS by_dest, grouping(quarter) = 0 AS by_quarter,
       count_if(year >= {since}) AS departures,
       count_if(year >= {since} AND dep_delay >= {short_delay}) AS short_delays,
       count_if(year >= {since} AND dep_delay > {long_delay}) AS long_delays,
       count_if(year >= {since} AND cancelled = 1) AS cancellations,
       count_if(cancelled = 1) AS all_cancellations
FROM flights
GROUP BY GROUPING SETS ((origin), (quarter), (origin, dest))
"""

REPORTS = (
    # name, count column, key columns
    ("top_departures", "departures", ("origin",)),
    ("top_short_delays", "short_delays", ("origin",)),
    ("top_long_delays", "long_delays", ("origin",)),
    ("top_cancellations", "cancellations", ("origin",)),
    ("rank_quarter_cancellations", "all_cancellations", ("quarter",)),
    ("popular_flights", "departures", ("origin", "dest")),
)


def flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "flights")


def top_departure_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_departure_airports(flights_table(spark, tables_dir))


def top_delay_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_delay_airports(flights_table(spark, tables_dir))


def top_long_delay_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_long_delay_airports(flights_table(spark, tables_dir))


def top_cancellation_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_cancellation_airports(flights_table(spark, tables_dir))


def cancellations_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cancellations_by_quarter(flights_table(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_routes(flights_table(spark, tables_dir))


def run_flight_report(
    spark: SparkSession,
    flights_path: str,
    out_dir: str,
    since_year: int = 2000,
    short_delay: int = 15,
    long_delay: int = 60,
    k: int = 10,
) -> DataFrame:
    """Read flights from Parquet, expose them as the ``flights`` view, compute the six
    ranked summaries and save each as comma-separated text in ``out_dir/<report>``
    (failing if a folder exists). Returns (report, rank, origin, dest, quarter, total)."""
    ensure_checkpoint_dir(spark)
    spark.read.parquet(flights_path).createOrReplaceTempView("flights")
    counts = spark.sql(
        REPORT_COUNTS_SPARK_SQL.format(since=int(since_year), short_delay=int(short_delay), long_delay=int(long_delay))
    )
    # The aggregate is tiny next to the table; fixing it once serves all six reports.
    counts = counts.checkpoint()
    results = []
    for name, total, keys in REPORTS:
        grouped_by = F.lit(True)
        for key in ("origin", "dest", "quarter"):
            flag = F.col(f"by_{key}")
            grouped_by = grouped_by & (flag if key in keys else ~flag)
        rows = counts.where(grouped_by & (F.col(total) > 0)).select(*keys, F.col(total).alias("total"))
        order = [F.col("total").desc(), *[F.col(c).asc() for c in keys]]
        best = top_k(rows, order, k, rank="rank")
        write_text(best.select(*keys, "total"), f"{out_dir}/{name}")
        results.append(
            best.select(
                F.lit(name).alias("report"),
                "rank",
                (F.col("origin") if "origin" in keys else F.lit(None).cast("string")).alias("origin"),
                (F.col("dest") if "dest" in keys else F.lit(None).cast("string")).alias("dest"),
                (F.col("quarter") if "quarter" in keys else F.lit(None).cast("int")).alias("quarter"),
                F.col("total").cast("bigint").alias("total"),
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def flight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_flight_report(spark, f"{tables_dir.rstrip('/')}/flights.parquet", run_folder(spark, "flight_report"))


def flights_near_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures within an hour of a cancelled flight at the same airport."""
    return ops.flights_near_cancellations(table(spark, tables_dir, "flights"))


def run_delay_forecast(spark: SparkSession, flights: DataFrame, out_dir: str, last_year: int = 2006) -> DataFrame:
    """Learn arrival delays from the years up to ``last_year`` and forecast the later ones. Saves the fitted ``model``,
    the ``forecast`` and its ``errors`` in the new folder ``out_dir``; returns the forecast. Without flights on either
    side there is nothing to learn or to check, and the result is empty."""
    columns = ["carrier", "flight_num", "origin", "dest", "year", "month", "dep_delay", "arr_delay"]
    flights = flights.select(*columns, "distance")
    past, later = flights.where(F.col("year") <= last_year), flights.where(F.col("year") > last_year)
    mean = past.where("dep_delay IS NOT NULL").agg(F.avg("arr_delay")).first()[0]
    if mean is None:
        return later.limit(0).select(*columns, F.lit(0.0).alias("predicted"))
    model = delays.train_delay_model(past)
    model.save(f"{out_dir}/model")
    delays.forecast_delays(model, later).select(*columns, "predicted").write.parquet(f"{out_dir}/forecast")
    forecast = spark.read.parquet(f"{out_dir}/forecast")
    delays.forecast_errors(forecast, mean).write.parquet(f"{out_dir}/errors")
    return forecast


def arrival_delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays from 2007 on as the flights of earlier years foretell them."""
    return run_delay_forecast(spark, flights_table(spark, tables_dir), run_folder(spark, "delay_forecast"))
