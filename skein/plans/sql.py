"""User-written SQL over tables exposed under names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skein.runtime import table


def sql_query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Expose each frame as a temporary view under its name, then run ``text``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


# A summary across both example tables: people per age band, flights and
# cancellations per year.
SUMMARY_SPARK_SQL = """
SELECT 'people' AS source, CAST(floor(age / 10) * 10 AS INT) AS bucket,
       count(*) AS rows, sum(num_friends) AS total
FROM people GROUP BY floor(age / 10) * 10
UNION ALL
SELECT 'flights', year, count(*), sum(cancelled) FROM flights GROUP BY year
"""
SQL_QUERY_SQL = """
SELECT 'people' AS source, CAST(floor(age / 10) * 10 AS INTEGER) AS bucket,
       count(*) AS rows, CAST(sum(num_friends) AS BIGINT) AS total
FROM people GROUP BY floor(age / 10) * 10
UNION ALL
SELECT 'flights', year, count(*), CAST(sum(cancelled) AS BIGINT) FROM flights GROUP BY year
"""


def summary_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: table(spark, tables_dir, name) for name in ("people", "flights")}
    return sql_query(spark, SUMMARY_SPARK_SQL, tables)
