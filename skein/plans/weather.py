"""Temperature jobs over the ``weather_obs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import weather as ops
from skein.runtime import table

MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, round(min(value / 10 * 1.8 + 32), 2) AS min_temp_f
FROM weather_obs WHERE element = 'TMIN' GROUP BY station_id
"""
MIN_TEMPERATURE_SUBSTRING_SQL = """
SELECT station_id, round(min(value / 10 * 1.8 + 32), 2) AS min_temp_f
FROM weather_obs WHERE contains(element, 'TMIN') GROUP BY station_id
"""
WEATHER_FAHRENHEIT_SQL = """
SELECT station_id, obs_date, value / 10 * 1.8 + 32 AS temp_f FROM weather_obs WHERE element = 'TMIN'
"""


def min_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.min_temperature(table(spark, tables_dir, "weather_obs"), "TMIN", "equals")


def min_temperature_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.min_temperature(table(spark, tables_dir, "weather_obs"), "TMIN", "contains")


def weather_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = ops.filter_element(table(spark, tables_dir, "weather_obs"), "TMIN", "equals")
    return ops.to_fahrenheit(kept).select("station_id", "obs_date", "temp_f")
