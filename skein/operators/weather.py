"""Temperature reports over daily station observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.units import tenths_celsius_to_fahrenheit


def filter_element(weather: DataFrame, element: str = "TMIN", match: str = "equals") -> DataFrame:
    """Keep one observation type: exact, case-sensitive equality by default, or any element
    containing ``element`` as a substring with ``match="contains"``."""
    if match == "equals":
        return weather.where(F.col("element") == F.lit(element))
    if match == "contains":
        return weather.where(F.col("element").contains(element))
    raise ValueError(f"unknown match {match!r}; expected 'equals' or 'contains'")


def to_fahrenheit(weather: DataFrame, value: str = "value", name: str = "temp_f") -> DataFrame:
    """Add the reading in degrees Fahrenheit (tenths of a degree Celsius in)."""
    return weather.withColumn(name, tenths_celsius_to_fahrenheit(value))


def min_temperature(weather: DataFrame, element: str = "TMIN", match: str = "equals") -> DataFrame:
    """Lowest reading per station in Fahrenheit, rounded half away from zero to 2 places.

    Every kept row counts, sentinel values and flagged rows included."""
    kept = to_fahrenheit(filter_element(weather, element, match))
    return kept.groupBy("station_id").agg(F.round(F.min("temp_f"), 2).alias("min_temp_f"))
