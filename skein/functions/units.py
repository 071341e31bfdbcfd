"""Unit conversions used by the weather jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_celsius_to_fahrenheit(value: Column | str) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, in double precision."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("double") / 10.0 * 1.8 + 32.0
