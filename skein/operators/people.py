"""Grouped statistics over a people table (id, name, age, num_friends)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.ranking import grouped_count


def filter_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column <= high``; NULLs are excluded. Pushed to the scan."""
    return df.where(F.col(column).between(low, high))


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Unrounded mean of ``num_friends`` per age (NULL age is its own group; NULL counts
    are ignored, so the mean is NULL when all are NULL)."""
    return people.groupBy("age").agg(F.avg("num_friends").alias("avg_friends"))


def count_by_age(people: DataFrame) -> DataFrame:
    """People per age, ascending by age with NULL first."""
    return grouped_count(people, ["age"]).orderBy(F.col("age").asc_nulls_first())
