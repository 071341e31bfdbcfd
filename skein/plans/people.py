"""Jobs over the ``people`` table (id, name, age, num_friends)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import people as ops
from skein.runtime import run_folder, table
from skein.sources.sinks import write_keyed_json

AVG_FRIENDS_BY_AGE_SQL = "SELECT age, avg(num_friends) AS avg_friends FROM people GROUP BY age"
FRIENDS_BY_AGE_REPORT_SQL = AVG_FRIENDS_BY_AGE_SQL
COUNT_BY_AGE_SQL = "SELECT age, count(*) AS count FROM people GROUP BY age ORDER BY age NULLS FIRST"
TEENAGERS_SQL = "SELECT id, name, age, num_friends FROM people WHERE age >= 13 AND age <= 19"

# The SQL example's query, in Spark SQL over the ``people`` view.
TEENAGERS_SPARK_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN {low} AND {high}"


def avg_friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_friends_by_age(table(spark, tables_dir, "people"))


def run_friends_by_age_report(spark: SparkSession, people: DataFrame, out_dir: str) -> DataFrame:
    """Mean friends per age, saved as ``JSON age<TAB>JSON mean`` lines in ``out_dir``."""
    means = ops.avg_friends_by_age(people)
    write_keyed_json(means, "age", ["avg_friends"], out_dir)
    return means


def friends_by_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_friends_by_age_report(spark, table(spark, tables_dir, "people"), run_folder(spark, "friends_by_age"))


def count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_by_age(table(spark, tables_dir, "people"))


def select_teenagers(spark: SparkSession, people: DataFrame, low: int = 13, high: int = 19) -> DataFrame:
    """Expose ``people`` as a SQL view and select the inclusive age range through it."""
    people.createOrReplaceTempView("people")
    return spark.sql(TEENAGERS_SPARK_SQL.format(low=int(low), high=int(high)))


def teenagers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_teenagers(spark, table(spark, tables_dir, "people"))
