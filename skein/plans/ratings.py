"""Counts, rankings and histories over ``ratings`` and the ``titles`` catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import ratings as ops
from skein.runtime import run_folder, table
from skein.sources.sinks import write_keyed_json
from skein.sources.text import read_keyed_json

RATING_AGAINST_HISTORY_SQL = """
SELECT user_id, item_id, rating, ts, count(rating) OVER w AS earlier_ratings, avg(rating) OVER w AS earlier_mean
FROM ratings WINDOW w AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
CLEAN_RATINGS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN rating IS NULL THEN 'no_rating' WHEN NOT (rating >= 1 AND rating <= 5) THEN 'out_of_range'
                 WHEN item_id IS NULL OR item_id NOT IN (SELECT item_id FROM titles WHERE item_id IS NOT NULL) THEN 'unknown_item' END AS fault
  FROM ratings
), v AS (
  SELECT *, row_number() OVER w AS place, first_value(ts) OVER w AS last_ts, first_value(rating) OVER w AS last_rating
  FROM c WHERE fault IS NULL WINDOW w AS (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC)
)
SELECT user_id, item_id, rating, ts, fault AS outcome FROM c WHERE fault IS NOT NULL
UNION ALL
SELECT user_id, item_id, rating, ts,
       CASE WHEN place = 1 THEN 'current' WHEN ts IS NOT DISTINCT FROM last_ts AND rating = last_rating THEN 'repeated' ELSE 'replaced' END
FROM v
"""
RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS count FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST"
ITEM_POPULARITY_SQL = "SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id"
ITEMS_BY_POPULARITY_SQL = """
SELECT p.item_id, t.title, p.count
FROM (SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id) p
LEFT JOIN titles t ON t.item_id = p.item_id
ORDER BY p.count, p.item_id
"""
TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.count DESC, p.item_id) AS INTEGER) AS rank, p.item_id, t.title, p.count
FROM (SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id ORDER BY count DESC, item_id LIMIT 10) p
LEFT JOIN titles t ON t.item_id = p.item_id
ORDER BY rank
"""
MOST_POPULAR_ITEM_SQL = """
SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id ORDER BY count DESC, item_id DESC LIMIT 1
"""
MOST_POPULAR_TITLE_SQL = """
SELECT t.title, p.count
FROM (SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id) p
JOIN titles t ON t.item_id = p.item_id
ORDER BY p.count DESC, t.title DESC LIMIT 1
"""
USER_HISTORY_SQL = """
SELECT r.item_id, t.title, r.rating FROM ratings r LEFT JOIN titles t ON t.item_id = r.item_id WHERE r.user_id = 1
"""
RATINGS_BY_USER_SQL = """
SELECT user_id,
       list({'item_id': item_id, 'rating': rating} ORDER BY item_id, rating NULLS FIRST) AS ratings
FROM ratings GROUP BY user_id
"""


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ratings")


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "titles")


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rating_histogram(_ratings(spark, tables_dir))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.item_popularity(_ratings(spark, tables_dir))


def items_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.items_by_popularity(_ratings(spark, tables_dir), _titles(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_items(_ratings(spark, tables_dir), _titles(spark, tables_dir), k=10)


def most_popular_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_popular_item(_ratings(spark, tables_dir))


def most_popular_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_popular_title(_ratings(spark, tables_dir), _titles(spark, tables_dir))


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_history(_ratings(spark, tables_dir), _titles(spark, tables_dir), user_id=1)


def ratings_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ratings_by_user(_ratings(spark, tables_dir))


def run_saved_popularity(spark: SparkSession, ratings: DataFrame, titles: DataFrame, out_dir: str) -> DataFrame:
    """Save the rated items with titles and counts as text in the new folder ``out_dir`` and read them
    back. JSON keeps any title intact and a missing one apart from an empty one."""
    write_keyed_json(ops.items_by_popularity(ratings, titles), "item_id", ["title", "count"], out_dir)
    return read_keyed_json(spark, out_dir, ("item_id", "bigint"), [("title", "string"), ("count", "bigint")])


def write_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_saved_popularity(spark, _ratings(spark, tables_dir), _titles(spark, tables_dir), run_folder(spark, "popularity"))


def rating_against_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating beside the number and mean of the item's earlier ones."""
    return ops.ratings_with_history(_ratings(spark, tables_dir))


def run_rating_checks(spark: SparkSession, ratings: DataFrame, titles: DataFrame, out_dir: str) -> DataFrame:
    """Check all ratings and save in the new folder ``out_dir`` the tables ``current`` (ratings to go on with),
    ``quarantine`` (invalid rows with their ``outcome``) and ``outcomes`` (rows per outcome). Returns all checked rows."""
    ops.check_ratings(ratings, titles).write.partitionBy("outcome").parquet(f"{out_dir}/checked")
    schema = "user_id bigint, item_id bigint, rating double, ts bigint, outcome string"
    checked = spark.read.schema(schema).parquet(f"{out_dir}/checked")
    checked.where("outcome = 'current'").drop("outcome").write.parquet(f"{out_dir}/current")
    checked.where("outcome NOT IN ('current', 'repeated', 'replaced')").write.parquet(f"{out_dir}/quarantine")
    ops.grouped_count(checked, ["outcome"]).coalesce(1).write.parquet(f"{out_dir}/outcomes")
    return checked


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with whether it is current, superseded or invalid, and why."""
    return run_rating_checks(spark, _ratings(spark, tables_dir), _titles(spark, tables_dir), run_folder(spark, "checked_ratings"))
