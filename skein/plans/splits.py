"""Dataset-splitting jobs over ``ratings`` and ``points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import splits as ops
from skein.runtime import run_folder, table

MAX_TEST, FOLDS, SEED = 100_000, 5, 42

_ORDERED = """
o AS (SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id, rating NULLS FIRST) - 1 AS o,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, rating NULLS FIRST) AS p,
             count(*) OVER () AS n
      FROM ratings)"""
HOLDOUT_PER_USER_SQL = f"""
WITH {_ORDERED}, c AS (
  SELECT *, row_number() OVER (ORDER BY o) AS c FROM o WHERE p BETWEEN 1 AND 10
)
SELECT user_id, item_id, rating, ts, CASE WHEN c <= {MAX_TEST} THEN 'test' ELSE 'train' END AS split FROM c
UNION ALL
SELECT user_id, item_id, rating, ts, 'train' FROM o WHERE p > 10
"""
KFOLD_SPLIT_SQL = f"""
WITH {_ORDERED}
SELECT user_id, item_id, rating, ts, CAST(floor(o * {FOLDS} / n) + 1 AS INTEGER) AS fold FROM o
"""
RATING_SPLIT_SETS_SQL = f"""
WITH {_ORDERED}, a AS (
  SELECT o, row_number() OVER (ORDER BY o) AS c FROM o WHERE p BETWEEN 1 AND 10
), b AS (
  SELECT o, row_number() OVER (ORDER BY o) AS c FROM o WHERE p BETWEEN 11 AND 20
), roles AS (
  SELECT o.*, CASE WHEN a.c <= {MAX_TEST} THEN 'test' ELSE 'base' END AS ua,
         CASE WHEN b.c <= {MAX_TEST} THEN 'test' ELSE 'base' END AS ub,
         CAST(floor(o.o * {FOLDS} / o.n) + 1 AS INTEGER) AS fold
  FROM o LEFT JOIN a ON a.o = o.o LEFT JOIN b ON b.o = o.o
)
SELECT 'ua' AS split_set, ua AS role, user_id, item_id, rating, ts FROM roles
UNION ALL SELECT 'ub', ub, user_id, item_id, rating, ts FROM roles
""" + "".join(
    f"UNION ALL SELECT 'u{i}', CASE WHEN fold = {i} THEN 'test' ELSE 'base' END, user_id, item_id, rating, ts FROM roles\n"
    for i in range(1, FOLDS + 1)
)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ratings")


def run_holdout(spark: SparkSession, ratings: DataFrame, out_dir: str, start: int = 1, stop: int = 10, max_test: int = MAX_TEST) -> DataFrame:
    """Per-user holdout saved as two tab-separated outputs, ``train`` and ``test``."""
    split = ops.holdout_per_user(ratings, start, stop, max_test)
    sets = split.select(F.lit("holdout").alias("split_set"), F.col("split").alias("role"), *ops.RATING_COLUMNS)
    ops.write_split_sets(sets, out_dir)
    return split


def holdout_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_holdout(spark, _ratings(spark, tables_dir), run_folder(spark, "holdout"))


def run_kfold(spark: SparkSession, ratings: DataFrame, out_dir: str, k: int = FOLDS) -> DataFrame:
    """Folds saved as a train ('base') and test set per fold, each sorted by user, item."""
    folds = ops.kfold_split(ratings, k)
    ops.write_split_sets(ops.fold_sets(folds, k), out_dir)
    return folds


def kfold_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_kfold(spark, _ratings(spark, tables_dir), run_folder(spark, "kfold"))


def run_rating_split_sets(spark: SparkSession, ratings: DataFrame, out_dir: str, max_test: int = MAX_TEST, k: int = FOLDS) -> DataFrame:
    """The fourteen outputs of the splitting job: base and test for ua, ub, u1..u5."""
    sets = ops.rating_split_sets(ratings, max_test, k)
    ops.write_split_sets(sets, out_dir)
    return sets


def rating_split_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_rating_split_sets(spark, _ratings(spark, tables_dir), run_folder(spark, "rating_splits"))


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.random_split(table(spark, tables_dir, "points"), "point_id", (0.5, 0.5), SEED)
