"""Model jobs: ALS recommendations over ``ratings``, regression over ``points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import ml as ops
from skein.operators.ratings import user_history
from skein.operators.splits import holdout_per_user, kfold_split, random_split
from skein.runtime import run_folder, table

SEED, USER, K = 42, 1, 10

ASSEMBLE_FEATURES_SQL = "SELECT point_id, label, [feature] AS features FROM points"
# Closed form of the one-feature elastic-net fit (lambda 0.3, alpha 0.8) on population
# statistics, as Spark's standardised solver converges to it.
_FIT = """
SELECT CASE WHEN corr(feature, label) > 0 THEN 1 ELSE -1 END
         * greatest(abs(corr(feature, label)) - 0.3 * 0.8 / stddev_pop(label), 0)
         / (1 + 0.3 * (1 - 0.8) / stddev_pop(label)) * stddev_pop(label) / stddev_pop(feature) AS slope,
       avg(label) AS my, avg(feature) AS mx
FROM {source}
"""
LINREG_COEFFICIENTS_SQL = (
    f"SELECT slope, my - slope * mx AS intercept FROM ({_FIT.format(source='points')})"
)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ratings")


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "titles")


def run_recommendations_for_user(
    spark: SparkSession,
    ratings: DataFrame,
    titles: DataFrame,
    user_id: int = USER,
    k: int = K,
    iterations: int = 6,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Fit on all ratings; return (the user's own rated items with titles, the top-k
    recommendations). The seed makes refits repeatable."""
    model = ops.als_train(ratings, rank=10, iterations=iterations, reg=0.01, seed=seed)
    return user_history(ratings, titles, user_id), ops.als_recommend(model, titles, user_id, k)


def _save_history(spark: SparkSession, history: DataFrame, recommended: DataFrame) -> DataFrame:
    """Save what the user rated, to be read beside the recommendations; return those."""
    history.write.parquet(run_folder(spark, "rated_by_user"))
    return recommended


def als_recommendations_for_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _save_history(spark, *run_recommendations_for_user(spark, _ratings(spark, tables_dir), _titles(spark, tables_dir)))


def als_recommendations_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = run_recommendations_for_user(spark, _ratings(spark, tables_dir), _titles(spark, tables_dir), iterations=20)
    return _save_history(spark, *found)


def recommendations_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One user's recommendations (section 'recommended') and all that the user rated ('rated')."""
    history, found = run_recommendations_for_user(spark, _ratings(spark, tables_dir), _titles(spark, tables_dir))
    none = F.lit(None)
    recommended = found.select(
        F.lit("recommended").alias("section"), "rank", "item_id", "title", F.col("score").alias("predicted"), none.cast("double").alias("rating")
    )
    return recommended.unionByName(
        history.select(
            F.lit("rated").alias("section"), none.cast("int").alias("rank"), "item_id", "title", none.cast("double").alias("predicted"), "rating"
        )
    )


ERRORS_SCHEMA = "test_rows bigint, scored_rows bigint, baseline_rmse double, model_rmse double, train_rmse double"


def als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the recommendation model on the first ten ratings of every user, fitted on the rest."""
    split = holdout_per_user(_ratings(spark, tables_dir), 1, 10, max_test=0)
    errors = ops.held_out_errors(split.where("split = 'train'"), split.where("split = 'test'"), seed=SEED)
    return spark.createDataFrame([errors], ERRORS_SCHEMA)


def als_cross_validation(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Errors of the recommendation model on each of ``k`` folds, fitted on the others, and their means."""
    folds = kfold_split(_ratings(spark, tables_dir), k)
    rows = []
    for fold in range(1, k + 1):
        errors = ops.held_out_errors(folds.where(F.col("fold") != fold), folds.where(F.col("fold") == fold), seed=SEED)
        rows.append({"split_set": f"u{fold}"} | errors)
    found = spark.createDataFrame(rows, f"split_set string, {ERRORS_SCHEMA}")
    counts, errors = ("test_rows", "scored_rows"), ("baseline_rmse", "model_rmse", "train_rmse")
    mean = found.agg(*[F.sum(c).alias(c) for c in counts], *[F.avg(c).alias(c) for c in errors])
    return found.unionByName(mean.withColumn("split_set", F.lit("mean")))


def als_recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ops.als_train(_ratings(spark, tables_dir), rank=10, iterations=6, reg=0.01, seed=SEED)
    return ops.als_recommend_all(model, _titles(spark, tables_dir), K)


def run_als_train_factors(spark: SparkSession, ratings: DataFrame, out_dir: str) -> DataFrame:
    """Fit the model and save its user and item factors as Parquet for later scoring."""
    factors = ops.als_factors(ops.als_train(ratings, rank=10, iterations=6, reg=0.01, seed=SEED))
    factors.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def als_train_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_als_train_factors(spark, _ratings(spark, tables_dir), run_folder(spark, "als_factors"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = table(spark, tables_dir, "points")
    return ops.features_as_array(ops.assemble_features(points, keep=("point_id",)))


def linreg_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ops.linreg_train(ops.assemble_features(table(spark, tables_dir, "points")))
    slope, intercept = ops.linreg_coefficients(model)
    return spark.createDataFrame([(slope, intercept)], "slope DOUBLE, intercept DOUBLE")


def run_linreg_predictions(spark: SparkSession, points: DataFrame, seed: int = SEED) -> DataFrame:
    """Split points in half by a seeded hash, fit on the train half, predict the test half."""
    split = random_split(points, "point_id", (0.5, 0.5), seed)
    assembled = ops.assemble_features(split, keep=("point_id", "feature", "split"))
    model = ops.linreg_train(assembled.where(F.col("split") == "train"))
    test = assembled.where(F.col("split") == "test")
    return ops.linreg_predict(model, test, keep=("point_id", "feature")).select("point_id", "label", "feature", "prediction")


def linreg_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_linreg_predictions(spark, table(spark, tables_dir, "points"))
