"""Model jobs: properties of ALS recommendations, regression against its closed form."""

import math

import pytest
from pyspark.sql import functions as F

from skein.operators import ml
from skein.operators.splits import random_split
from skein.plans import ml as ml_jobs


def _planted(spark):
    # A made-up rank-2 rating matrix: 30 users, 12 items, every cell rated.
    rows = []
    for u in range(30):
        a, b = (u % 5) / 4, ((u * 7) % 5) / 4
        for i in range(12):
            x, y = (i % 3) / 2, ((i * 5) % 4) / 3
            rows.append((u, i, 1 + 4 * (a * x + b * y) / 2, 0))
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")


def test_recommendations_are_distinct_ranked_and_beat_the_mean(spark):
    ratings = _planted(spark)
    titles = spark.createDataFrame([(i, f"item {i}") for i in range(12)], "item_id long, title string")
    model = ml.als_train(ratings, rank=4, iterations=10, reg=0.01, seed=7)
    recs = ml.als_recommend(model, titles, 3, k=5).collect()
    assert [r["rank"] for r in recs] == [1, 2, 3, 4, 5]
    assert len({r.item_id for r in recs}) == 5
    assert all(recs[i].score >= recs[i + 1].score for i in range(4))
    assert all(r.title == f"item {r.item_id}" for r in recs)
    scored = model.predict(ratings)
    rmse = math.sqrt(scored.select(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0])
    mean = ratings.select(F.avg("rating")).first()[0]
    base = math.sqrt(ratings.select(F.avg((F.col("rating") - F.lit(mean)) ** 2)).first()[0])
    assert rmse < base


def test_all_user_recommendations_cover_every_user(spark):
    ratings = _planted(spark)
    titles = spark.createDataFrame([], "item_id long, title string")
    recs = ml.als_recommend_all(ml.als_train(ratings, rank=3, iterations=5, seed=1), titles, k=3)
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("item_id").alias("d")).collect()
    assert len(per_user) == 30 and all(r.n == 3 and r.d == 3 for r in per_user)


def test_factors_reproduce_predictions(spark):
    ratings = _planted(spark)
    model = ml.als_train(ratings, rank=3, iterations=5, seed=1)
    f = {(r.side, r.id): r.factors for r in ml.als_factors(model).collect()}
    pred = model.als.transform(spark.createDataFrame([(2, 5)], "user int, item int")).first().prediction
    assert pred == pytest.approx(sum(a * b for a, b in zip(f[("user", 2)], f[("item", 5)])), rel=1e-5)


def _closed_form(xs, ys, reg=0.3, alpha=0.8):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / n)
    sy = math.sqrt(sum((y - my) ** 2 for y in ys) / n)
    r = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / (n * sx * sy)
    slope = math.copysign(max(abs(r) - reg * alpha / sy, 0), r) / (1 + reg * (1 - alpha) / sy) * sy / sx
    return slope, my - slope * mx


def test_regression_matches_closed_form_on_train_half(spark, sf001):
    points = spark.read.parquet(f"{sf001}/points.parquet")
    preds = ml_jobs.run_linreg_predictions(spark, points)
    split = random_split(points, "point_id", (0.5, 0.5), ml_jobs.SEED)
    train = split.where(F.col("split") == "train").collect()
    slope, intercept = _closed_form([r.feature for r in train], [r.label for r in train])
    test = preds.collect()
    assert len(test) + len(train) == points.count()
    assert {r.point_id for r in test}.isdisjoint({r.point_id for r in train})
    for r in test[:50]:
        assert r.prediction == pytest.approx(intercept + slope * r.feature, abs=1e-6)


def test_random_split_is_seeded_and_partition_independent(spark, sf001):
    points = spark.read.parquet(f"{sf001}/points.parquet")
    a = {r.point_id: r.split for r in random_split(points, "point_id", seed=5).collect()}
    b = {r.point_id: r.split for r in random_split(points.repartition(7), "point_id", seed=5).collect()}
    c = {r.point_id: r.split for r in random_split(points, "point_id", seed=6).collect()}
    n = len(a)
    assert a == b and a != c
    assert abs(sum(1 for v in a.values() if v == "test") - n / 2) <= 2 * math.sqrt(n) + 1


def test_recommendation_job_laws_on_the_tables(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    titles = spark.read.parquet(f"{sf001}/titles.parquet")
    history, recs = ml_jobs.run_recommendations_for_user(spark, ratings, titles, user_id=1, k=10)
    rows = recs.collect()
    rated_items = {r.item_id for r in ratings.select("item_id").distinct().collect()}
    names = {r.item_id: r.title for r in titles.collect()}
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 10
    assert len({r.item_id for r in rows}) == len(rows) and {r.item_id for r in rows} <= rated_items
    assert all(rows[i].score >= rows[i + 1].score for i in range(len(rows) - 1))
    assert all(r.title == names.get(r.item_id) for r in rows)
    assert history.count() == ratings.where("user_id = 1").count()
    # Quality: the fitted model beats the global mean on the training rows.
    model = ml.als_train(ratings, rank=10, iterations=6, reg=0.01, seed=ml_jobs.SEED)
    train = ratings.where("rating IS NOT NULL")
    err = model.predict(train).select(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0]
    mean = train.select(F.avg("rating")).first()[0]
    base = train.select(F.avg((F.col("rating") - F.lit(mean)) ** 2)).first()[0]
    assert err < base


def test_single_user_scan_agrees_with_spark_ml(spark):
    ratings = _planted(spark)
    titles = spark.createDataFrame([], "item_id long, title string")
    model = ml.als_train(ratings, rank=4, iterations=8, seed=3)
    ours = [(r.item_id, r.score) for r in ml.als_recommend(model, titles, 5, k=12).collect()]
    who = spark.createDataFrame([(5,)], "user int")
    theirs = model.als.recommendForUserSubset(who, 12).first().recommendations
    assert sorted(i for i, _ in ours) == sorted(r.item for r in theirs)
    by_item = {r.item: r.rating for r in theirs}
    assert all(s == pytest.approx(by_item[i], rel=1e-5, abs=1e-5) for i, s in ours)
    assert ml.als_recommend(model, titles, 999, k=3).count() == 0


def test_ids_beyond_32_bits(spark):
    far = 2**33
    ratings = _planted(spark).select((F.col("user_id") + far).alias("user_id"), (F.col("item_id") - far).alias("item_id"), "rating", "ts")
    titles = spark.createDataFrame([(i - far, f"item {i}") for i in range(12)], "item_id long, title string")
    model = ml.als_train(ratings, rank=3, iterations=5, seed=1)
    recs = ml.als_recommend(model, titles, far + 3, k=4).collect()
    assert len(recs) == 4 and all(r.title == f"item {r.item_id + far}" for r in recs)
    everyone = ml.als_recommend_all(model, titles, k=4).where(F.col("user_id") == far + 3).orderBy("rank").collect()
    assert [r.score for r in everyone] == pytest.approx([r.score for r in recs], rel=1e-5)
    assert model.predict(ratings).count() == ratings.count()


def test_held_out_errors(spark, sf001):
    row = ml_jobs.als_holdout_rmse(spark, sf001).first()
    assert 0 < row.scored_rows <= row.test_rows
    assert row.train_rmse < row.model_rmse < 2 * row.baseline_rmse
    folds = ml_jobs.als_cross_validation(spark, sf001).collect()
    assert [r.split_set for r in folds] == ["u1", "u2", "u3", "u4", "u5", "mean"]
    rated = spark.read.parquet(f"{sf001}/ratings.parquet").where("rating IS NOT NULL").count()
    assert folds[-1].test_rows == rated == sum(r.test_rows for r in folds[:-1])
    nothing = spark.createDataFrame([], "user_id long, item_id long, rating double")
    assert ml.held_out_errors(nothing, nothing)["model_rmse"] is None


def test_recommendations_stand_beside_all_that_the_user_rated(spark, sf001):
    rows = ml_jobs.recommendations_with_history(spark, sf001).collect()
    mine = spark.read.parquet(f"{sf001}/ratings.parquet").where("user_id = 1").collect()
    assert sorted((r.item_id, str(r.rating)) for r in rows if r.section == "rated") == sorted((r.item_id, str(r.rating)) for r in mine)
    assert [r["rank"] for r in rows if r.section == "recommended"] == list(range(1, 11))
