"""Spark ML models: ALS recommendations and elastic-net linear regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.lookup import attach_names, attach_names_to_few
from skein.operators.ranking import add_ordinal, top_k
from skein.runtime import ensure_checkpoint_dir


@dataclass(frozen=True)
class RatingModel:
    """A fitted factor model. The solver takes 32-bit ids only; where ids are wider, ``users``
    (``user_id``, ``user``) and ``items`` (``item_id``, ``item``) number them."""

    als: ALSModel
    users: DataFrame | None = None
    items: DataFrame | None = None

    def user_factors(self) -> DataFrame:
        """(id, features) of every user."""
        return _under_own_ids(self.als.userFactors, "id", self.users)

    def item_factors(self) -> DataFrame:
        """(id, features) of every item."""
        return _under_own_ids(self.als.itemFactors, "id", self.items)

    def predict(self, ratings: DataFrame) -> DataFrame:
        """(rating, prediction) of the rows of ``ratings`` whose user and item the model knows."""
        return self.als.transform(_numbered(ratings, self.users, self.items)).select("rating", "prediction")


def _under_own_ids(df: DataFrame, column: str, numbers: DataFrame | None) -> DataFrame:
    """Turn the solver's numbers in ``column`` back into ids."""
    if numbers is None:
        return df.withColumn(column, F.col(column).cast("bigint"))
    own = numbers.toDF("_own", column)
    return df.join(own, column).withColumn(column, F.col("_own")).drop("_own")


def _numbered(ratings: DataFrame, users: DataFrame | None, items: DataFrame | None) -> DataFrame:
    """(user, item, rating) with the ids that the solver takes; rows it can't know are left out."""
    rows = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")
    rows = rows.withColumn("user", F.col("user_id").try_cast("int")) if users is None else rows.join(users, "user_id")
    rows = rows.withColumn("item", F.col("item_id").try_cast("int")) if items is None else rows.join(items, "item_id")
    return rows.where("user IS NOT NULL AND item IS NOT NULL").select("user", "item", "rating")


def _numbers(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Every id of the column ``key`` with a number from 0, in the order of the ids."""
    return add_ordinal(ratings.select(key).distinct(), [F.col(key).asc()], name).select(key, F.col(name).cast("int").alias(name))


def als_train(
    ratings: DataFrame, rank: int = 10, iterations: int = 6, reg: float = 0.01, seed: int = 42
) -> RatingModel:
    """Explicit-feedback matrix factorisation of the non-NULL ratings. Ids may be any 64-bit
    integers; those beyond 32 bits are numbered for the solver. The factors'
    lineage is checkpointed to the shared folder every ten iterations."""
    ensure_checkpoint_dir(ratings.sparkSession)
    ends = ratings.agg(F.least(F.min("user_id"), F.min("item_id")), F.greatest(F.max("user_id"), F.max("item_id"))).first()
    users = items = None
    if ends[0] is not None and not (-(2**31) <= ends[0] and ends[1] < 2**31):
        users, items = _numbers(ratings, "user_id", "user"), _numbers(ratings, "item_id", "item")
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        checkpointInterval=10,
        seed=seed,
    )
    return RatingModel(als.fit(_numbered(ratings, users, items)), users, items)


def als_recommend(model: RatingModel, titles: DataFrame, user_id: int, k: int = 10) -> DataFrame:
    """The ``k`` highest predicted items for one user with titles; rated items are not
    excluded. Ranked 1..k by descending score, ties by item id.

    The user's factor vector (``rank`` numbers) becomes a literal, so scoring is one scan
    of the item factors with a dot product and a top-k."""
    row = model.user_factors().where(F.col("id") == F.lit(user_id)).select("features").first()
    items = model.item_factors()
    if row is None:
        scored = items.limit(0).select(F.col("id").alias("item_id"), F.lit(0.0).alias("score"))
    else:
        user = F.array(*[F.lit(float(x)) for x in row["features"]])
        dot = F.aggregate(
            F.zip_with(F.col("features"), user, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, x: acc + x
        )
        scored = items.select(F.col("id").alias("item_id"), dot.alias("score"))
    best = top_k(scored, [F.col("score").desc(), F.col("item_id").asc()], k, rank="rank")
    named = attach_names_to_few(best, titles, "item_id", "title")
    return named.select("rank", "item_id", "title", "score").orderBy("rank")


def als_recommend_all(model: RatingModel, titles: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` predicted items for every user of the model."""
    ranked = model.als.recommendForAllUsers(k).select(F.col("user").alias("user_id"), F.posexplode("recommendations").alias("_pos", "_rec"))
    recs = ranked.select(
        "user_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.item").alias("item_id"),
        F.col("_rec.rating").cast("double").alias("score"),
    )
    recs = _under_own_ids(_under_own_ids(recs, "user_id", model.users), "item_id", model.items)
    return attach_names(recs, titles, "item_id", "title").select("user_id", "rank", "item_id", "title", "score")


def als_factors(model: RatingModel) -> DataFrame:
    """User and item factors as (side, id, factors) rows, ready to save for later scoring."""
    users = model.user_factors().select(F.lit("user").alias("side"), "id", "features")
    items = model.item_factors().select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items).withColumnRenamed("features", "factors")


def held_out_errors(base: DataFrame, test: DataFrame, **training) -> dict:
    """Fit on ``base`` only and compare with ``test``: ``test_rows``, the ``scored_rows`` among them
    whose user and item occur in base, and the root-mean-square errors over those of the mean base
    rating (``baseline_rmse``) and of the model (``model_rmse``), beside the model's on base
    (``train_rmse``). NULL ratings are dropped; an error over no rows is None."""
    base, test = (df.where(F.col("rating").isNotNull()) for df in (base, test))
    found = {"test_rows": test.count(), "scored_rows": 0, "baseline_rmse": None, "model_rmse": None, "train_rmse": None}
    mean = base.agg(F.avg("rating")).first()[0]
    if mean is None:
        return found
    model = als_train(base, **training)

    def error(predicted: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - predicted) ** 2))

    scored = model.predict(test).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        error(F.lit(mean)).alias("baseline_rmse"),
        error(F.col("prediction")).alias("model_rmse"),
    )
    train = model.predict(base).agg(error(F.col("prediction")).alias("train_rmse"))
    return found | scored.first().asDict() | train.first().asDict()


def assemble_features(df: DataFrame, label: str = "label", features: tuple[str, ...] = ("feature",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled dense feature vectors (``label``, ``features``), unscaled."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df).select(*keep, F.col(label).alias("label"), "features")


def features_as_array(df: DataFrame) -> DataFrame:
    """Replace the vector column by an array<double> for storage and comparison."""
    return df.withColumn("features", vector_to_array("features"))


def linreg_train(train: DataFrame, max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8) -> LinearRegressionModel:
    """Elastic-net linear regression with Spark's defaults for intercept and
    standardisation."""
    return LinearRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net
    ).fit(train)


def linreg_coefficients(model: LinearRegressionModel) -> tuple[float, float]:
    """(slope, intercept) of a one-feature model."""
    return float(model.coefficients[0]), float(model.intercept)


def linreg_predict(model: LinearRegressionModel, test: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predictions for held-out rows, paired with their labels; no metric is computed."""
    return model.transform(test).select(*keep, "label", "prediction")
