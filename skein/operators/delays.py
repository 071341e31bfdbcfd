"""Forecasts of arrival delays from what is known when a flight departs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = ("carrier", "origin", "dest", "month")


def with_distance(flights: DataFrame) -> DataFrame:
    """Flights that have both delays, with ``_distance`` in thousands of miles and a column of text for each group."""
    known = flights.where("dep_delay IS NOT NULL AND arr_delay IS NOT NULL")
    return known.select("*", (F.col("distance") / 1000).alias("_distance"), *[F.col(c).cast("string").alias(f"_{c}") for c in GROUPS])


def train_delay_model(flights: DataFrame) -> PipelineModel:
    """Ridge regression of ``arr_delay`` on the departure delay, the distance and one weight for each carrier, origin,
    destination and month: least squares plus the squares of all weights but the constant.

    The sums that fix the weights are added up within the tasks; their size depends on the number of
    airports alone. Values that no row in ``flights`` has weigh nothing. ``flights`` must have rows."""
    known = with_distance(flights)
    rows, spread = known.agg(F.count(F.lit(1)), F.stddev_pop("arr_delay")).first()
    steps = [
        StringIndexer(inputCols=[f"_{c}" for c in GROUPS], outputCols=[f"_{c}_at" for c in GROUPS], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}_at" for c in GROUPS], outputCols=[f"_{c}_is" for c in GROUPS]),  # without the last, that of new values
        VectorAssembler(inputCols=["dep_delay", "_distance", *[f"_{c}_is" for c in GROUPS]], outputCol="_all"),
        # What all rows share is part of the constant; its own weight would be 0 and leaves the equations unsolvable.
        VarianceThresholdSelector(featuresCol="_all", outputCol="_features", varianceThreshold=0.0),
        # Spark takes the mean of the squared errors and measures the delays in standard deviations.
        LinearRegression(
            featuresCol="_features", labelCol="arr_delay", predictionCol="predicted", regParam=spread / rows, standardization=False, solver="normal"
        ),
    ]
    return Pipeline(stages=steps).fit(known)


def forecast_delays(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """The flights that have both delays with the forecast in ``predicted``."""
    return model.transform(with_distance(flights)).select(*flights.columns, "predicted")


def forecast_errors(forecast: DataFrame, mean: float) -> DataFrame:
    """One row: ``flights``, and the root-mean-square errors of the forecast (``model_rmse``) and of always
    saying ``mean`` (``baseline_rmse``)."""

    def error(predicted: Column) -> Column:
        return F.sqrt(F.avg((F.col("arr_delay") - predicted) ** 2))

    return forecast.agg(F.count(F.lit(1)).alias("flights"), error(F.col("predicted")).alias("model_rmse"), error(F.lit(mean)).alias("baseline_rmse"))
