"""Backtest rating predictions using a time-based train/test split."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, when

from reeltally.functions.ratings import is_on_scale
from reeltally.models.biases import BiasModel
from reeltally.operators.joins import lookup
from reeltally.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Predicted and actual ratings, with model and baseline RMSE (None if there are no rows)."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def backtest_ratings(
    ratings: DataFrame, cutoff: datetime, model_path: str
) -> BacktestResult:
    """Train and save a bias model on ratings before the cutoff, and evaluate it on unseen pairs.

    The baseline predicts each movie's mean training score.
    """
    pairs = materialize(
        ratings.where(is_on_scale() & col("rated_at").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(when(col("rated_at") < cutoff, col("rating"))).alias("score"),
            F.max("rating").alias("actual_rating"),
        )
    )
    training = pairs.where(col("score").isNotNull()).drop("actual_rating")
    held_out = pairs.where(col("score").isNull()).drop("score")
    model = BiasModel.fit(training).save(model_path)

    movie_means = training.groupBy("movie_id").agg(avg("score").alias("movie_mean"))
    predictions, metrics = materialize_with_metrics(
        lookup(model.predict(held_out), movie_means, "movie_id", "left"),
        model=_root_mean_squared_error(col("predicted_rating")),
        baseline=_root_mean_squared_error(coalesce("movie_mean", lit(model.mean))),
    )
    logger.info(
        "error on later ratings: %(model)s; with movie means: %(baseline)s", metrics
    )
    return BacktestResult(
        predictions.select("user_id", "movie_id", "actual_rating", "predicted_rating"),
        metrics["model"],
        metrics["baseline"],
    )


def _root_mean_squared_error(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col("actual_rating"), 2)))
