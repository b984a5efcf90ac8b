"""Baseline rating model: score = global mean + user bias + movie bias."""

import posixpath
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from reeltally.functions.ratings import MAX_SCORE, MIN_SCORE, clip_to_scale
from reeltally.operators.fixed_point import solve
from reeltally.operators.joins import lookup, salted_join
from reeltally.operators.matrix import rating_matrix
from reeltally.operators.picks import get_user_scores
from reeltally.scratch import materialize_with_metrics
from reeltally.sources.sinks import read_table, write_table


def debiased_movie_ratings(ratings: DataFrame, reg_param: float = 5.0) -> DataFrame:
    """Return each movie's score, adjusted for the biases of the users who rated it."""
    mean, residuals = _center_scores(get_user_scores(ratings))
    return _fit_movie_biases(residuals, reg_param, tolerance=2e-4).select(
        "movie_id", "rater_count", (mean + col("movie_bias")).alias("adjusted_score")
    )


@dataclass(frozen=True)
class BiasModel:
    """The global mean score, with tables of ``user_bias`` and ``movie_bias`` values."""

    mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls, scores: DataFrame, reg_param: float = 3.0, tolerance: float = 0.02
    ) -> Self:
        """Fit the biases by least squares, with an L2 penalty weighted by ``reg_param``."""
        mean, residuals = _center_scores(scores)
        movies = _fit_movie_biases(residuals, reg_param, tolerance).drop("rater_count")
        users = (
            salted_join(residuals, movies, "movie_id")
            .groupBy("user_id")
            .agg(
                _regularized_mean(col("residual") - col("movie_bias"), reg_param).alias(
                    "user_bias"
                )
            )
        )
        return cls(mean, users, movies)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        users, movies, mean_df = (
            read_table(spark, posixpath.join(path, name))
            for name in ("users", "movies", "mean")
        )
        return cls(mean_df.first()["mean"], users, movies)

    def save(self, path: str) -> Self:
        """Save the model and return a copy backed by the written tables."""
        users = write_table(self.users, posixpath.join(path, "users"))
        movies = write_table(self.movies, posixpath.join(path, "movies"))
        one_row = users.sparkSession.range(1, numPartitions=1)
        write_table(
            one_row.select(lit(self.mean).alias("mean")), posixpath.join(path, "mean")
        )
        return type(self)(self.mean, users, movies)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clipped to the scale. Unseen users and movies get zero bias."""
        joined = lookup(pairs, self.users, "user_id", "left")
        joined = lookup(joined, self.movies, "movie_id", "left")
        prediction = self.mean + zeroifnull("user_bias") + zeroifnull("movie_bias")
        return joined.select(
            *pairs.columns, clip_to_scale(prediction).alias("predicted_rating")
        )


def _center_scores(scores: DataFrame) -> tuple[float, DataFrame]:
    """Return the mean score (the scale midpoint for empty input) and each score's ``residual``."""
    materialized, metrics = materialize_with_metrics(scores, mean=avg("score"))
    mean = metrics["mean"] or (MIN_SCORE + MAX_SCORE) / 2
    return mean, materialized.select(
        "user_id", "movie_id", (col("score") - mean).alias("residual")
    )


def _regularized_mean(value: Column, reg_param: float) -> Column:
    return F.sum(value) / (count("*") + reg_param)


def _fit_movie_biases(
    residuals: DataFrame, reg_param: float, tolerance: float
) -> DataFrame:
    """Fit movie biases by alternating user and movie updates until within ``tolerance``.

    ``echo`` is each movie's contraction factor: after an iteration, its error is at most ``echo``
    times the previous maximum. The maximum of ``change / (1 - echo)`` thus bounds the remaining
    error.
    """
    user_aggs = {
        "user_bias": _regularized_mean(col("residual") - col("value"), reg_param),
        "echo": _regularized_mean(lit(1.0), reg_param),
    }
    movie_aggs = {
        "image": _regularized_mean(col("residual") - col("user_bias"), reg_param),
        "echo": _regularized_mean(col("echo"), reg_param),
    }
    convergence_cols = {
        "error": (col("image") - col("value")) / (1 - col("echo")),
        "weight": col("rater_count") + reg_param,
    }

    with rating_matrix(residuals) as matrix:

        def step(movies: DataFrame) -> DataFrame:
            refitted = matrix.through_users(
                movies.select("movie_id", "value"), user_aggs, movie_aggs
            )
            return movies.join(refitted, "movie_id").withColumns(convergence_cols)

        rater_counts = matrix.by_movie.sizes.withColumnRenamed("size", "rater_count")
        solution = solve(rater_counts.withColumn("value", lit(0.0)), step, tolerance)
    return solution.withColumnRenamed("value", "movie_bias")
