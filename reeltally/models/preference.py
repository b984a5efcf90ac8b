"""PageRank and Luce rankings, treating a user's top pick as preferred to their other movies."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from reeltally.analytics.likes import tie_shared_like_counts
from reeltally.operators.blocks import UserBlocks
from reeltally.operators.components import connected_components
from reeltally.operators.fixed_point import solve
from reeltally.operators.joins import LookupTable
from reeltally.operators.matrix import pin
from reeltally.operators.partitions import estimate_task_count
from reeltally.operators.picks import get_best_ratings, top_picks
from reeltally.scratch import materialize

# Maximum Newton step for one strength, as a multiple of the plain fixed-point update.
_MAX_SCALE_FACTOR = 2.0

# Maximum distance that acceleration may extrapolate a log-strength beyond its regular update.
_MAX_EXTRAPOLATION = 2.0


def compute_preference_rank(
    ratings: DataFrame, damping: float = 0.85, relative_error: float = 0.001
) -> DataFrame:
    """Compute each movie's PageRank ``score``, with edges from a user's movies to their top pick.

    Scores are proportional to the solution of ``visits = 1 + damping * inflow``; dangling nodes
    only change the constant factor. If that equation holds within ``e`` for every movie, then each
    visit count has a relative error of at most ``e``, and each score about twice that.
    """
    rated = materialize(get_best_ratings(ratings))
    picks = LookupTable(
        top_picks(rated).select("user_id", col("movie_id").alias("pick"))
    )
    # Self-loops have zero weight; they only keep the top pick in the table.
    edges = materialize(
        picks.join_to(rated, "user_id")
        .groupBy("movie_id", "pick")
        .agg(count_if(col("movie_id") != col("pick")).alias("users"))
    )
    initial_state = edges.groupBy("movie_id").agg(
        F.sum("users").alias("exits"), lit(1.0).alias("value")
    )
    share = try_divide("value", "exits").alias("share")
    inflow = F.sum(col("users") * col("share")).alias("inflow")
    next_value = 1 + damping * zeroifnull("inflow")
    update_cols = {
        "image": next_value,
        "error": next_value - col("value"),
        "weight": lit(1.0),
    }

    with pin(edges, "movie_id", spread_by="pick", width=1) as edges_by_source:

        def step(movies: DataFrame) -> DataFrame:
            contributions = edges_by_source.join(movies.select("movie_id", share))
            inflows = contributions.groupBy(col("pick").alias("movie_id")).agg(inflow)
            return movies.join(inflows, "movie_id", "left").withColumns(update_cols)

        visits = solve(
            initial_state, step, tolerance=relative_error / (2 + relative_error)
        )
    total = visits.agg(F.sum("value")).scalar()
    return visits.select("movie_id", (col("value") / total).alias("score"))


def pick_strengths(ratings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimate each movie's ``strength``, assuming users pick movies in proportion to strength.

    This is Luce's choice model with a prior that shrinks towards 1 (Caron and Doucet, 2012). The
    strengths solve ``strength = (wins + 1) / (exposure + 1)``, where tied movies share a win and
    exposure sums ``1 / total strength of the user's movies`` over the movie's users. If
    ``(wins + 1) / strength - exposure`` is within ``e`` of 1 for every movie, then every strength
    has a relative error of at most about ``e``. The solver works in log space.

    The picks only determine ratios within a connected component, and the weak prior alone would
    take thousands of iterations to set each component's scale. The equations imply that its
    strengths average 1, so every iteration starts by normalizing them to that mean.
    """
    entries = _build_baskets(ratings)
    matrix = UserBlocks(entries.withColumn("weight", lit(1.0)))
    likes = tie_shared_like_counts(entries.where("is_top"))
    wins = likes.select("movie_id", col("shared_likes").alias("wins"))
    initial_state = materialize(
        _find_movie_components(entries)
        .join(matrix.movies.select("movie_id", "blocks"), "movie_id")
        .join(wins, "movie_id", "left")
        .withColumns({"wins": zeroifnull("wins"), "value": lit(0.0)})
    )
    strength = exp("value")
    smoothed_wins = col("wins") + 1
    exposure = col("exposure") + 1
    # A strong movie inflates its own users' totals, so the plain fixed-point update undershoots.
    step_scale = exposure / greatest(
        exposure - strength * col("slope"), exposure / _MAX_SCALE_FACTOR
    )
    update_cols = {
        "image": col("value")
        + step_scale * (log(smoothed_wins / exposure) - col("value")),
        "error": smoothed_wins / strength - exposure,
        "weight": smoothed_wins,
    }

    def compute_exposure_terms(totals: np.ndarray, _sizes: np.ndarray) -> np.ndarray:
        return np.vstack([1 / totals, np.square(1 / totals)])

    def step(movies: DataFrame) -> DataFrame:
        log_means = movies.groupBy("group").agg(log(avg(strength)).alias("level"))
        joined = LookupTable(log_means).join_to(movies, "group")
        movies = joined.withColumn("value", col("value") - col("level"))
        exposures = matrix.through_users(
            movies, [strength], compute_exposure_terms
        ).selectExpr("movie_id", "vector[0] AS exposure", "vector[1] AS slope")
        return movies.join(exposures, "movie_id").withColumns(update_cols)

    solution = solve(
        initial_state, step, relative_error / (1 + relative_error), _MAX_EXTRAPOLATION
    )
    return solution.select("movie_id", strength.alias("strength"))


def _build_baskets(ratings: DataFrame) -> DataFrame:
    """Return each user's best rating per movie, with ``is_top`` and their lowest id, ``first``."""
    user_window = Window.partitionBy("user_id")
    return materialize(
        get_best_ratings(ratings)
        .repartition(estimate_task_count(ratings), "user_id")
        .select(
            "*",
            (col("rating") == F.max("rating").over(user_window)).alias("is_top"),
            F.min("movie_id").over(user_window).alias("first"),
        )
    )


def _find_movie_components(entries: DataFrame) -> DataFrame:
    """Label each movie with its connected component (``group``), linking movies by shared users."""
    edges = entries.select("movie_id", "first").distinct()
    return connected_components(edges).toDF("movie_id", "group")
