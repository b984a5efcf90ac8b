"""Derive each user's picks, top-rated movies and scores from raw ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reeltally.functions.ratings import (
    RATING_FLOOR,
    exceeds_rating_floor,
    is_eligible,
    is_high_rating,
    is_on_scale,
    preference_sort_key,
    top_rated_movie,
)
from reeltally.operators.joins import LookupTable


def eligible_ratings(
    ratings: DataFrame,
    *,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    floor: float | None = RATING_FLOOR,
) -> DataFrame:
    """Filter to rows eligible as picks: non-null ids and a rating above the floor."""
    return ratings.where(
        col(user).isNotNull()
        & col(item).isNotNull()
        & exceeds_rating_floor(rating, floor)
    )


def top_picks(
    ratings: DataFrame,
    *,
    within: Sequence[str] = (),
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    floor: float | None = RATING_FLOOR,
) -> DataFrame:
    """Return each user's highest-rated item and its rating, breaking ties by smallest id.

    ``within`` lists additional grouping columns, such as a month. With ``floor=None``, zero and
    negative ratings are also eligible. Each map task shuffles at most one row per group, and
    partial results can be merged by applying the operator to their union. Streaming DataFrames are
    supported.
    """
    best = F.min(preference_sort_key(item, rating))
    return (
        eligible_ratings(ratings, user=user, item=item, rating=rating, floor=floor)
        .groupBy(user, *within)
        .agg(best["item"].alias(item), (-best["negated_rating"]).alias(rating))
    )


def get_picks_for_all_users(ratings: DataFrame) -> DataFrame:
    """Return every user with their ``rating_rows`` count and their pick (null if they have none)."""
    return (
        ratings.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            top_rated_movie(is_eligible()).alias("movie_id"),
            count("*").alias("rating_rows"),
        )
    )


def likes_per_movie(picks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the picks per movie as ``like_count``."""
    return picks.groupBy("movie_id", *within).agg(count("*").alias("like_count"))


def get_top_rated_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct movies tied for each user's highest eligible ``rating``."""
    eligible = eligible_ratings(ratings).select("user_id", "movie_id", "rating")
    max_ratings = LookupTable(
        eligible.groupBy("user_id").agg(F.max("rating").alias("top_rating"))
    )
    top_rated = max_ratings.join_to(eligible, "user_id").where(
        col("rating") >= col("top_rating")
    )
    return top_rated.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))


def get_best_ratings(ratings: DataFrame) -> DataFrame:
    """Return the highest eligible ``rating`` per user and movie."""
    return (
        eligible_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.max("rating").alias("rating"))
    )


def get_rated_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs with an eligible rating."""
    return eligible_ratings(ratings).select("user_id", "movie_id").distinct()


def get_highly_rated_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs with a rating of at least four."""
    return ratings.where(is_high_rating()).select("user_id", "movie_id").distinct()


def get_user_scores(ratings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ratings per user and movie, keeping the highest on-scale rating as ``score``."""
    return (
        ratings.where(is_on_scale())
        .groupBy("user_id", "movie_id", *within)
        .agg(F.max("rating").alias("score"))
    )
