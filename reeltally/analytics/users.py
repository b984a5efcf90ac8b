"""Per-user preferences and rating statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, rint

from reeltally.operators.catalog import explode_movie_genres, with_title
from reeltally.operators.joins import LookupTable, lookup
from reeltally.operators.ordering import top_per_group
from reeltally.operators.partitions import estimate_task_count
from reeltally.operators.picks import (
    get_best_ratings,
    get_picks_for_all_users,
    get_top_rated_movies,
    get_user_scores,
)
from reeltally.scratch import materialize

# Compare means at this precision so that floating-point summation order cannot break a tie.
_MEAN_DECIMALS = 12


def users_without_pick(ratings: DataFrame) -> DataFrame:
    """Return users whose ratings are all ineligible, with their row count in ``rating_rows``."""
    return (
        get_picks_for_all_users(ratings)
        .where(col("movie_id").isNull())
        .drop("movie_id")
    )


def tied_top_picks(ratings: DataFrame) -> DataFrame:
    """Return all movies tied for each user's highest rating, with their count in ``tie_size``."""
    top_rated = get_top_rated_movies(ratings)
    return lookup(
        top_rated,
        top_rated.groupBy("user_id").agg(count("rating").alias("tie_size")),
        "user_id",
    )


def top_movies_per_user(
    ratings: DataFrame, movies: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each user's highest-rated distinct movies, with titles."""
    order = [desc("rating"), "movie_id"]
    top_movies = top_per_group(get_best_ratings(ratings), ["user_id"], order, top_n)
    return with_title(top_movies, movies).select(
        "user_id", "position", "movie_id", "rating", "title"
    )


def favorite_genre_per_user(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's top genre by mean score, breaking ties by most movies, then by name."""
    per_genre = (
        LookupTable(explode_movie_genres(movies))
        .join_to(get_user_scores(ratings), "movie_id")
        .repartition(estimate_task_count(ratings), "user_id")
        .groupBy("user_id", "genre")
        .agg(avg("score").alias("mean_score"), count("*").alias("movie_count"))
    )
    order = [
        -rint(col("mean_score") * 10**_MEAN_DECIMALS),
        desc("movie_count"),
        "genre",
    ]
    return top_per_group(per_genre, ["user_id"], order, 1).drop("position")


def user_rating_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rated movie count and score statistics.

    ``crowd_gap`` is the mean absolute difference between the user's score and the movie's mean score.
    """
    scores = materialize(get_user_scores(ratings))
    movie_means = scores.groupBy("movie_id").agg(avg("score").alias("crowd_score"))
    return (
        LookupTable(movie_means)
        .join_to(scores, "movie_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("movie_count"),
            avg("score").alias("mean_score"),
            F.max("score").alias("top_score"),
            avg(F.abs(col("score") - col("crowd_score"))).alias("crowd_gap"),
        )
    )
