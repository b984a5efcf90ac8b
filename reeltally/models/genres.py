"""Predict a movie's genre from the other movies that its raters rated."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from reeltally.operators.catalog import explode_movie_genres, rank_genres
from reeltally.operators.joins import LookupTable, partition_by_key, salted_join
from reeltally.operators.partitions import estimate_task_count
from reeltally.operators.picks import get_rated_movies
from reeltally.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Approximate total vote weight per user, split across their movies. Integers subtract exactly.
VOTES_PER_USER = 1_000_000


@dataclass(frozen=True)
class GenrePredictions:
    """A ``predicted_genre`` per rated movie, and the accuracy on movies with known genres."""

    predictions: DataFrame
    accuracy: float | None


def predict_genres(ratings: DataFrame, movies: DataFrame) -> GenrePredictions:
    """Predict each movie's genre by a weighted vote over the genres of its raters' other movies.

    Votes are aggregated per user and genre, which avoids generating movie pairs. Each movie's own
    contribution is then subtracted, so the accuracy is an exact leave-one-out estimate. Movies
    without votes fall back to the most common genre among the other movies.
    """
    rated = materialize(get_rated_movies(ratings))
    genres = LookupTable(explode_movie_genres(movies))
    genre_ranks = LookupTable(rank_genres(genres.rows))
    candidates = materialize(
        _aggregate_genre_votes(rated, genres, genre_ranks)
        .unionByName(
            _get_fallback_genres(rated, genres, genre_ranks.rows),
            allowMissingColumns=True,
        )
        .fillna(0)
        .groupBy("movie_id", "genre")
        .agg(*(F.max(name).alias(name) for name in ("votes", "stakes", "own")))
    )
    top_genres = (
        genre_ranks.join_to(candidates, "genre")
        .groupBy("movie_id")
        .agg(F.min(_genre_sort_key()).alias("winner"), F.max("own").alias("own"))
    )
    has_genres = col("own").eqNullSafe(1)
    materialized, metrics = materialize_with_metrics(
        rated.select("movie_id").distinct().join(top_genres, "movie_id", "left"),
        accuracy=try_divide(count_if(col("winner.own") == 1), count_if(has_genres)),
    )
    logger.info("accuracy on movies with known genres: %(accuracy)s", metrics)
    predictions = materialized.select(
        "movie_id",
        has_genres.alias("has_genres"),
        col("winner.genre").alias("predicted_genre"),
    )
    return GenrePredictions(predictions, metrics["accuracy"])


def _aggregate_genre_votes(
    rated: DataFrame, genres: LookupTable, genre_ranks: LookupTable
) -> DataFrame:
    """Sum the raters' ``votes`` and per-movie vote weights (``stakes``) by movie and genre.

    Each user's genre counts are exploded only after partitioning by movie, so a task aggregates
    few movies. Genres are encoded by position to reduce the shuffle size.
    """
    num_partitions = estimate_task_count(rated)
    genre_positions = genre_ranks.join_to(genres.rows, "genre").selectExpr(
        "movie_id", "int(position)"
    )
    user_weights = rated.groupBy("user_id").agg(
        ceil(VOTES_PER_USER / count("*")).alias("stake")
    )
    user_genre_counts = (
        LookupTable(genre_positions)
        .join_to(rated, "movie_id")
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "position")
        .agg(count("*").cast("int").alias("movies"))
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("position", "movies"))).alias("ballot"))
        .select("user_id", "ballot.position", "ballot.movies")
        .join(user_weights, "user_id")
    )
    rater_votes = salted_join(rated, user_genre_counts, "user_id").drop("user_id")
    vote_totals = materialize(
        partition_by_key(rater_votes, "movie_id", num_partitions, like=rated)
        .select("movie_id", "stake", inline(arrays_zip("position", "movies")))
        .groupBy("movie_id", "position")
        .agg(
            F.sum(col("stake") * col("movies")).alias("votes"),
            F.sum("stake").alias("stakes"),
        )
    )
    return genre_ranks.join_to(vote_totals, "position").select(
        "movie_id", "genre", "votes", "stakes"
    )


def _get_fallback_genres(
    rated: DataFrame, genres: LookupTable, genre_ranks: DataFrame
) -> DataFrame:
    """Return the genres that could be predicted without votes, flagging the movie's ``own``.

    The fallback is either one of the movie's genres or the most common of the rest. The latter is
    either the most common overall or ranked directly after one of the movie's genres.
    """
    movies = rated.select("movie_id").distinct()
    next_genres = genre_ranks.selectExpr("position - 1 AS position", "genre AS next")
    next_genre_lookup = LookupTable(
        genre_ranks.join(next_genres, "position", "left").select("genre", "next")
    )
    known_genres = next_genre_lookup.join_to(genres.rows, "genre").join(
        movies, "movie_id"
    )
    most_common_genre = genre_ranks.where(col("position") == 1).select("genre").scalar()
    return (
        known_genres.select("movie_id", "genre", lit(1).alias("own"))
        .union(known_genres.select("movie_id", "next", lit(0)))
        .union(movies.select("movie_id", most_common_genre, lit(0)))
    )


def _genre_sort_key() -> Column:
    """Build a key that sorts the best genre first, breaking ties by movie count, then by name.

    The key is null for genres that no other movie has. Votes are divided by the square root of the
    genre's size; otherwise the most common genres would be predicted too often.
    """
    is_own_genre = col("own")
    votes = col("votes") - is_own_genre * col("stakes")
    other_count = col("size") - is_own_genre
    return when(
        other_count > 0,
        struct(-votes / sqrt(other_count), -other_count, "genre", "own"),
    )
