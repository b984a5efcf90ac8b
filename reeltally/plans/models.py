"""Queries that fit a model to the ratings.

Queries that save a model write it to the ``keep_in`` directory. If none is given, the model is
temporary and lasts only for the lifetime of the Spark application.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import (
    biases,
    clustering,
    communities,
    embeddings,
    genres,
    prediction,
    preference,
    recommender,
)
from reeltally.scratch import resolve_artifact_path
from reeltally.sources.tables import read_movies, read_ratings

# Ratings at or after this timestamp are held out of training and used as the test set.
TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def movie_preference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by a PageRank-style random walk from rated movies to their raters' picks.

    Being preferred over high-ranking movies carries more weight than being preferred over
    low-ranking ones. Scores sum to 1 and are within 0.1% of the exact values.
    """
    return preference.compute_preference_rank(read_ratings(spark, data_dir))


def pick_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's propensity to be a top pick, controlling for competing movies.

    Unlike the pick rate, this does not favor movies whose raters rate few other movies. Strengths
    have a mean of 1 and are within 1% of the exact values.
    """
    return preference.pick_strengths(read_ratings(spark, data_dir))


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's score adjusted for user rating bias.

    Makes movies with different audiences comparable. Scores of movies with few raters are shrunk
    towards the global mean.
    """
    return biases.debiased_movie_ratings(read_ratings(spark, data_dir))


def predict_ratings(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Return predicted and actual ratings for user-movie pairs first rated after the cutoff.

    Saves the model and logs its error alongside that of a per-movie mean baseline.
    """
    ratings = read_ratings(spark, data_dir)
    model_path = resolve_artifact_path(spark, keep_in, "model")
    return prediction.backtest_ratings(ratings, TRAINING_CUTOFF, model_path).predictions


def recommend_movies(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Recommend ten unseen movies per user, training on the ratings before the cutoff.

    ``score`` is the fraction of similar users who rated the movie. Both the model and the
    recommendations are saved.
    """
    return recommender.recommend_movies(
        read_ratings(spark, data_dir),
        TRAINING_CUTOFF,
        resolve_artifact_path(spark, keep_in, "model"),
        resolve_artifact_path(spark, keep_in, "recommendations"),
    )


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's hit rate on held-out ratings with a popularity baseline.

    Run this evaluation before replacing the current model with a new one.
    """
    return recommender.backtest_recommendations(
        read_ratings(spark, data_dir), TRAINING_CUTOFF
    )


def cluster_users_by_taste(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Cluster users into eight segments based on the genres they rate.

    Useful for targeting groups rather than individual users. Cluster centers are saved by genre,
    and ``distance`` measures how far a user is from their segment's center.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return clustering.cluster_users_by_taste(
        ratings, movies, resolve_artifact_path(spark, keep_in, "centers")
    )


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rated movie's genre from the other movies its raters have rated.

    Useful for imputing missing genres and validating existing labels. A movie's own labels never
    leak into its prediction. Accuracy on known genres is logged.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return genres.predict_genres(ratings, movies).predictions


def movie_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each rated movie, such that similar audiences give similar vectors.

    Useful for similarity search and as features for other models. Vectors are L2-normalized, so
    their dot product equals their cosine similarity.
    """
    return embeddings.movie_embeddings(read_ratings(spark, data_dir))


def fan_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the graph of users and movies linked by high ratings.

    Most high ratings fall within a community. Unlike user clustering, this requires no genre data
    and infers the number of communities from the ratings.
    """
    return communities.fan_communities(read_ratings(spark, data_dir))
