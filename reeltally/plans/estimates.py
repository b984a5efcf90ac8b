"""Approximate queries that accept a documented error in exchange for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import estimates
from reeltally.plans.steps import ingest_named_picks
from reeltally.scratch import resolve_artifact_path
from reeltally.sources.tables import read_movies, read_ratings


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per movie.

    Uses a few kilobytes per movie and avoids shuffling user ids. The typical error is under 2%.
    """
    return estimates.raters_per_movie(read_ratings(spark, data_dir))


def approx_genre_reach(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre by month, year and overall, from stored sketches.

    Distinct counts are not additive, but sketches are mergeable, so longer periods can be rolled up
    without rescanning the ratings.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    path = resolve_artifact_path(spark, keep_in, "sketches")
    return estimates.genre_reach(estimates.store_genre_sketches(ratings, movies, path))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters, the titles with at least 0.2% of all named picks, with estimated counts.

    Avoids keeping a count for every title. Titles with at least 0.1% may also be included.
    """
    return estimates.heavy_titles(ingest_named_picks(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of user activity, movie audience, like counts and load delay.

    Profiles data skew and ingestion lag without a full sort.
    """
    return estimates.activity_quantiles(read_ratings(spark, data_dir))


def sampled_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate like counts from a deterministic 10% sample of users.

    All rows of a sampled user are retained, so that user's pick is exact.
    """
    return estimates.sampled_like_counts(read_ratings(spark, data_dir))
