"""Queries for per-movie rating statistics."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import movies
from reeltally.plans import definitions as sql
from reeltally.sources.tables import read_movies, read_ratings


def movie_pick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each movie's raters who have it as their top pick.

    Normalizes likes by audience size to surface well-liked movies with few raters.
    """
    return movies.movie_pick_rates(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


MOVIE_PICK_RATES_SQL = f"""
WITH {sql.PICKS}, {sql.MOVIES}
SELECT movie_id, title, rater_count, coalesce(like_count, 0) AS like_count,
       coalesce(like_count, 0) / rater_count AS pick_rate
FROM (SELECT movie_id, count(DISTINCT user_id) AS rater_count FROM eligible GROUP BY movie_id)
LEFT JOIN likes USING (movie_id) LEFT JOIN names USING (movie_id)
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rater count and the mean, median and standard deviation of its scores.

    Each user counts once per movie. The standard deviation is null if there is only one score.
    """
    return movies.movie_rating_stats(read_ratings(spark, data_dir))


MOVIE_RATING_STATS_SQL = f"""
WITH {sql.SCORES}
SELECT movie_id, count(*) AS rater_count, avg(score) AS mean_score, median(score) AS median_score,
       stddev_samp(score) AS score_stddev
FROM scores GROUP BY movie_id
"""


def best_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by Bayesian average rating.

    The prior is equivalent to 25 ratings at the global mean, so a few high ratings are not enough
    to rank a movie first.
    """
    return movies.best_rated_movies(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


BEST_RATED_MOVIES_SQL = f"""
WITH {sql.SCORES}, {sql.MOVIES}, damped AS (
    SELECT movie_id, count(*) AS rater_count,
           (sum(score) + 25 * (SELECT avg(score) FROM scores)) / (count(*) + 25) AS weighted_score
    FROM scores GROUP BY movie_id
)
SELECT row_number() OVER (ORDER BY weighted_score DESC, movie_id)::INT AS position,
       movie_id, title, rater_count, weighted_score
FROM damped LEFT JOIN names USING (movie_id) QUALIFY position <= 100
"""
