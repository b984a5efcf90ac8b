"""Queries for each user's top picks and rating behavior."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import users
from reeltally.operators.picks import top_picks
from reeltally.plans import definitions as sql
from reeltally.sources.tables import read_movies, read_ratings


def top_pick_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest-rated movie.

    All like counts derive from this result. Ties are broken by the smallest movie ID, and a later,
    lower rating does not replace an earlier one.
    """
    return top_picks(read_ratings(spark, data_dir)).drop("rating")


TOP_PICK_PER_USER_SQL = f"WITH {sql.PICKS} SELECT user_id, movie_id FROM picks"


def users_without_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who have ratings but no top pick.

    They are excluded from all like counts because none of their rows has both a movie ID and a
    positive rating.
    """
    return users.users_without_pick(read_ratings(spark, data_dir))


USERS_WITHOUT_PICK_SQL = f"""
WITH {sql.PICKS}
SELECT user_id, count(*) AS rating_rows
FROM ratings ANTI JOIN picks USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
"""


def tied_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies tied for each user's highest rating.

    Many users give their top rating to several movies; this includes those the tie-breaker drops.
    """
    return users.tied_top_picks(read_ratings(spark, data_dir))


TIED_TOP_PICKS_SQL = f"WITH {sql.TOP_SETS} FROM top_sets"


def top_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five highest-rated movies, with titles.

    Intended for a profile page. Ties are broken by the smallest movie ID, and movies without a
    title keep their rank.
    """
    return users.top_movies_per_user(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


TOP_MOVIES_PER_USER_SQL = f"""
WITH {sql.PICKS}, {sql.MOVIES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS position,
       movie_id, rating, title
FROM (SELECT user_id, movie_id, max(rating) AS rating FROM eligible GROUP BY ALL)
LEFT JOIN names USING (movie_id)
QUALIFY position <= 5
"""


def favorite_genre_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the highest mean score for each user.

    A score counts toward every genre of its movie. Ties are broken by the higher movie count, then
    by genre name.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return users.favorite_genre_per_user(ratings, movies)


FAVORITE_GENRE_PER_USER_SQL = f"""
WITH {sql.SCORES}, {sql.MOVIES}
SELECT user_id, genre, avg(score) AS mean_score, count(*) AS movie_count
FROM scores JOIN genres USING (movie_id) GROUP BY user_id, genre
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY round(mean_score, 12) DESC, movie_count DESC, genre
) = 1
"""


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's movie count, mean and maximum score, and deviation from movie averages.

    The deviation is the mean absolute difference from each movie's mean score. These metrics help
    distinguish harsh, generous and contrarian raters.
    """
    return users.user_rating_profiles(read_ratings(spark, data_dir))


USER_RATING_PROFILES_SQL = f"""
WITH {sql.SCORES}
SELECT user_id, count(*) AS movie_count, avg(score) AS mean_score, max(score) AS top_score,
       avg(abs(score - crowd)) AS crowd_gap
FROM (SELECT *, avg(score) OVER (PARTITION BY movie_id) AS crowd FROM scores) GROUP BY user_id
"""
