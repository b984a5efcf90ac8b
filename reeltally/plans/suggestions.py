"""Queries that recommend movies based on like and fan counts."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import suggestions
from reeltally.plans import definitions as sql
from reeltally.sources.tables import read_ratings

_FAN_FAVORITES = f"""{sql.PICKS}, fan_favorites AS (
    SELECT picks.movie_id AS pick_movie_id, eligible.movie_id, count(DISTINCT user_id) AS fan_count
    FROM picks JOIN eligible USING (user_id) WHERE eligible.rating >= 4 GROUP BY ALL
)"""


def fans_also_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each picked movie, return the five other movies rated highly by the most of its fans.

    A movie's fans are the users who picked it, and a high rating is four or more.
    """
    return suggestions.fans_also_like(read_ratings(spark, data_dir))


FANS_ALSO_LIKE_SQL = f"""
WITH {_FAN_FAVORITES}
SELECT pick_movie_id AS movie_id,
       row_number() OVER (PARTITION BY pick_movie_id ORDER BY fan_count DESC, f.movie_id)::INT
       AS position,
       f.movie_id AS other_movie_id, fan_count, fan_count / like_count AS fan_share
FROM fan_favorites f JOIN likes ON likes.movie_id = pick_movie_id
WHERE f.movie_id <> pick_movie_id QUALIFY position <= 5
"""


def recommend_unseen_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the five most-liked movies that they have not rated.

    This fallback also covers users without a pick. Any row marks a movie as seen, even if its
    rating is null.
    """
    return suggestions.recommend_unseen_popular(read_ratings(spark, data_dir))


RECOMMEND_UNSEEN_POPULAR_SQL = f"""
WITH {sql.PICKS}, chart AS (
    SELECT *, row_number() OVER (ORDER BY like_count DESC, movie_id) AS place FROM likes
), within_reach AS (
    SELECT user_id, unnest(generate_series(1, count(DISTINCT movie_id) + 5)) AS place
    FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS position,
       movie_id, like_count
FROM within_reach JOIN chart USING (place) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY position <= 5
"""


def recommend_from_fellow_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user five unseen movies rated highly by users with the same pick.

    These personalized recommendations need no model and are easy to explain.
    """
    return suggestions.recommend_from_fellow_fans(read_ratings(spark, data_dir))


RECOMMEND_FROM_FELLOW_FANS_SQL = f"""
WITH {_FAN_FAVORITES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY fan_count DESC, movie_id)::INT AS position,
       pick_movie_id, movie_id, fan_count
FROM (SELECT user_id, movie_id AS pick_movie_id FROM picks)
JOIN fan_favorites USING (pick_movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY position <= 5
"""
