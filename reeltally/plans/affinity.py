"""Queries for movie co-occurrence and for movie and user similarity."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import affinity, bundles
from reeltally.plans import definitions as sql
from reeltally.sources.tables import read_ratings

_OVERLAPS = f"""{sql.PICKS}, audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM eligible)
), shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_users,
           count(*) / (any_value(a.audience + b.audience) - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 3
)"""

_FREQUENT_SETS = f"""{sql.PICKS}, baskets AS MATERIALIZED (
    SELECT DISTINCT user_id, movie_id FROM eligible WHERE rating >= 4
), held (user_id, movies) AS (
    SELECT user_id, [movie_id] FROM baskets
    UNION ALL
    SELECT user_id, list_append(movies, movie_id)
    FROM held JOIN baskets USING (user_id) WHERE movie_id > movies[-1] AND len(movies) < 4
    QUALIFY count(*) OVER (PARTITION BY movies, movie_id)
            >= (SELECT greatest(5, count(DISTINCT user_id) / 2000) FROM baskets)
), frequent AS (
    SELECT movies, count(*) AS user_count FROM held GROUP BY movies
)"""


def co_favorite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of movies that are tied for the highest rating of at least two users.

    Shows which movies compete for the same likes under the tie-breaking rule.
    """
    return affinity.co_favorite_pairs(read_ratings(spark, data_dir))


CO_FAVORITE_PAIRS_SQL = f"""
WITH {sql.TOP_SETS}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS user_count
FROM top_sets a JOIN top_sets b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING count(*) >= 2
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie, by audience overlap.

    Intended for related-movie lists. Similarity is the Jaccard index of the two audiences; a pair
    needs at least three users in common.
    """
    return affinity.similar_movies(read_ratings(spark, data_dir))


SIMILAR_MOVIES_SQL = f"""
WITH {_OVERLAPS}
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT
       AS position,
       other_movie_id, common_users, similarity
FROM shared QUALIFY position <= 10
"""


def movie_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies into connected components by audience overlap.

    Identifies series and niches. Two movies are linked if they have at least three users in common
    and a Jaccard similarity of at least 0.1; a movie without links forms its own group.
    """
    return affinity.movie_audience_groups(read_ratings(spark, data_dir))


MOVIE_AUDIENCE_GROUPS_SQL = f"""
WITH RECURSIVE {_OVERLAPS}, links AS MATERIALIZED (
    FROM shared WHERE similarity >= 0.1
), reached (movie_id, source) AS (
    SELECT DISTINCT movie_id, movie_id FROM audiences
    UNION SELECT other_movie_id, source FROM reached JOIN links USING (movie_id)
)
SELECT movie_id, min(source) AS group_id, count(*) AS group_size FROM reached GROUP BY movie_id
"""


def movie_rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preference counts and correlation for movie pairs with at least ten common raters.

    Only users who scored both movies are included. The correlation is null if either movie's scores
    have zero variance among those users.
    """
    return affinity.movie_rating_correlations(read_ratings(spark, data_dir))


MOVIE_RATING_CORRELATIONS_SQL = f"""
WITH {sql.SCORES}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_users,
       count(*) FILTER (a.score > b.score) AS prefer_a,
       count(*) FILTER (a.score < b.score) AS prefer_b,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
            THEN round(corr(a.score, b.score), 9) END AS correlation
FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING count(*) >= 10
"""


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four highly rated movies.

    These are candidates for bundles. Minimum support is five users or one in every 2,000, whichever
    is greater.
    """
    return bundles.frequent_movie_sets(read_ratings(spark, data_dir))


FREQUENT_MOVIE_SETS_SQL = f"""
WITH RECURSIVE {_FREQUENT_SETS}
SELECT array_to_string(movies, ',') AS movie_ids, len(movies)::INT AS set_size, user_count
FROM frequent WHERE len(movies) > 1
"""


def movie_bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules from the frequent itemsets, with a confidence of at least 0.5.

    Each rule recommends one movie of a set to users who rate the rest highly. A lift near 1 means
    that the movie is simply popular.
    """
    return bundles.bundle_rules(read_ratings(spark, data_dir))


MOVIE_BUNDLE_RULES_SQL = f"""
WITH RECURSIVE {_FREQUENT_SETS}, rules AS (
    SELECT *, [other FOR other IN movies IF other <> movie_id] AS given
    FROM (SELECT *, unnest(movies) AS movie_id FROM frequent)
)
SELECT array_to_string(given, ',') AS given_movie_ids, movie_id, rules.user_count,
       rules.user_count / premise.user_count AS confidence,
       confidence * (SELECT count(DISTINCT user_id) FROM baskets) / outcome.user_count AS lift
FROM rules JOIN frequent premise ON premise.movies = given
JOIN frequent outcome ON outcome.movies = [movie_id]
WHERE confidence >= 0.5
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users whose rated movies have a Jaccard similarity of at least 0.5.

    Identifies users with similar tastes and duplicate accounts. Both users must have rated at least
    five movies. The search has no false negatives.
    """
    return affinity.similar_users(read_ratings(spark, data_dir))


APPROX_SIMILAR_USERS_SQL = f"""
WITH {sql.PICKS}, baskets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM eligible) QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b,
       count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM baskets a JOIN baskets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY ALL HAVING similarity >= 0.5
"""
