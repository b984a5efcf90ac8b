"""Queries about how likes are distributed across movies, titles and genres."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import likes
from reeltally.plans import definitions as sql
from reeltally.sources.tables import read_movies, read_ratings


def popularity_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles by like count, reading directly from the typed tables.

    Combines the pick, name and popularity jobs in one query plan, with no intermediate output.
    """
    return likes.popularity_buckets(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


POPULARITY_END_TO_END_SQL = f"WITH {sql.TITLE_LIKES} {sql.buckets('title_likes')}"


def most_liked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 titles that are most often a user's top pick.

    Ties are broken by title. ``like_share`` is the title's fraction of all likes that have a title.
    """
    return likes.most_liked_titles(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


MOST_LIKED_TITLES_SQL = f"""
WITH {sql.TITLE_LIKES}
SELECT row_number() OVER (ORDER BY like_count DESC, title)::INT AS position, title, like_count,
       like_count / sum(like_count) OVER () AS like_share
FROM title_likes QUALIFY position <= 100
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-liked movies in each genre.

    A movie is ranked by its full like count in each of its genres. Ties are broken by smallest id.
    """
    return likes.top_movies_per_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {sql.PICKS}, {sql.MOVIES}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY like_count DESC, movie_id)::INT AS position,
       movie_id, title, like_count
FROM likes JOIN genres USING (movie_id) LEFT JOIN names USING (movie_id) QUALIFY position <= 10
"""


def likes_by_genre_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate likes by genre and release decade, with subtotals that count distinct users.

    ``level`` distinguishes subtotal rows from rows for movies with no genre or year, since both
    have nulls in the grouping columns.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return likes.likes_by_genre_and_decade(ratings, movies)


LIKES_BY_GENRE_AND_DECADE_SQL = rf"""
WITH {sql.PICKS}, {sql.MOVIES}, described AS (
    SELECT user_id, movie_id, genre,
           regexp_extract_all(title, '\(([0-9]{{4}})\)', 1)[-1]::INT // 10 * 10 AS decade
    FROM picks LEFT JOIN genres USING (movie_id) LEFT JOIN names USING (movie_id)
)
SELECT ['genre_decade', 'genre', 'decade', 'total'][grouping(genre, decade) + 1] AS level,
       genre, decade, count(DISTINCT user_id) AS like_count, count(DISTINCT movie_id) AS movie_count
FROM described GROUP BY CUBE (genre, decade) HAVING count(*) > 0
"""


def like_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of movies per like count and the cumulative share of likes.

    Shows how concentrated likes are among the top movies. Catalog movies with no likes are
    included.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return likes.like_count_distribution(ratings, movies)


LIKE_COUNT_DISTRIBUTION_SQL = f"""
WITH {sql.PICKS}, {sql.MOVIES}, counted AS (
    SELECT coalesce(like_count, 0) AS like_count FROM likes FULL JOIN names USING (movie_id)
)
SELECT DISTINCT like_count, count(*) OVER (PARTITION BY like_count) AS movie_count,
       count(*) OVER (ORDER BY like_count DESC) AS movies_at_least,
       sum(like_count) OVER (ORDER BY like_count DESC) / nullif(sum(like_count) OVER (), 0)
       AS like_share_at_least
FROM counted
"""


def tie_shared_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's minimum, maximum, actual and evenly split like count given tied picks.

    Breaking ties by smallest id favors older catalog entries; this query quantifies that bias.
    """
    return likes.tie_shared_like_counts(read_ratings(spark, data_dir))


TIE_SHARED_LIKE_COUNTS_SQL = f"""
WITH {sql.TOP_SETS}
SELECT movie_id, count(*) FILTER (tie_size = 1) AS least_likes, count(*) AS most_likes,
       coalesce(any_value(like_count), 0) AS like_count, sum(1 / tie_size) AS shared_likes
FROM top_sets LEFT JOIN likes USING (movie_id) GROUP BY movie_id
"""


def lost_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users are counted or dropped at each stage from ratings to like counts.

    Reconciles the number of users with the sum of the like counts. Always returns four rows.
    """
    return likes.lost_likes(read_ratings(spark, data_dir), read_movies(spark, data_dir))


LOST_LIKES_SQL = f"""
WITH {sql.PICKS}, {sql.MOVIES}, fates AS (
    SELECT user_id, movie_id,
           CASE WHEN movie_id IS NULL THEN 'no_pick'
                WHEN title IS NULL THEN 'no_name'
                WHEN NOT contains(title, ')') THEN 'no_parenthesis'
                ELSE 'counted' END AS outcome
    FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL)
    LEFT JOIN picks USING (user_id) LEFT JOIN names USING (movie_id)
)
SELECT outcome, count(user_id) AS user_count, count(DISTINCT movie_id) AS movie_count
FROM (SELECT unnest(['no_pick', 'no_name', 'no_parenthesis', 'counted']) AS outcome)
LEFT JOIN fates USING (outcome) GROUP BY outcome
"""


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct movies whose likes are aggregated together because they share a title.

    Breaks down each combined count by movie, including movies with no likes.
    """
    return likes.title_collisions(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


TITLE_COLLISIONS_SQL = f"""
WITH {sql.PICKS}, {sql.MOVIES}
SELECT movie_id, title, coalesce(like_count, 0) AS like_count,
       coalesce(sum(like_count) OVER (PARTITION BY title), 0)::BIGINT AS title_like_count
FROM cut_titles LEFT JOIN likes USING (movie_id) QUALIFY count(*) OVER (PARTITION BY title) > 1
"""


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same title whose likes are counted separately.

    The opposite of a title collision: shows which catalog entries to merge and how many likes the
    title would gain.
    """
    return likes.title_variants(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
