"""Queries that run a streaming job on all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import definitions as sql
from reeltally.scratch import scratch_path
from reeltally.sources.lines import read_lines
from reeltally.sources.tables import read_movies, table_path
from reeltally.streaming.daily import DailyRatingTracker
from reeltally.streaming.ingest import RatingDeduplicator, RatingLoader
from reeltally.streaming.picks import PickNameEnricher, TopPickTracker
from reeltally.streaming.popularity import BucketTracker, LikeCounter
from reeltally.streaming.sessions import SessionTracker
from reeltally.streaming.trending import TrendingChart


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ratings ingestion and return its per-file counters.

    Valid lines are appended to a typed table. Rejected lines are quarantined with a reason.
    """
    job = RatingLoader(spark, scratch_path(spark, "stream"))
    return job.catch_up(table_path(data_dir, "rating_lines")).counters.read()


STREAM_INGEST_RATINGS_SQL = f"""
WITH {sql.RATING_ROWS}
SELECT file_name, count(*) FILTER (status = 'header') AS header_skipped,
       count(*) FILTER (status = 'field_count') AS invalid_lines,
       count(*) FILTER (status = 'bad_number') AS invalid_ratings,
       count(*) FILTER (status = 'valid') AS valid_lines
FROM permissive_lines GROUP BY file_name
"""


def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ratings.

    Producers redeliver some ratings in later loads. Rows are duplicates if they match on every
    column except ``loaded_at``.
    """
    job = RatingDeduplicator(spark, scratch_path(spark, "stream"))
    return job.catch_up(table_path(data_dir, "ratings")).ratings.read()


STREAM_DEDUPE_RATINGS_SQL = (
    "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings"
)


def stream_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top pick and its rating.

    Matches the batch result, but is updated incrementally as ratings arrive.
    """
    job = TopPickTracker(spark, scratch_path(spark, "stream"))
    return job.catch_up(table_path(data_dir, "ratings")).picks.read()


STREAM_TOP_PICKS_SQL = f"WITH {sql.PICKS} SELECT user_id, movie_id, rating FROM picks"


def stream_favorite_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pick lines that match the catalog, enriched with the movie name.

    Unmatched picks are held in a side table, to be enriched once the catalog has their movies.
    """
    catalog_lines = read_lines(spark, table_path(data_dir, "movie_lines"))
    job = PickNameEnricher(spark, scratch_path(spark, "stream"), catalog_lines)
    return job.catch_up(table_path(data_dir, "pick_lines")).named.read()


STREAM_FAVORITE_NAMES_SQL = f"""
WITH {sql.pick_rows_cte("pick_lines")}, {sql.CATALOG_ROWS}
SELECT file_name, byte_offset, user_id, movie_name
FROM pick_rows JOIN catalog_names USING (movie_id)
"""


def stream_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the like count of each title picked by at least one user.

    Counts are updated incrementally: when a user's pick changes, the previous title's count is
    decremented, and titles with no likes are removed.
    """
    job = LikeCounter(
        spark, scratch_path(spark, "stream"), read_movies(spark, data_dir)
    )
    return job.catch_up(table_path(data_dir, "ratings")).counts.read()


STREAM_LIKE_COUNTS_SQL = f"WITH {sql.TITLE_LIKES} FROM title_likes"


def stream_popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles grouped into buckets by like count.

    Each new like moves a title to the next bucket. Empty buckets are removed.
    """
    job = BucketTracker(spark, scratch_path(spark, "stream"))
    return job.catch_up(table_path(data_dir, "named_pick_lines")).buckets.read()


STREAM_POPULARITY_BUCKETS_SQL = f"""
WITH {sql.named_pick_rows_cte("named_pick_lines")}
SELECT like_count, count(*) AS title_count, list(title ORDER BY title) AS titles
FROM title_counts GROUP BY like_count
"""


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and maximum of on-time ratings per movie and day.

    A day's aggregates are final one week after it ends. Rows that arrive late, or whose load time
    precedes their rating time, are routed to a side table.
    """
    job = DailyRatingTracker(spark, scratch_path(spark, "stream"))
    return job.catch_up(table_path(data_dir, "ratings")).daily_ratings()


STREAM_DAILY_MOVIE_RATINGS_SQL = f"""
WITH {sql.SCORES}
SELECT movie_id, (rated_at AT TIME ZONE 'UTC')::DATE AS rating_day, count(*) AS rating_count,
       avg(rating) AS mean_rating, max(rating) AS top_rating
FROM on_scale WHERE loaded_at BETWEEN rated_at AND rated_at + INTERVAL 168 HOUR GROUP BY ALL
"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies rated highly by the most users in each seven-day sliding window.

    Windows slide by one day and count distinct users. A late row updates every past window that
    contains it.
    """
    job = TrendingChart(spark, scratch_path(spark, "stream"))
    return job.catch_up(table_path(data_dir, "ratings")).chart.read()


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {sql.PICKS}, windowed AS (
    SELECT (rated_at AT TIME ZONE 'UTC')::DATE - unnest(range(7))::INT AS window_start, *
    FROM eligible WHERE rating >= 4 AND rated_at IS NOT NULL
), counted AS (
    SELECT window_start, movie_id, count(DISTINCT user_id) AS user_count FROM windowed GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY user_count DESC, movie_id)::INT
       AS position,
       movie_id, user_count
FROM counted QUALIFY position <= 10
"""


def stream_session_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, with the highest-rated movie in each.

    A gap of more than 30 minutes ends a session. A late row can extend a session or merge two.
    """
    job = SessionTracker(spark, scratch_path(spark, "stream"))
    return job.catch_up(table_path(data_dir, "ratings")).sessions.read().drop("rating")


STREAM_SESSION_PICKS_SQL = f"""
WITH {sql.PICKS}, paused AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM eligible WHERE rated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM paused
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS rating_count, first(movie_id ORDER BY rating DESC, movie_id) AS movie_id
FROM numbered GROUP BY user_id, sitting
"""
