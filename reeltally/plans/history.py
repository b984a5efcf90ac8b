"""Queries about picks, likes and loads over time."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import history, loads
from reeltally.plans import definitions as sql
from reeltally.sources.tables import read_movies, read_ratings

_BY_MONTH = f"""{sql.PICKS}, by_month AS (
    SELECT user_id, movie_id, rating,
           date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM eligible WHERE rated_at IS NOT NULL
)"""


def pick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each user's top pick as validity intervals (SCD Type 2).

    Supports point-in-time lookups. An interval ends when another movie becomes the top pick; the
    current interval has a null ``valid_to``.
    """
    return history.pick_history(read_ratings(spark, data_dir))


PICK_HISTORY_SQL = f"""
WITH {sql.PICKS}, standing AS (
    SELECT DISTINCT user_id, rated_at,
           arg_min(movie_id, (-rating, movie_id)) OVER (PARTITION BY user_id ORDER BY rated_at)
           AS movie_id
    FROM eligible WHERE rated_at IS NOT NULL
), changes AS (
    FROM standing
    QUALIFY movie_id IS DISTINCT FROM lag(movie_id) OVER (PARTITION BY user_id ORDER BY rated_at)
)
SELECT user_id, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS valid_to, movie_id
FROM changes
"""


def like_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose top pick changed directly from one movie to another, per movie pair.

    Shows which movies replace a given movie as the top pick.
    """
    return history.like_flows(read_ratings(spark, data_dir))


LIKE_FLOWS_SQL = f"""
WITH periods AS ({PICK_HISTORY_SQL})
SELECT a.movie_id AS former_movie_id, b.movie_id, count(DISTINCT a.user_id) AS user_count
FROM periods a JOIN periods b ON a.user_id = b.user_id AND a.valid_to = b.valid_from GROUP BY ALL
"""


def monthly_like_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 most-liked movies, with their rank in the previous month.

    Picks are computed from each month's ratings only. The previous rank may exceed 20, and is null
    if nobody picked the movie in the previous month.
    """
    return history.monthly_like_chart(read_ratings(spark, data_dir))


MONTHLY_LIKE_CHART_SQL = f"""
WITH {_BY_MONTH}, ranked AS (
    SELECT month_start,
           row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, movie_id)::INT
           AS position,
           movie_id, count(*) AS like_count
    FROM ({sql.best_per_user_sql("by_month", ", month_start")}) GROUP BY month_start, movie_id
)
SELECT chart.*, earlier.position AS previous_position
FROM ranked chart LEFT JOIN ranked earlier
ON earlier.movie_id = chart.movie_id AND earlier.month_start + INTERVAL 1 MONTH = chart.month_start
WHERE chart.position <= 20
"""


def like_counts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's all-time like count at each month end, with likes gained and lost.

    Backfills the snapshots that a monthly run would have recorded. Months with no change are
    omitted.
    """
    return history.like_counts_over_time(read_ratings(spark, data_dir))


LIKE_COUNTS_OVER_TIME_SQL = f"""
WITH {_BY_MONTH}, so_far AS (
    SELECT months.month_start, user_id, movie_id, rating
    FROM (SELECT DISTINCT month_start FROM by_month) months
    JOIN by_month ON by_month.month_start <= months.month_start
), standing AS (
    SELECT *, lag(movie_id) OVER (PARTITION BY user_id ORDER BY month_start) AS former
    FROM ({sql.best_per_user_sql("so_far", ", month_start")})
), fans AS (
    SELECT movie_id, month_start, if(movie_id = former, 'kept', 'gained') AS kind FROM standing
    UNION ALL SELECT former, month_start, 'lost' FROM standing WHERE former <> movie_id
)
SELECT movie_id, month_start, count(*) FILTER (kind = 'gained') AS gained,
       count(*) FILTER (kind = 'lost') AS lost, count(*) FILTER (kind <> 'lost') AS like_count
FROM fans GROUP BY ALL HAVING gained + lost > 0
"""


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, out-of-range, unknown-movie, late and duplicate rows per load day.

    Helps identify the day a feed broke. A row may fall into several categories, and is late if it
    was loaded more than a week after it was rated.
    """
    return loads.daily_load_audit(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


DAILY_LOAD_AUDIT_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id, rating, rated_at ORDER BY loaded_at
    ) AS copy_number
    FROM ratings
)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL)
       AS incomplete_rows,
       count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) AS off_scale_rows,
       count(movie_id) - count(listed) AS unknown_movie_rows,
       count(*) FILTER (loaded_at > rated_at + INTERVAL 168 HOUR) AS late_rows,
       count(*) FILTER (copy_number > 1) AS repeated_rows
FROM numbered LEFT JOIN (SELECT DISTINCT movie_id, true AS listed FROM movies) USING (movie_id)
GROUP BY load_day
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with a spike in a movie's number of raters.

    A burst has at least ten raters and more than five times the daily mean of the preceding 28
    days, and may indicate vote manipulation.
    """
    return loads.rating_bursts(read_ratings(spark, data_dir))


RATING_BURSTS_SQL = f"""
WITH {sql.SCORES}, days AS (
    SELECT movie_id, rating_day, count(*) AS rater_count, avg(score) AS mean_score
    FROM (SELECT movie_id, (rated_at AT TIME ZONE 'UTC')::DATE AS rating_day, user_id,
                 max(rating) AS score
          FROM on_scale WHERE rated_at IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT d.movie_id, d.rating_day, d.rater_count,
       coalesce(sum(p.rater_count), 0)::BIGINT AS prior_raters, d.mean_score
FROM days d LEFT JOIN days p
ON p.movie_id = d.movie_id AND d.rating_day - p.rating_day BETWEEN 1 AND 28
WHERE d.rater_count >= 10 GROUP BY ALL HAVING 28 * d.rater_count > 5 * prior_raters
"""


def likes_without_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose like count changes when burst ratings are excluded.

    Measures how much bursts distort the counts and which movies lose likes as a result.
    """
    return loads.likes_without_bursts(read_ratings(spark, data_dir))


LIKES_WITHOUT_BURSTS_SQL = f"""
WITH {sql.PICKS}, calm AS (
    FROM (SELECT *, (rated_at AT TIME ZONE 'UTC')::DATE AS rating_day FROM eligible)
    ANTI JOIN ({RATING_BURSTS_SQL}) USING (movie_id, rating_day)
)
SELECT movie_id, count(picks.rating) AS like_count, count(calm_picks.rating) AS calm_like_count
FROM picks FULL JOIN ({sql.best_per_user_sql("calm")}) calm_picks USING (user_id, movie_id)
GROUP BY movie_id HAVING like_count <> calm_like_count
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, grouping users by the month of their first rating.

    Shows whether newer cohorts stay active longer than earlier ones. A user who is inactive for
    some months is counted again when they return.
    """
    return history.rater_retention(read_ratings(spark, data_dir))


RATER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
), cohorts AS (
    SELECT user_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM active GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_month, month_start, cohort_size
"""
