"""Sessionization of user ratings, with the top-rated movie per session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from reeltally.functions.ratings import preference_sort_key
from reeltally.functions.times import to_microseconds, period_number, utc_day
from reeltally.operators.joins import lookup
from reeltally.operators.picks import eligible_ratings
from reeltally.scratch import materialize
from reeltally.sources.stored import KeyedTable
from reeltally.streaming.feeds import read_rating_stream
from reeltally.streaming.job import StreamJob
from reeltally.streaming.reach import build_date_range_filter

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)


class SessionTracker(StreamJob):
    """Maintains ``sessions``, replacing those that a late row extends or merges.

    Spark's session windows require a watermark, which would drop late rows. Sessions are stored
    sorted by time, and a batch reads only those that overlap or adjoin its own dates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sessions = KeyedTable(
            spark,
            self.path("sessions"),
            "user_id bigint, session_start timestamp, session_end timestamp,"
            " rating_count bigint, movie_id bigint, rating double",
            ["session_start", "user_id"],
        )

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        ratings = eligible_ratings(
            read_rating_stream(self.spark, source, files_per_batch)
        )
        return ratings.where(col("rated_at").isNotNull()).drop("loaded_at")

    def commit(self, batch: DataFrame, version: int) -> None:
        new_spans = materialize(_spans(batch))
        date_filter = build_date_range_filter(
            new_spans.select(utc_day("session_start").alias("day")), _overlaps_day_range
        )
        stored_sessions = self.sessions.read(
            version, lambda df: _find_affected_sessions(df, new_spans), date_filter
        )
        affected_sessions = materialize(stored_sessions)
        self.sessions.replace(
            version,
            affected_sessions,
            _merge_overlapping_spans(affected_sessions.unionByName(new_spans)),
        )


def _spans(ratings: DataFrame) -> DataFrame:
    """Pre-aggregate ratings into one span per user and 30-minute tumbling window.

    Rows in the same window always belong to the same session. The number of spans per user is
    bounded by the time range, regardless of the row count.
    """
    rated_at = col("rated_at")
    point_spans = ratings.withColumns(
        {"session_start": rated_at, "session_end": rated_at, "rating_count": lit(1)}
    )
    return _aggregate_spans(point_spans, period_number(rated_at, SESSION_GAP))


def _overlaps_day_range(first: Column, last: Column) -> Column:
    day_micros = lit(to_microseconds(timedelta(days=1)))
    gap_micros = to_microseconds(SESSION_GAP)
    range_start, range_end = map(
        timestamp_micros,
        (first * day_micros - gap_micros, (last + 1) * day_micros + gap_micros),
    )
    return (col("session_start") <= range_end) & (col("session_end") >= range_start)


def _find_affected_sessions(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Return sessions within ``SESSION_GAP`` of the time range covered by their user's new spans."""
    user_bounds = spans.groupBy("user_id").agg(
        F.min("session_start").alias("earliest"), F.max("session_end").alias("latest")
    )
    is_out_of_range = _exceeds_session_gap(
        "session_end", "earliest"
    ) | _exceeds_session_gap("latest", "session_start")
    return lookup(sessions, user_bounds, "user_id").where(~is_out_of_range)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", _exceeds_session_gap(max_previous_end, "session_start")
    )
    return _aggregate_spans(flagged_spans, count_if("opens").over(user_window))


def _exceeds_session_gap(earlier: Column | str, later: Column | str) -> Column:
    return unix_micros(later) - unix_micros(earlier) > to_microseconds(SESSION_GAP)


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("group", group_key)
        .groupBy("user_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("rating_count").alias("rating_count"),
            F.min(preference_sort_key())["item"].alias("movie_id"),
            F.max("rating").alias("rating"),
        )
        .drop("group")
    )
