"""Daily rating aggregates per movie, based on event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reeltally.functions.ratings import is_on_scale
from reeltally.functions.times import (
    ALLOWED_DELAY,
    load_delay,
    to_microseconds,
    utc_day,
)
from reeltally.sources.stored import AppendTable, KeyedTable
from reeltally.sources.tables import RATING_SCHEMA
from reeltally.streaming.feeds import read_rating_stream
from reeltally.streaming.job import StreamJob


class DailyRatingTracker(StreamJob):
    """Aggregates on-time ratings into ``days`` and appends the rest to ``set_aside``.

    A row is on time if it is loaded within a week after it was rated. A watermark is not used
    because it would define lateness relative to other rows and silently drop late ones. Loads are
    read in order, so a batch updates only the stored days in its last week; any other order gives
    the same result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = KeyedTable(
            spark,
            self.path("days"),
            "movie_id bigint, rating_day date,"
            " rating_count bigint, rating_sum double, top_rating double",
            ["rating_day", "movie_id"],
        )
        self.set_aside = AppendTable(spark, self.path("set_aside"), RATING_SCHEMA)

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        return read_rating_stream(self.spark, source, files_per_batch).where(
            is_on_scale()
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        is_on_time = col("rated_at").isNotNull() & load_delay().between(
            0, to_microseconds(ALLOWED_DELAY)
        )
        self.set_aside.append(version, batch.where(~is_on_time))
        partial_aggregates = batch.where(is_on_time).select(
            "movie_id",
            utc_day("rated_at").alias("rating_day"),
            lit(1).alias("rating_count"),
            col("rating").alias("rating_sum"),
            col("rating").alias("top_rating"),
        )
        self.days.merge(
            version,
            _merge_daily_aggregates(partial_aggregates),
            _merge_daily_aggregates,
        )

    def daily_ratings(self) -> DataFrame:
        """Return the rating count, mean and maximum per movie and day."""
        mean_rating = (col("rating_sum") / col("rating_count")).alias("mean_rating")
        return self.days.read().select(
            "movie_id", "rating_day", "rating_count", mean_rating, "top_rating"
        )


def _merge_daily_aggregates(days: DataFrame) -> DataFrame:
    return days.groupBy("movie_id", "rating_day").agg(
        F.sum("rating_count").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("top_rating").alias("top_rating"),
    )
