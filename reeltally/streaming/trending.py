"""Top movies per sliding window, ranked by the number of distinct users who rated them highly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    least,
    lit,
    sequence,
)

from reeltally.functions.ratings import is_high_rating
from reeltally.functions.times import utc_day
from reeltally.operators.ordering import top_per_group
from reeltally.operators.partitions import estimate_task_count
from reeltally.scratch import materialize
from reeltally.sources.stored import KeyedTable
from reeltally.streaming.feeds import read_rating_stream
from reeltally.streaming.job import StreamJob
from reeltally.streaming.reach import build_date_range_filter

WINDOW_DAYS = 7
CHART_SIZE = 10

_VOTE_KEYS = ["user_id", "movie_id"]
_CHART_KEYS = ["window_start", "movie_id"]


class TrendingChart(StreamJob):
    """Maintains the ``chart`` for each seven-day sliding window, updating it for late rows.

    ``votes`` stores the days on which a user rated a movie highly, so a batch can determine which
    windows have not counted that user yet. A batch reads only days that share a window with its own.
    ``counts`` never decrease, so a window's new chart can be computed from its previous chart and
    the updated counts alone.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.votes = KeyedTable(
            spark,
            self.path("votes"),
            "user_id bigint, movie_id bigint, day date",
            ["day", *_VOTE_KEYS],
        )
        self.counts = KeyedTable(
            spark,
            self.path("counts"),
            "window_start date, movie_id bigint, user_count bigint",
            _CHART_KEYS,
        )
        self.chart = KeyedTable(
            spark,
            self.path("chart"),
            "window_start date, position int, movie_id bigint, user_count bigint",
            ["window_start", "position"],
        )

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        ratings = read_rating_stream(self.spark, source, files_per_batch)
        high_ratings = ratings.where(is_high_rating() & col("rated_at").isNotNull())
        return high_ratings.select(*_VOTE_KEYS, utc_day("rated_at").alias("day"))

    def commit(self, batch: DataFrame, version: int) -> None:
        self.votes.upsert(version, batch.distinct())
        new_votes = self.votes.written_at(version)
        date_filter = build_date_range_filter(new_votes.select("day"), _shares_window)
        existing_votes = materialize(
            self.votes.rows_like(new_votes, _VOTE_KEYS, version, date_filter)
        )
        votes = existing_votes.union(new_votes)
        num_partitions = estimate_task_count(votes, fan_out=WINDOW_DAYS)
        deltas = _count_per_window(
            _compute_window_contributions(votes, 1).union(
                _compute_window_contributions(existing_votes, -1)
            ),
            num_partitions,
        )
        self.counts.merge(version, deltas.where(col("user_count") > 0), _sum_counts)

        updated_counts = self.counts.written_at(version)
        previous_chart = self.chart.rows_like(
            updated_counts, ["window_start"], before=version
        ).drop("position")
        candidates = previous_chart.join(
            updated_counts, _CHART_KEYS, "anti"
        ).unionByName(updated_counts)
        # Stored counts compress so well that a single scan partition would have too many rows to sort.
        candidates = candidates.repartition(num_partitions, "movie_id")
        sort_order = [desc("user_count"), "movie_id"]
        self.chart.upsert(
            version, top_per_group(candidates, ["window_start"], sort_order, CHART_SIZE)
        )


def _shares_window(first: Column, last: Column) -> Column:
    margin_days = WINDOW_DAYS - 1
    return col("day").between(
        *map(date_from_unix_date, (first - margin_days, last + margin_days))
    )


def _compute_window_contributions(votes: DataFrame, sign: int) -> DataFrame:
    """Count the windows in which each vote is the user's first for that movie, as ``claimed``."""
    previous_day = lag("day").over(Window.partitionBy(*_VOTE_KEYS).orderBy("day"))
    num_windows = least(datediff("day", previous_day), lit(WINDOW_DAYS))
    return (
        votes.repartition(estimate_task_count(votes), *_VOTE_KEYS)
        .select(
            "movie_id",
            "day",
            num_windows.alias("claimed"),
            lit(sign).alias("user_count"),
        )
        .where(col("claimed") > 0)
    )


def _count_per_window(contributions: DataFrame, num_partitions: int) -> DataFrame:
    """Sum contributions per movie and window, with no shuffle after the explode.

    Identical contributions are pre-aggregated to avoid skew, leaving only a few rows per day even
    for the most popular movie.
    """
    return _sum_counts(
        contributions.groupBy("movie_id", "day", "claimed")
        .agg(F.sum("user_count").alias("user_count"))
        .repartition(num_partitions, "movie_id")
        .withColumn("days_back", explode(sequence(lit(0), col("claimed") - 1)))
        .withColumn("window_start", date_sub("day", "days_back"))
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_CHART_KEYS).agg(F.sum("user_count").alias("user_count"))
