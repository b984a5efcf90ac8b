"""Streaming jobs that maintain like counts and like-count buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from reeltally.filesystem import get_completion_time
from reeltally.incremental.likes import (
    apply_like_deltas,
    compute_like_deltas,
    sum_likes,
)
from reeltally.incremental.picks import open_pick_table
from reeltally.operators.catalog import extract_catalog_titles
from reeltally.operators.likes import group_titles_by_count, count_likes
from reeltally.operators.picks import top_picks
from reeltally.scratch import materialize
from reeltally.sources.formats import select_valid_rows, parse_named_picks
from reeltally.sources.lines import to_positioned_lines
from reeltally.sources.sinks import read_table, write_table
from reeltally.sources.stored import KeyedTable
from reeltally.streaming.feeds import read_line_stream, read_rating_stream
from reeltally.streaming.job import StreamJob

_COUNT_SCHEMA = "title string, like_count bigint"


class LikeCounter(StreamJob):
    """Maintains like ``counts`` per title from a stream of ratings.

    Each user's previous pick is read from ``picks``, so a changed pick decrements the old title and
    increments the new one. Titles are snapshotted on the first run and reused afterwards, since a
    like must be subtracted from the same title it was added to.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self.picks = open_pick_table(spark, self.path("picks"))
        self.counts = KeyedTable(
            spark, self.path("title_counts"), _COUNT_SCHEMA, ["title"]
        )
        if get_completion_time(spark, self.path("titles")) is None:
            write_table(
                extract_catalog_titles(movies), self.path("titles"), replace=True
            )
        self._titles = read_table(spark, self.path("titles"))

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        return read_rating_stream(self.spark, source, files_per_batch).select(
            *self.picks.columns
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        previous_picks = self.picks.revise(version, top_picks(batch), top_picks)
        deltas = compute_like_deltas(previous_picks, self.picks.written_at(version))
        apply_like_deltas(
            self.counts, version, deltas.join(self._titles, "movie_id").drop("movie_id")
        )


class BucketTracker(StreamJob):
    """Maintains like ``counts`` per title and their ``buckets`` from a stream of named pick lines.

    Only buckets that gained or lost a title are rebuilt.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = KeyedTable(
            spark, self.path("title_counts"), _COUNT_SCHEMA, ["title"]
        )
        self.buckets = KeyedTable(
            spark,
            self.path("buckets"),
            "like_count bigint, title_count bigint, titles array<string>",
            ["like_count"],
        )

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        return read_line_stream(self.spark, source, files_per_batch)

    def commit(self, batch: DataFrame, version: int) -> None:
        named_picks = select_valid_rows(
            parse_named_picks(to_positioned_lines(batch)), "movie_name"
        )
        previous_counts = self.counts.revise(
            version, count_likes(named_picks), sum_likes
        )
        updated_counts = self.counts.written_at(version)
        changes = previous_counts.union(updated_counts)
        affected_buckets = materialize(
            self.buckets.rows_like(changes, ["like_count"], before=version)
        )
        bucket_titles = affected_buckets.select(
            explode("titles").alias("title"), "like_count"
        )
        rebuilt = group_titles_by_count(
            bucket_titles.join(updated_counts, "title", "anti").union(updated_counts)
        )
        updated_buckets = rebuilt.withColumn(
            "title_count", size("titles").cast("bigint")
        )
        self.buckets.replace(version, affected_buckets, updated_buckets)
