"""Streaming ingestion and deduplication of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, when

from reeltally.functions.ratings import RATING_KEY_COLUMNS
from reeltally.jobs.ingest import QUARANTINE_COLUMNS, RATING_COLUMNS
from reeltally.scratch import materialize
from reeltally.sources import formats
from reeltally.sources.lines import to_positioned_lines
from reeltally.sources.stored import AppendTable, KeyedTable
from reeltally.streaming.feeds import read_line_stream, read_rating_stream
from reeltally.streaming.job import StreamJob

COUNTER_BY_STATUS = {
    formats.HEADER: "header_skipped",
    formats.FIELD_COUNT: "invalid_lines",
    formats.BAD_NUMBER: "invalid_ratings",
    formats.VALID: "valid_lines",
}


class RatingLoader(StreamJob):
    """Parses rating lines into typed ``ratings``, a ``quarantine`` and per-file ``counters``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ratings = AppendTable(
            spark,
            self.path("ratings"),
            "file_name string, user_id string, movie_id string, rating double, rated_at timestamp",
        )
        self.quarantine = AppendTable(
            spark,
            self.path("quarantine"),
            "file_name string, line string, reason string",
        )
        counter_fields = ", ".join(
            f"{name} bigint" for name in COUNTER_BY_STATUS.values()
        )
        self.counters = KeyedTable(
            spark,
            self.path("counters"),
            f"file_name string, {counter_fields}",
            ["file_name"],
        )

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        return read_line_stream(self.spark, source, files_per_batch)

    def commit(self, batch: DataFrame, version: int) -> None:
        invalid_line = when(~formats.has_status(formats.VALID), col("line")).alias(
            "line"
        )
        parsed = materialize(
            formats.parse_ratings(to_positioned_lines(batch)).select(
                *RATING_COLUMNS, "status", invalid_line
            )
        )
        self.ratings.append(version, formats.select_valid_rows(parsed, *RATING_COLUMNS))
        self.quarantine.append(version, formats.rejected(parsed, *QUARANTINE_COLUMNS))
        status_counts = [
            count_if(formats.has_status(status)).alias(name)
            for status, name in COUNTER_BY_STATUS.items()
        ]
        self.counters.merge(
            version, parsed.groupBy("file_name").agg(*status_counts), _sum_counters
        )


class RatingDeduplicator(StreamJob):
    """Appends each distinct rating to ``ratings`` once, no matter how late duplicates arrive.

    Uses a stateful aggregation rather than ``dropDuplicates``, which would shuffle every duplicate
    to one task. A rating is new if and only if the first and last batch containing it are the same.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
        self.ratings = AppendTable(spark, self.path("ratings"), schema)

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        # In a stream, current_timestamp() is the batch start time, which is checkpointed for replay.
        return (
            read_rating_stream(self.spark, source, files_per_batch)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*RATING_KEY_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        self.ratings.append(version, batch.where("is_new"))


def _sum_counters(counters: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in COUNTER_BY_STATUS.values())
    return counters.groupBy("file_name").agg(*totals)
