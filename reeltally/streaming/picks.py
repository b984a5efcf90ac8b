"""Streaming jobs that maintain top picks and enrich picks with movie names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.incremental.picks import open_pick_table
from reeltally.operators.catalog import deduplicate_movie_names
from reeltally.operators.joins import LookupTable
from reeltally.operators.picks import top_picks
from reeltally.scratch import materialize
from reeltally.sources.formats import select_valid_rows, parse_catalog, parse_picks
from reeltally.sources.lines import to_positioned_lines
from reeltally.sources.stored import AppendTable
from reeltally.streaming.feeds import read_line_stream, read_rating_stream
from reeltally.streaming.job import StreamJob


class TopPickTracker(StreamJob):
    """Maintains each user's top pick in ``picks``.

    The state holds one movie and rating per user. There is no watermark, since rows are accepted
    no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.picks = open_pick_table(spark, self.path("picks"))

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        return top_picks(read_rating_stream(self.spark, source, files_per_batch))

    def commit(self, batch: DataFrame, version: int) -> None:
        self.picks.upsert(version, batch)


class PickNameEnricher(StreamJob):
    """Joins picks to the catalog, appending matches to ``named`` and the rest to ``unknown``."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog_lines: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        pick_fields = "file_name string, byte_offset bigint, user_id string"
        self.named = AppendTable(
            spark, self.path("named_picks"), f"{pick_fields}, movie_name string"
        )
        self.unknown = AppendTable(
            spark, self.path("unknown_picks"), f"{pick_fields}, movie_id string"
        )
        catalog = select_valid_rows(
            parse_catalog(catalog_lines), "movie_id", "movie_name"
        )
        self._names = LookupTable(deduplicate_movie_names(catalog))

    def read(self, source: str, files_per_batch: int) -> DataFrame:
        return read_line_stream(self.spark, source, files_per_batch, offsets=True)

    def commit(self, batch: DataFrame, version: int) -> None:
        picks = select_valid_rows(
            parse_picks(to_positioned_lines(batch, offsets=True)), *self.unknown.columns
        )
        joined = materialize(self._names.join_to(picks, "movie_id", "left"))
        self.named.append(version, joined.where(col("movie_name").isNotNull()))
        self.unknown.append(version, joined.where(col("movie_name").isNull()))
