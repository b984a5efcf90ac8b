"""Stored table of each user's current rating per movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from reeltally.operators.picks import eligible_ratings
from reeltally.sources.stored import KeyedTable
from reeltally.sources.tables import RATING_SCHEMA


def open_current_rating_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the current ratings table, keyed by user and movie."""
    return KeyedTable(spark, path, RATING_SCHEMA, ["user_id", "movie_id"])


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie by ``rated_at``.

    Ties go to the latest ``loaded_at``, then the highest rating. A null ``rated_at`` is treated as
    oldest. Any rating value is accepted except null and NaN.
    """
    return (
        eligible_ratings(ratings, floor=None)
        .groupBy("user_id", "movie_id")
        .agg(F.max(struct("rated_at", "loaded_at", "rating")).alias("last"))
        .select("user_id", "movie_id", "last.rating", "last.rated_at", "last.loaded_at")
    )


def upsert_ratings(table: KeyedTable, ratings: DataFrame) -> None:
    """Upsert ratings. A late-arriving row does not overwrite one with a later ``rated_at``."""
    table.merge(table.next_version(), current_ratings(ratings), current_ratings)
