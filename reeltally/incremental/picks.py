"""Stored table of each user's top pick across all loads so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reeltally.operators.picks import top_picks
from reeltally.sources.stored import KeyedTable


def open_pick_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the picks table. The rating is stored so that later loads can be compared with it."""
    return KeyedTable(
        spark, path, "user_id bigint, movie_id bigint, rating double", ["user_id"]
    )


def merge_picks(table: KeyedTable, ratings: DataFrame) -> None:
    """Merge ratings into the table. A later, lower rating never replaces a higher one."""
    table.merge(table.next_version(), top_picks(ratings), top_picks)


def compare_picks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``status`` of ``new``, ``moved`` (different movie) or ``same``."""
    old_picks = before.select("user_id", col("movie_id").alias("former"))
    status = (
        when(col("former").isNull(), "new")
        .when(col("former") == col("movie_id"), "same")
        .otherwise("moved")
    )
    return after.join(old_picks, "user_id", "left").select(
        *after.columns, status.alias("status")
    )
