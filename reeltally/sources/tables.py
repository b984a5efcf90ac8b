"""Schemas and readers for the typed input tables, stored as Parquet in one data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
LINE_SCHEMA = "file_name string, byte_offset bigint, line string"

TABLE_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return posixpath.join(data_dir, name + TABLE_SUFFIX)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ratings as they were ingested."""
    return spark.read.schema(RATING_SCHEMA).parquet(table_path(data_dir, "ratings"))


def read_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental loads that arrived after those in the ratings table."""
    return spark.read.schema(RATING_SCHEMA).parquet(
        table_path(data_dir, "rating_updates")
    )


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed movie catalog. A movie may have multiple rows or be missing."""
    return spark.read.schema(MOVIE_SCHEMA).parquet(table_path(data_dir, "movies"))
