"""Stored catalog table that keeps the latest name for each movie (last write wins).

Each delivery is one catalog file, and file names sort in delivery order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from reeltally.sources.formats import select_valid_rows, parse_catalog
from reeltally.sources.stored import KeyedTable


def open_catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the catalog table, which also tracks the first and last file containing each movie."""
    schema = "movie_id string, movie_name string, first_file string, last_file string"
    return KeyedTable(spark, path, schema, ["movie_id"])


def upsert_catalog_files(table: KeyedTable, catalog_lines: DataFrame) -> None:
    """Upsert complete files, read with offsets. Within a file, the last line per id is kept."""
    entries = select_valid_rows(
        parse_catalog(catalog_lines),
        "movie_id",
        "movie_name",
        "file_name",
        "byte_offset",
    )
    updates = entries.groupBy("movie_id").agg(
        max_by("movie_name", struct("file_name", "byte_offset")).alias("movie_name"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )
    table.merge(table.next_version(), updates, _keep_latest_entries)


def _keep_latest_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("movie_id").agg(
        max_by("movie_name", struct("last_file", "movie_name")).alias("movie_name"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
    )
