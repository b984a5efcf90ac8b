"""Ingest raw text files into typed Parquet tables. Rerunning a job overwrites its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reeltally.jobs.result import JobResult
from reeltally.operators.catalog import count_name_conflicts
from reeltally.scratch import materialize
from reeltally.sources.formats import (
    VALID,
    select_valid_rows,
    has_status,
    parse_catalog,
    parse_catalog_csv,
    parse_ratings,
    rejected,
)
from reeltally.sources.lines import read_lines
from reeltally.sources.sinks import validate_output_paths, write_table

RATING_COLUMNS = ("file_name", "user_id", "movie_id", "rating", "rated_at")
CLEAN_CATALOG_COLUMNS = ("movie_id", "title", "release_year", "genres")
QUARANTINE_COLUMNS = ("file_name", "line")


def load_ratings(
    spark: SparkSession, ratings_path: str, table_path: str, quarantine_path: str
) -> JobResult:
    """Load valid rating lines into a table and write rejected lines to a quarantine table."""
    validate_output_paths(spark, [ratings_path], [table_path, quarantine_path])
    parsed_df = parse_ratings(read_lines(spark, ratings_path))
    return _load_with_quarantine(parsed_df, RATING_COLUMNS, table_path, quarantine_path)


def load_clean_catalog(
    spark: SparkSession, catalog_path: str, table_path: str, quarantine_path: str
) -> JobResult:
    """Load the catalog as CSV with release years and genre lists, quarantining invalid lines."""
    validate_output_paths(spark, [catalog_path], [table_path, quarantine_path])
    parsed_df = parse_catalog_csv(read_lines(spark, catalog_path))
    return _load_with_quarantine(
        parsed_df, CLEAN_CATALOG_COLUMNS, table_path, quarantine_path
    )


def load_catalog_names(
    spark: SparkSession, catalog_path: str, table_path: str
) -> JobResult:
    """Load one raw name per movie ID, with counts that flag duplicate and conflicting names."""
    validate_output_paths(spark, [catalog_path], [table_path])
    catalog_df = select_valid_rows(
        parse_catalog(read_lines(spark, catalog_path)), "movie_id", "movie_name"
    )
    return JobResult(
        write_table(count_name_conflicts(catalog_df), table_path, replace=True)
    )


def _load_with_quarantine(
    parsed_df: DataFrame, columns: Sequence[str], table_path: str, quarantine_path: str
) -> JobResult:
    """Write rejected and valid rows, materializing the input so it is parsed only once.

    The quarantine is written first, so a complete table implies a complete quarantine.
    """
    rejected_line = when(~has_status(VALID), col("line"))
    required_columns = dict.fromkeys([*columns, *QUARANTINE_COLUMNS, "status"])
    parsed_df = materialize(
        parsed_df.withColumn("line", rejected_line).select(*required_columns)
    )
    write_table(rejected(parsed_df, *QUARANTINE_COLUMNS), quarantine_path, replace=True)
    return JobResult(
        write_table(select_valid_rows(parsed_df, *columns), table_path, replace=True)
    )
