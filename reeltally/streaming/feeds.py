"""Streaming file sources.

Each file is read once, regardless of its age. Files are processed in modification time order, which
matches load order if each load is written as it arrives. No job's result depends on that order.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reeltally import filesystem
from reeltally.sources.lines import is_line_table, scan_text
from reeltally.sources.tables import LINE_SCHEMA, RATING_SCHEMA

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

# Spark ignores files older than maxFileAge (default: one week) relative to the newest file.
# Backfills often preserve old modification times, so the limit is effectively disabled.
_MAX_FILE_AGE = "3650000d"


def read_rating_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream typed ratings from a Parquet file or directory."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(RATING_SCHEMA)
        .parquet(_to_stream_path(spark, path))
    )


def read_line_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    offsets: bool = False,
) -> DataFrame:
    """Stream a line table or text files.

    Use ``sources.lines.to_positioned_lines`` to convert each batch to lines.
    """
    reader = _create_stream_reader(spark, files_per_batch)
    if is_line_table(path):
        return reader.schema(LINE_SCHEMA).parquet(_to_stream_path(spark, path))
    return scan_text(reader, _to_stream_path(spark, path), offsets)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, latestFirst=False, maxFileAge=_MAX_FILE_AGE
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path, which streaming sources reject, to a glob that matches it."""
    if not filesystem.is_file(spark, path):
        return path
    parent_dir, file_name = posixpath.split(filesystem.escape(path))
    return posixpath.join(parent_dir, "{" + file_name.replace(",", r"\,") + "}")
