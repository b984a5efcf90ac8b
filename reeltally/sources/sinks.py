"""Output sinks for sorted TSV files and Parquet tables.

Writing to an existing directory is an error unless ``replace`` is set. Even then, nothing is
deleted: the old directory is backed up next to the new one, so a mistyped path cannot lose data.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    split,
    when,
)
from pyspark.sql.types import StructType

from reeltally import filesystem
from reeltally.operators.ordering import sort_across_partitions

logger = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def tab_separated(*columns: str) -> Column:
    """Concatenate the columns into a tab-separated line, without quoting or escaping."""
    return concat_ws("\t", *(col(name).cast("string") for name in columns))


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[str],
    replace: bool = False,
) -> None:
    """Write ``columns`` as tab-separated lines, sorted ascending by ``order`` across part files.

    ``order`` may include columns that are not written.
    """
    lines_df = sort_across_partitions(df, order).select(
        _escape_byte_order_mark(tab_separated(*columns))
    )
    _create_writer(lines_df, path, replace).option("maxRecordsPerFile", 0).text(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_tsv``. Only the last column may contain tabs."""
    struct_type = StructType.fromDDL(schema)
    values = split("value", "\t", len(struct_type))
    return spark.read.text(filesystem.escape(path)).select(
        [
            values[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(struct_type)
        ]
    )


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a Parquet table and return a scan of it."""
    _create_writer(df, path, replace).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape(path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``, raising an error if it is missing or incomplete."""
    if filesystem.get_completion_time(spark, path) is None:
        raise FileNotFoundError(f"there is no finished table at {path}")
    return spark.read.parquet(filesystem.escape(path))


def validate_output_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Reject output paths that overlap an input or each other, before anything is replaced."""
    for index, output in enumerate(outputs):
        for other in [*inputs, *map(filesystem.escape, outputs[:index])]:
            if filesystem.paths_overlap(spark, output, other):
                raise ValueError(f"output folder {output} overlaps {other}")


def _create_writer(df: DataFrame, path: str, replace: bool) -> DataFrameWriter:
    spark = df.sparkSession
    if replace and filesystem.exists(spark, path):
        backup_path = filesystem.set_aside(spark, path)
        logger.info("the earlier %s is kept as %s", path, backup_path)
    return df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS)


def _escape_byte_order_mark(line: Column) -> Column:
    """Double a byte order mark in the data at the start of a file, since readers strip the first."""
    first_id_of_partition = shiftleft(spark_partition_id().cast("bigint"), 33)
    is_first_line = monotonically_increasing_id() == first_id_of_partition
    escaped_line = concat(lit(_BYTE_ORDER_MARK), line)
    return when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), escaped_line
    ).otherwise(line)
