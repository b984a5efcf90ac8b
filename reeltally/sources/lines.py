"""Read text input as one row per line.

The input is a file, directory or glob of UTF-8 text files, or a *line table*: Parquet with the
columns ``file_name``, ``byte_offset`` and ``line``, identified by its ``.parquet`` suffix.
In both cases the result has ``file_name``, ``line``, ``is_first`` (true for a file's first line)
and, optionally, ``byte_offset``. For a glob, ``file_name`` is the path starting at the first
wildcard segment, so that files with the same name in different directories remain distinct.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pandas_udf,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from reeltally import filesystem
from reeltally.operators.joins import lookup
from reeltally.scratch import materialize
from reeltally.sources.tables import LINE_SCHEMA, TABLE_SUFFIX

_BYTE_ORDER_MARK_SIZE = 3
_SPLIT_KEYS = ["file_path", "split_start"]


def read_lines(spark: SparkSession, path: str, offsets: bool = False) -> DataFrame:
    """Read lines in one pass without a shuffle. For text files, ``offsets`` adds a second pass."""
    if is_line_table(path):
        return to_positioned_lines(
            spark.read.schema(LINE_SCHEMA).parquet(path), offsets
        )
    return to_positioned_lines(scan_text(spark.read, path, offsets), offsets)


def is_line_table(path: str) -> bool:
    """Return whether the path refers to a line table rather than text files."""
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def scan_text(
    reader: DataFrameReader | DataStreamReader, path: str, offsets: bool
) -> DataFrame:
    """Read text records with their file split metadata, as input for ``to_positioned_lines``.

    With ``offsets``, only line feeds delimit records, so that carriage returns can be counted.
    """
    records_df = reader.text(path, lineSep="\n" if offsets else None)
    relative_path = col("_metadata.file_name")
    if (depth := filesystem.glob_root_depth(records_df.sparkSession, path)) is not None:
        root_pattern = f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/"
        relative_path = regexp_replace("_metadata.file_path", root_pattern, "")
    return records_df.select(
        "_metadata.file_path",
        relative_path.alias("file_name"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


def to_positioned_lines(raw_df: DataFrame, offsets: bool = False) -> DataFrame:
    """Convert a line table, or unshuffled ``scan_text`` output, to lines with position columns."""
    if "byte_offset" not in raw_df.columns:
        if not offsets:
            return _with_first_flag(raw_df)
        raw_df = _to_line_table(raw_df)
    lines_df = raw_df.withColumn("is_first", col("byte_offset") == 0)
    return lines_df if offsets else lines_df.drop("byte_offset")


def _with_first_flag(raw_df: DataFrame) -> DataFrame:
    is_first = (col("split_start") == 0) & (_byte_offset_in_split() == 0)
    return raw_df.select(
        _file_name(), _decode_line("value"), is_first.alias("is_first")
    )


def _to_line_table(raw_df: DataFrame) -> DataFrame:
    """Compute byte offsets from cumulative line sizes per split and split sizes per file.

    The lines are materialized between the two steps because separate scans may use different split
    boundaries.
    """
    records_df = _split_on_bare_carriage_returns(raw_df)
    lines_df = materialize(records_df.withColumn("before", _byte_offset_in_split()))
    file_window = Window.partitionBy("file_path")
    # The reader strips a leading byte order mark, and the last line may have no line feed.
    unread_bytes = col("file_size") - F.sum("size").over(file_window)
    has_bom = unread_bytes.isin(_BYTE_ORDER_MARK_SIZE, _BYTE_ORDER_MARK_SIZE - 1)
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEYS, "file_size")
        .agg(F.sum(_size_with_line_end()).alias("size"))
        .select(
            *_SPLIT_KEYS,
            (
                F.sum("size").over(file_window.orderBy("split_start")) - col("size")
            ).alias("base"),
            when(has_bom, _BYTE_ORDER_MARK_SIZE).otherwise(0).alias("mark"),
        )
    )
    offset = col("base") + col("before")
    return lookup(lines_df, splits_df, _SPLIT_KEYS).select(
        _file_name(),
        when(offset == 0, offset).otherwise(offset + col("mark")).alias("byte_offset"),
        _decode_line(replace("value", lit("\r"))),
    )


def _split_on_bare_carriage_returns(raw_df: DataFrame) -> DataFrame:
    """Split records on bare carriage returns.

    Decoding as Latin-1 preserves every byte, whereas UTF-8 would replace invalid sequences.
    """
    segments = split(decode(col("value").cast("binary"), "ISO-8859-1"), r"\r(?!\z)")
    exploded_df = raw_df.withColumn("value", explode(segments))
    return exploded_df.withColumn("value", encode("value", "ISO-8859-1").cast("string"))


def _byte_offset_in_split() -> Column:
    """Return each line's byte offset in its split, as a running total of sizes in scan order.

    Spark's text source exposes no offsets, and a window function would shuffle all the text.
    Instead, two numbers per line go to a pandas UDF via Arrow, while the text stays in the JVM.
    """

    @pandas_udf("bigint")
    def running_total(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        last_split_id, last_end_offset = None, 0
        for split_ids, sizes in batches:
            end_offsets = sizes.astype(np.int64).groupby(split_ids, sort=False).cumsum()
            end_offsets[split_ids == last_split_id] += last_end_offset
            last_split_id = split_ids.iloc[-1]
            last_end_offset = end_offsets.iloc[-1]
            yield end_offsets - sizes

    return running_total.asNondeterministic()(
        xxhash64(*_SPLIT_KEYS), _size_with_line_end()
    )


def _size_with_line_end() -> Column:
    return octet_length("value") + 1


def _decode_line(value: Column | str) -> Column:
    return make_valid_utf8(value).alias("line")


def _file_name() -> Column:
    """Decode the file name, which Spark reports percent-encoded."""
    return url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name")
