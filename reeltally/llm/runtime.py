"""Helpers for running Python on Arrow batches and checkpointing jobs to free shuffle storage."""

import functools
import io
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from reeltally import filesystem
from reeltally.scratch import application_folder, materialize
from reeltally.session import apply_defaults

Batches = Iterable[pa.RecordBatch]
# Columnar task output: one list, NumPy array or Arrow array per column.
Columns = dict[str, object]

# Approximate bytes of text a task processes at a time, chosen so its arrays fit in the CPU cache.
BLOCK_BYTES = 2**20

# Spark's default batch size suits short rows and reaches tens of megabytes with documents. This
# applies unless the session sets its own value, and is never unset because the caller triggers an
# operator's final step.
SESSION_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Applied only during the steps that an operator executes eagerly.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts, converting them to ``schema``.

    If the output depends on batch boundaries and is then shuffled, the input must be sorted
    within partitions so that a retried task produces the same output.
    """
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_with_schema(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused and would otherwise retain this memory through later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_with_schema, schema)


def map_texts(
    text: Column | str,
    func: Callable[..., object],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF, treating null as empty.

    Values from ``extra_cols`` are passed as additional Arrow scalar arguments.
    """
    _prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(data.as_py() or b"", *args) for data, *args in rows], arrow_type
        )

    return apply(
        (col(text) if isinstance(text, str) else text).cast("binary"), *extra_cols
    )


def iter_blocks(
    batches: Batches, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, not counting their first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        block_starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage, clean up its shuffle files, and read it back."""
    with lean_steps(df.sparkSession):
        return materialize(df)


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Run the enclosed writes in small batches, cleaning up shuffle files after each write.

    A materialized table survives executor loss, so its upstream shuffle files are never reread.
    Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    applied_keys = apply_defaults(spark, STEP_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _prepare_session(spark: SparkSession) -> None:
    apply_defaults(spark, SESSION_SETTINGS)
    _ship_package(spark)


@functools.cache
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it runs from an already shipped zip file."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = posixpath.join(application_folder(spark), f"code-{uuid.uuid4().hex}.zip")
    filesystem.create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.resolve(spark, zip_path)[1].toString())
