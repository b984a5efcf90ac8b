"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the planner accurate size statistics for choosing join strategies. Each application uses its own
new directory, which is deleted when the application exits.
"""

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reeltally import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access, without creating it."""
    parent_dir = _scope_folder.get() or application_folder(spark)
    return posixpath.join(parent_dir, f"{prefix}-{uuid.uuid4().hex}")


def resolve_artifact_path(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return a path for an artifact such as a model, in ``output_dir`` or else in scratch space."""
    return posixpath.join(output_dir, name) if output_dir else scratch_path(spark, name)


def application_folder(spark: SparkSession) -> str:
    """Return the shared directory that lasts until the application exits, regardless of scope."""
    return _create_application_folder(spark, checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and return a scan of the written table."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    # Dictionary encoding slows the write and makes the planner underestimate the broadcast size.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape(path))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory, and delete it on exit.

    Streaming jobs wrap each micro-batch in a scope so that scratch usage does not grow over time.
    """
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = filesystem.resolve(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()


@functools.cache
def _create_application_folder(spark: SparkSession, root: str) -> str:
    app_dir = posixpath.join(root, f"reeltally-{uuid.uuid4().hex}")
    fs, hadoop_path = filesystem.resolve(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return app_dir
