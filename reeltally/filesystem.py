"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import functools
import hashlib
import posixpath
import re
from contextlib import closing
from datetime import UTC, datetime

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark writes this file to an output directory once every task's output is committed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` for a path, along with the fully qualified path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    fs = hadoop_path.getFileSystem(hadoop_conf)
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def escape(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_root_depth(spark: SparkSession, pattern: str) -> int | None:
    """Return the directory depth above the first wildcard, or None if there is no wildcard."""
    prefix = re.match(r"(?:\\.|[^\\*?\[{])*", pattern)[0]
    return (
        None
        if prefix == pattern
        else resolve(spark, posixpath.dirname(prefix) or ".")[1].depth()
    )


def get_completion_time(spark: SparkSession, directory: str) -> int | None:
    """Return the success marker's modification time in epoch milliseconds, or None if missing."""
    markers = _glob_statuses(spark, posixpath.join(escape(directory), SUCCESS_MARKER))
    return markers[0].getModificationTime() if markers else None


def compute_fingerprint(spark: SparkSession, pattern: str) -> str | None:
    """Hash the path, size and mtime of every input file. Return None if nothing matches."""
    pending = _glob_statuses(spark, pattern)
    files = []
    if not pending:
        return None
    while pending:
        status = pending.pop()
        hadoop_path = status.getPath()
        if status.isDirectory():
            pending += _glob_statuses(
                spark, posixpath.join(escape(hadoop_path.toString()), "[!_.]*")
            )
        else:
            files.append(
                (hadoop_path.toString(), status.getLen(), status.getModificationTime())
            )
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def get_total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the matching paths."""
    fs, _ = resolve(spark, pattern)
    matched_paths = (status.getPath() for status in _glob_statuses(spark, pattern))
    return sum(fs.getContentSummary(path).getLength() for path in matched_paths)


def paths_overlap(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether the directory equals, contains or is inside a path matching the pattern."""
    prefix = _ensure_trailing_slash(resolve(spark, directory)[1].toString())
    candidates = [resolve(spark, pattern)[1].toString(), *expand_glob(spark, pattern)]
    return any(
        other.startswith(prefix) or prefix.startswith(other)
        for other in map(_ensure_trailing_slash, candidates)
    )


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file. Fails if the path already exists."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def set_aside(spark: SparkSession, path: str) -> str:
    """Move a path to a sibling backup that Spark's readers ignore, and return the backup path."""
    fs, hadoop_path = resolve(spark, path)
    parent, name = posixpath.split(hadoop_path.toString())
    backup_path = posixpath.join(
        parent, f"_{name}.replaced-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    if not fs.rename(hadoop_path, resolve(spark, backup_path)[1]):
        raise OSError(f"could not move {path} to {backup_path}")
    return backup_path


@functools.cache
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    """Return Hadoop's ``Path`` class and configuration, for which PySpark has no public API."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _glob_statuses(spark: SparkSession, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = resolve(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def _ensure_trailing_slash(path: str) -> str:
    return path.rstrip("/") + "/"
