"""Parquet tables updated through versioned, atomic commits.

Each commit is a separate directory that becomes visible only once it has Spark's success marker,
so a job that fails midway leaves the table unchanged. Rewriting a version replaces that commit. A
job that reads its tables as they were ``before`` the version it writes is therefore idempotent and
can be replayed from any point without double counting. Concurrent writers are not supported.
"""

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from reeltally import filesystem
from reeltally.operators.joins import lookup
from reeltally.operators.ordering import sort_across_partitions, top_per_group
from reeltally.scratch import materialize, materialize_with_metrics, scratch_scope
from reeltally.sources.sinks import read_table, write_table

Transform = Callable[[DataFrame], DataFrame]

_COMMIT = "commit"
_SNAPSHOT = "snapshot"

# Compact into a snapshot once the commits since the base reach this fraction of its size, or this
# count.
SNAPSHOT_SHARE = 0.25
MAX_OVERLAID_COMMITS = 1_000

# Column metadata entry in the Parquet schema that stores a column's position in the primary key.
_KEY_POSITION = "key_place"


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def next_version(self) -> int:
        """Return the version after the last completed commit, or 0 for a new table."""
        return max(self._finished(_COMMIT), default=-1) + 1

    def _write_commit(self, version: int, df: DataFrame) -> None:
        if version < self.next_version() - 1:
            raise ValueError(f"{self.path} is already past version {version}")
        write_table(df, self._folder(_COMMIT, version), replace=True)

    def _folder(self, kind: str, version: int) -> str:
        return posixpath.join(self.path, f"{kind}-{version:08d}")

    def _finished(self, kind: str, before: int | None = None) -> list[int]:
        versions = sorted(
            int(posixpath.dirname(marker).rpartition("-")[2])
            for marker in filesystem.expand_glob(
                self.spark, _marker_pattern(self.path, kind)
            )
        )
        return [version for version in versions if before is None or version < before]

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(filesystem.escape, paths))


class AppendTable(_CommittedTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Return the rows of all completed commits."""
        paths = [self._folder(_COMMIT, version) for version in self._finished(_COMMIT)]
        return self._scan(paths, self.schema)

    def append(self, version: int, df: DataFrame) -> None:
        """Commit the rows as the given version."""
        self._write_commit(version, df.select(*self.columns))


class KeyedTable(_CommittedTable):
    """A merge-on-read table with a non-null primary key, whose commits store only changed rows.

    Reads apply the recent commits to a base: the first commit or the latest snapshot. Every
    ``snapshot_every`` commits, the table is compacted into a new snapshot if enough has changed.
    All files are sorted by key, so a filter on the first key column can skip irrelevant pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 10,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._own_folders: dict[str, int] = {}

    def read(
        self,
        before: int | None = None,
        row_filter: Transform | None = None,
        near: Column | bool = True,
    ) -> DataFrame:
        """Return the current rows, or the rows as they were before version ``before``.

        ``row_filter`` is a filter or semi-join. It is applied to the base before merging recent
        commits, so that a few rows can be fetched without shuffling the whole table. ``near`` is a
        predicate pushed down to all file scans. If it matches a row, it must also match all later
        versions of that row.
        """
        commits = self._finished(_COMMIT, before)
        if not commits:
            return self._scan([], self.schema).limit(0)
        return self._overlay(
            self._base(before=commits[-1] + 1), commits[-1], row_filter, near
        )

    def rows_like(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        before: int,
        near: Column | bool = True,
    ) -> DataFrame:
        """Return the stored rows before version ``before`` that match ``df`` on ``join_keys``.

        ``df`` should be materialized. If the first key column is a join key, its range in ``df``
        is used to prune the scan.
        """
        if before and self.keys[0] in join_keys:
            leading_key = col(self.keys[0])
            near = (
                leading_key.between(
                    *df.agg(F.min(leading_key), F.max(leading_key)).first()
                )
                & near
            )
        keys_df = df.select(*join_keys).distinct()
        return self.read(
            before,
            lambda stored_df: lookup(stored_df, keys_df, join_keys, "semi"),
            near,
        )

    def written_at(self, version: int) -> DataFrame:
        """Return the rows written by one commit, excluding tombstones."""
        return self._kept(self._changes([version]))

    def upsert(
        self, version: int, df: DataFrame, remove_if: Column | bool = False
    ) -> None:
        """Upsert one row per key. Rows matching ``remove_if`` delete their key instead."""
        metadata_cols = {
            "_version": lit(version).cast("bigint"),
            "_removed": lit(remove_if),
        }
        changes_df = df.withColumns(metadata_cols).select(*self.columns, *metadata_cols)
        for position, key in enumerate(self.keys):
            changes_df = changes_df.withMetadata(key, {_KEY_POSITION: position})
        self._write_commit(version, changes_df.sortWithinPartitions(*self.keys))
        self._own_folders[self._folder(_COMMIT, version)] = version
        if (
            version
            and version % self._snapshot_every == 0
            and self._snapshot_pays(version)
        ):
            self._write_snapshot(version)

    def replace(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Upsert ``new_df`` and delete the keys that appear only in ``old_df``."""
        joined_df = new_df.withColumn("_new", lit(True)).join(
            old_df.select(*self.keys), self.keys, "full"
        )
        self.upsert(version, joined_df, remove_if=col("_new").isNull())

    def merge(
        self,
        version: int,
        df: DataFrame,
        combine: Transform,
        remove_if: Column | bool = False,
    ) -> None:
        """Merge each incoming row with its stored row using ``combine``, and upsert the result.

        The incoming rows are materialized first. Knowing their size lets a small batch filter the
        stored table during the scan, without a shuffle, and their range in the first key column
        lets the scan skip files outside that range.
        """
        if not version:
            self.upsert(version, df, remove_if)
            return
        leading_key = col(self.keys[0])
        with scratch_scope(self.spark):
            batch_df, bounds = materialize_with_metrics(
                df, least=F.min(leading_key), greatest=F.max(leading_key)
            )
            near = leading_key.between(bounds["least"], bounds["greatest"])
            existing_df = self.read(
                version,
                lambda stored_df: stored_df.join(batch_df, self.keys, "semi"),
                near,
            )
            self.upsert(version, combine(existing_df.unionByName(batch_df)), remove_if)

    def revise(
        self,
        version: int,
        df: DataFrame,
        combine: Transform,
        remove_if: Column | bool = False,
    ) -> DataFrame:
        """Like ``merge``, but also return the previous rows matching ``df`` on the first key column.

        Both use a single scan. The previous rows are materialized in the caller's scratch space.
        """
        if not version:
            self.upsert(version, df, remove_if)
            return self.read(before=version)
        batch_df = materialize(df)
        previous_df = materialize(self.rows_like(batch_df, self.keys[:1], version))
        merged_df = combine(
            previous_df.join(batch_df, self.keys, "semi").unionByName(batch_df)
        )
        self.upsert(version, merged_df, remove_if)
        return previous_df

    def _base(self, before: int) -> int:
        return max(self._finished(_SNAPSHOT, before), default=0)

    def _overlay(
        self,
        base_version: int,
        last_version: int,
        row_filter: Transform | None = None,
        near: Column | bool = True,
    ) -> DataFrame:
        def apply_filters(df: DataFrame) -> DataFrame:
            df = df.where(lit(near))
            return (row_filter(df) if row_filter else df).select(*self.columns)

        if base_version:
            base_df = apply_filters(
                self._scan([self._folder(_SNAPSHOT, base_version)], self.schema)
            )
        else:
            base_df = apply_filters(self.written_at(0))
        if last_version == base_version:
            return base_df
        changes_df = self._changes(range(base_version + 1, last_version + 1)).where(
            col("_removed") | near
        )
        unchanged_df = base_df.join(changes_df, self.keys, "anti").select(*self.columns)
        if last_version > base_version + 1:
            changes_df = top_per_group(
                changes_df, self.keys, [desc("_version")], 1, name="_age"
            )
        return unchanged_df.union(apply_filters(self._kept(changes_df)))

    def _changes(self, versions: Iterable[int]) -> DataFrame:
        paths = [self._folder(_COMMIT, version) for version in versions]
        return self._scan(paths, f"{self.schema}, _version bigint, _removed boolean")

    def _kept(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where(~col("_removed")).select(*self.columns)

    def _snapshot_pays(self, version: int) -> bool:
        def get_size(kind: str, v: int) -> int:
            return filesystem.get_total_size(
                self.spark, filesystem.escape(self._folder(kind, v))
            )

        base_version = self._base(before=version)
        changed_bytes = sum(
            get_size(_COMMIT, v) for v in range(base_version + 1, version + 1)
        )
        threshold_bytes = SNAPSHOT_SHARE * get_size(
            _SNAPSHOT if base_version else _COMMIT, base_version
        )
        return (
            changed_bytes >= threshold_bytes
            or version - base_version >= MAX_OVERLAID_COMMITS
        )

    def _write_snapshot(self, version: int) -> None:
        """Write a snapshot and delete directories this instance wrote before the previous one."""
        base_version = self._base(before=version)
        sorted_df = sort_across_partitions(
            self._overlay(base_version, version), self.keys
        )
        write_table(sorted_df, self._folder(_SNAPSHOT, version), replace=True)
        self._own_folders[self._folder(_SNAPSHOT, version)] = version
        for path in [path for path, v in self._own_folders.items() if v < base_version]:
            fs, hadoop_path = filesystem.resolve(self.spark, path)
            fs.delete(hadoop_path, True)
            del self._own_folders[path]


def open_table(spark: SparkSession, path: str) -> AppendTable | KeyedTable:
    """Open an existing table, inferring its schema and primary key from the latest commit."""
    markers = filesystem.expand_glob(spark, _marker_pattern(path, _COMMIT))
    if not markers:
        raise FileNotFoundError(f"there is no stored table at {path}")
    commit_schema = read_table(spark, posixpath.dirname(max(markers))).schema
    fields = [field for field in commit_schema if not field.name.startswith("_")]
    schema = StructType(fields).toDDL()
    keys = {
        f.metadata[_KEY_POSITION]: f.name for f in fields if _KEY_POSITION in f.metadata
    }
    if not keys:
        return AppendTable(spark, path, schema)
    return KeyedTable(
        spark, path, schema, [keys[position] for position in sorted(keys)]
    )


def _marker_pattern(path: str, kind: str) -> str:
    return f"{filesystem.escape(path)}/{kind}-*/{filesystem.SUCCESS_MARKER}"
