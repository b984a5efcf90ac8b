"""Test commits, replays, snapshots and failure recovery for stored tables."""

import random

import pytest
from pyspark.sql.functions import col

from reeltally.cli import main
from reeltally.sources.stored import AppendTable, KeyedTable
from tests.support import make_dataframe, collect_sorted_rows

SCHEMA = "key bigint, value bigint"


def make_keyed_table(spark, path, **options) -> KeyedTable:
    return KeyedTable(spark, str(path), SCHEMA, ["key"], **options)


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    rng = random.Random(4)
    expected = {key: 1 for key in range(4)}
    make_keyed_table(spark, tmp_path).upsert(
        0, make_dataframe(spark, expected.items(), SCHEMA)
    )
    table = make_keyed_table(spark, tmp_path, snapshot_every=3)
    for version in range(1, 8):
        previous_rows = sorted(expected.items())
        changes = {key: rng.choice([0, version]) for key in rng.sample(range(8), 4)}
        table.upsert(
            version,
            make_dataframe(spark, changes.items(), SCHEMA),
            remove_if=col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=version)) == previous_rows

    retained_versions = sorted(
        int(commit_dir.name[-1]) for commit_dir in tmp_path.glob("commit-*")
    )
    assert retained_versions == [
        0,
        3,
        4,
        5,
        6,
        7,
    ], "only its own superseded commits may go"


def test_small_commits_do_not_trigger_snapshot_of_large_table(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    base_df = spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value")
    table.upsert(0, base_df)
    for version in range(1, 11):
        table.upsert(version, make_dataframe(spark, [(version, 0)], SCHEMA))
    assert not list(tmp_path.glob("snapshot-*"))
    assert table.read().where("value = 0").count() == 10


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path / "odd [name]")
    assert collect_sorted_rows(table.read()) == []
    table.upsert(0, make_dataframe(spark, [(1, 1)], SCHEMA))
    failing_df = spark.range(9).selectExpr("id AS key", "1 div (id - 8) AS value")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(1, failing_df)
    assert (collect_sorted_rows(table.read()), table.next_version()) == ([(1, 1)], 1)


def test_replayed_commit_is_idempotent_and_stale_version_is_rejected(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1, 1):
        table.append(version, make_dataframe(spark, [(version, 0)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]
    with pytest.raises(ValueError, match="already past version 0"):
        table.append(0, table.read())

    (tmp_path / "commit-00000001" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0, 0)]


def test_export_does_not_require_explicit_schema_or_keys(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path / "a")
    append_table = AppendTable(spark, f"{tmp_path}/b", SCHEMA)
    for version, rows in enumerate([[(1, 1), (2, 1)], [(2, 2)], []]):
        keyed_table.upsert(version, make_dataframe(spark, rows, SCHEMA))
        append_table.append(version, make_dataframe(spark, rows, SCHEMA))
    for table, expected in [
        (keyed_table, [(1, 1), (2, 2)]),
        (append_table, [(1, 1), (2, 1), (2, 2)]),
    ]:
        assert main(["export", table.path, f"{table.path}-export"]) == 0
        assert (
            collect_sorted_rows(spark.read.parquet(f"{table.path}-export")) == expected
        )
    assert main(["export", f"{tmp_path}/missing", f"{tmp_path}/out"]) == 1
