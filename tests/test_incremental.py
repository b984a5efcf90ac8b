"""Incremental loads must match a full recompute despite out-of-order batches, replays and crashes."""

import pytest
from pyspark.sql.functions import col

from reeltally.cli import main
from reeltally.incremental.catalog import open_catalog_table
from reeltally.incremental.likes import LikeCountStore
from reeltally.incremental.picks import compare_picks, merge_picks, open_pick_table
from reeltally.incremental.ratings import open_current_rating_table, upsert_ratings
from reeltally.sources.tables import read_rating_updates
from tests.samples import TEXT_TABLES
from tests.support import (
    SQL_STATEMENTS,
    Stopped,
    assert_matches_sql,
    collect_sorted_rows,
    stop,
    write_text_files,
)


@pytest.fixture
def loads(spark, odd_dir):
    """Split the updates into two batches and return the later, the earlier, then the later again."""
    updates_df = read_rating_updates(spark, odd_dir)
    is_later = col("loaded_at") >= "2024-10-09"
    return [
        updates_df.where(is_later),
        updates_df.where(~is_later),
        updates_df.where(is_later),
    ]


def start(kind: str, odd_dir: str, table_dir) -> str:
    assert main(["merge", kind, f"{odd_dir}/ratings.parquet", str(table_dir)]) == 0
    return str(table_dir)


def test_merge_picks(spark, odd_dir, tmp_path, loads):
    table = open_pick_table(spark, start("picks", odd_dir, tmp_path))
    for batch_df in loads:
        merge_picks(table, batch_df)
    merged_df = compare_picks(table.read(before=1), table.read())
    assert_matches_sql(merged_df, SQL_STATEMENTS["merge_top_picks"], odd_dir)


def test_upsert_ratings(spark, odd_dir, tmp_path, loads):
    table = open_current_rating_table(spark, start("ratings", odd_dir, tmp_path))
    for batch_df in loads:
        upsert_ratings(table, batch_df)
    assert_matches_sql(table.read(), SQL_STATEMENTS["upsert_latest_ratings"], odd_dir)
    assert table.written_at(3).count() <= loads[2].count() < table.read().count()


def test_like_counts_recover_from_crash_between_table_writes(
    spark, odd_dir, tmp_path, loads
):
    failing_store = LikeCountStore(spark, start("likes", odd_dir, tmp_path))
    failing_store.counts.upsert = stop
    with pytest.raises(Stopped):
        failing_store.apply(loads[1])

    store = LikeCountStore(spark, str(tmp_path))
    for batch_df in loads:
        store.apply(batch_df)
    changes_df = store.changes_since(1)
    assert_matches_sql(changes_df, SQL_STATEMENTS["refresh_like_counts"], odd_dir)
    like_counts = collect_sorted_rows(changes_df.select("movie_id", "likes_after"))
    assert 0 in dict(like_counts).values()
    assert collect_sorted_rows(store.counts.read()) == [
        (movie, count) for movie, count in like_counts if count
    ]


def test_upsert_catalog_files(spark, odd_dir, tmp_path):
    input_dir = write_text_files(tmp_path / "in", TEXT_TABLES["movie_lines"])
    table_dir = str(tmp_path / "catalog")
    for name in ("b.csv", "c.csv", "a.csv", "b.csv"):
        assert main(["merge", "catalog", f"{input_dir}/{name}", table_dir]) == 0
    assert_matches_sql(
        open_catalog_table(spark, table_dir).read(),
        SQL_STATEMENTS["upsert_catalog"],
        odd_dir,
    )
