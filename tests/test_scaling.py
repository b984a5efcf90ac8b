"""Test physical plan properties that only matter at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, nullif, spark_partition_id, when

from reeltally import scratch, session
from reeltally.operators import joins, matrix
from reeltally.operators.ordering import partition_by_range, top_per_group
from reeltally.operators.pairs import count_pairs
from tests.support import (
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    losing_shuffle_output,
    collect_sorted_rows,
    settings,
    write_text_files,
)

# Simulate data that is too large to broadcast or to join in a single task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(0, 90_000, numPartitions=16).withColumn("key", key)


def get_largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_lookup_between_aggregations_uses_skew_join(spark, hot_rows):
    means_df = hot_rows.groupBy("key").agg(avg("id").alias("mean"))

    def get_aggregation_plan(joined_df) -> str:
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max(col("id") - col("mean")))
        )

    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in get_aggregation_plan(hot_rows.join(means_df, "key"))
        assert "skew=true" in get_aggregation_plan(
            joins.lookup(hot_rows, means_df, "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_table_too_large_to_broadcast_is_salted(
    spark, monkeypatch, hot_rows, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 500)
    skewed_df = hot_rows.select(nullif("key", lit(7)).alias("key"))
    lookup_df = spark.range(4_000).selectExpr("id AS key", "string(id) AS name")
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.LookupTable(lookup_df).join_to(skewed_df, "key", how)
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert get_largest_partition_share(joined_df) < 0.15
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    "name",
    [
        "favorite_names",
        "stream_favorite_names",
        "co_favorite_pairs",
        "favorite_genre_per_user",
        "user_rating_profiles",
        "recommend_unseen_popular",
        "recommend_from_fellow_fans",
    ],
)
def test_salting_does_not_change_query_results(spark, monkeypatch, odd_dir, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", ["predict_missing_genres", "movie_preference_rank"])
def test_salting_does_not_change_model_output(spark, monkeypatch, odd_dir, name):
    expected = collect_sorted_rows(QUERIES[name](spark, odd_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)


def test_range_partitioning_balances_duplicate_keys(spark, hot_rows):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_largest_partition_share(
                partition_by_range(hot_rows.select("key"), ["key"])
            )
            < 0.15
        )


def test_group_limits_apply_before_the_shuffle(hot_rows):
    plan = get_executed_plan(top_per_group(hot_rows, ["key"], ["id"], 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    num_movies = 200_000
    oversized_basket = spark.range(num_movies).select(
        lit(-1).alias("user_id"), col("id").alias("movie_id")
    )
    two_item_baskets = spark.range(2 * num_movies).select(
        floor(col("id") / 2), col("id") % num_movies
    )
    pair_counts = count_pairs(oversized_basket.union(two_item_baskets), min_users=3)
    assert collect_sorted_rows(pair_counts.groupBy("common_users").count()) == [
        (3, num_movies // 2)
    ]


def test_multiple_oversized_baskets_are_not_exploded_into_pairs(spark):
    """Exploding these five baskets would produce over six billion pairs."""
    num_movies = 250_000
    oversized_baskets = spark.range(num_movies).selectExpr(
        "-1 - id div 50000 AS user_id", "id AS movie_id"
    )
    two_item_baskets = spark.range(num_movies).selectExpr("id div 2", "id")
    pair_counts = count_pairs(oversized_baskets.union(two_item_baskets), min_users=2)
    assert collect_sorted_rows(pair_counts.groupBy("common_users").count()) == [
        (2, num_movies // 2)
    ]


def test_cached_partitions_are_balanced_and_not_reshuffled(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(matrix, "ROWS_PER_SHARD", 500)
    monkeypatch.setattr(matrix, "ROWS_PER_PARTITION", 5_000)
    with matrix.pin(hot_rows, "key", spread_by="id") as cached:
        assert get_largest_partition_share(cached.rows) < 0.15
        plan = get_executed_plan(cached.join(cached.sizes))
    plan_above_cache = plan[: plan.index("TableCacheQueryStage")]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_top_picks_use_one_shuffle_with_partial_aggregation_and_pushdown(
    spark, odd_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_executed_plan(QUERIES["top_pick_per_user"](spark, odd_dir))
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert re.search(r"PushedFilters: \[.*GreaterThan\(rating", plan)


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = Path(scratch.scratch_path(spark, "table"))
        spark.range(3).write.parquet(str(scoped_path))
    assert not scoped_path.exists() and outer_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(cluster_session)


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    inputs = [write_text_files(tmp_path, {"a": ["x" * 4_999], "b": ["x" * 4_999]})]
    conf_key = "spark.sql.shuffle.partitions"
    with settings(spark, {conf_key: 3}):
        assert session.open_session(inputs=inputs).conf.get(conf_key) == "3"
        spark.conf.unset(conf_key)
        assert session.open_session(inputs=inputs).conf.get(conf_key) == "1000"


@pytest.mark.parametrize(
    "name", ["titles_by_count", "order_by_key", "quality_counters"]
)
def test_results_are_correct_after_shuffle_output_loss(spark, odd_dir, name):
    with losing_shuffle_output(spark, times=20, every=0.25), settings(
        spark, LARGE_SCALE_CONF
    ):
        assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)
