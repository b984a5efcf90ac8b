"""Tests for joining annotations to documents, below and above the broadcast threshold."""

import pytest
from pyspark.sql.functions import col

from reeltally.llm import queries
from reeltally.llm.corpus import join_annotations, apply_text_edits, exclude_documents
from reeltally.operators import joins
from tests.support import get_executed_plan, collect_sorted_rows, settings

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def docs(spark):
    with settings(spark, NO_AUTO_BROADCAST):
        yield spark.range(4).selectExpr("id AS doc_id", "'text' AS text")


def test_small_annotation_table_avoids_shuffling_documents(spark, docs):
    annotations = spark.range(4).groupBy((col("id") % 2).alias("doc_id")).count()
    filtered = exclude_documents(docs, annotations)
    edited = apply_text_edits(docs, annotations, lambda count: count)
    assert collect_sorted_rows(filtered) == [(2, "text"), (3, "text")]
    assert collect_sorted_rows(edited) == [(0, "2"), (1, "2"), (2, "text"), (3, "text")]
    assert "hashpartitioning" not in get_executed_plan(filtered) + get_executed_plan(
        edited
    )


@pytest.mark.parametrize("entry", ["n", "struct(n, n + 1)"])
@pytest.mark.parametrize(("entries", "is_broadcast"), [(10, True), (1_000, False)])
def test_array_size_counts_towards_broadcast_threshold(
    spark, monkeypatch, docs, entry, entries, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    array_expr = f"transform(sequence(1, {entries}), n -> {entry}) AS found"
    joined = join_annotations(
        docs, spark.range(1).selectExpr("id AS doc_id", array_expr)
    )
    assert ("BroadcastExchange" in get_executed_plan(joined)) == is_broadcast
    assert [len(row[2] or ()) for row in collect_sorted_rows(joined)] == [
        entries,
        0,
        0,
        0,
    ]


def test_shuffle_join_matches_broadcast_join(spark, monkeypatch, data_root):
    query = queries.deduplicated_lines
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(query(spark, data_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, NO_AUTO_BROADCAST):
        assert collect_sorted_rows(query(spark, data_dir)) == expected
