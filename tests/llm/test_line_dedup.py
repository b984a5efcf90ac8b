"""Tests for line deduplication: brute-force comparison, bitmap encoding and query plan."""

import random

import pytest

from reeltally.llm import line_dedup
from tests.llm import brute_force
from tests.llm.support import documents, generate_text
from tests.support import get_executed_plan, make_dataframe, collect_sorted_rows

COMMON_LINE = "This made-up line has forty code points."


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "crowded_share", [0.5, 0.01], ids=["few crowded", "most crowded"]
)
def test_common_lines_are_kept_only_in_last_document(spark, monkeypatch, crowded_share):
    monkeypatch.setattr(line_dedup, "CROWDED_SHARE", crowded_share)
    rng = random.Random(1)
    variants = [
        COMMON_LINE,
        f"\t{COMMON_LINE.upper()} \r",
        f"{COMMON_LINE}\N{NO-BREAK SPACE}",
        COMMON_LINE[1:],
        "",
    ]
    pool = [
        *variants * 8,
        "É" * 40,
        "é" * 40,
        "é" * 39,
        *(generate_text(seed, 8) for seed in range(150)),
    ]
    corpus = {
        doc_id: "\n".join(rng.choices(pool, k=rng.randrange(20)))
        for doc_id in range(-9, 90)
    }
    result_df = line_dedup.dedup_lines(documents(spark, corpus))
    assert dict(collect_sorted_rows(result_df)) == brute_force.remove_common_lines(
        corpus, 40, 5
    )


def test_threshold_counts_documents_not_occurrences(spark):
    corpus = dict.fromkeys(range(4), f"{COMMON_LINE}\n{COMMON_LINE}\n{COMMON_LINE}")
    assert line_dedup.compute_keep_bitmaps(documents(spark, corpus)).isEmpty()


def test_run_length_bitmaps_use_range_partitioning_and_no_python_udfs(spark):
    layouts = ["xx.....x..", ".x", "x", "...x" + "." * 500, "x.x"]
    texts = (
        "\n".join(COMMON_LINE if marker == "x" else "" for marker in layout)
        for layout in layouts
    )
    bitmaps_df = line_dedup.compute_keep_bitmaps(
        documents(spark, dict(enumerate(texts)))
    )
    assert collect_sorted_rows(bitmaps_df) == [
        (0, [0, 2, 5, 1]),
        (1, [1, 1]),
        (2, [0, 1]),
        (3, [3, 1]),
    ]
    plan = get_executed_plan(bitmaps_df)
    assert "rangepartitioning(hash" in plan and "hashpartitioning(hash" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_n_chars_is_recomputed_after_dedup(spark):
    rows = [(f"é\n{COMMON_LINE}", 42, doc_id) for doc_id in range(5)]
    result_df = line_dedup.dedup_lines(
        make_dataframe(spark, rows, "text string, n_chars bigint, doc_id bigint")
    )
    assert collect_sorted_rows(result_df) == [
        *(("é", 1, doc_id) for doc_id in range(4)),
        rows[4],
    ]
