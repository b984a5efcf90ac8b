"""Tests for deep-shallow suffix sorting and substring deduplication against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reeltally.llm import suffix_dedup
from reeltally.llm.deep_shallow import rank_suffixes
from tests.llm import brute_force
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import collect_sorted_rows

DIGITS = st.sampled_from([0, 1, 2**40, 2**63, 2**64 - 1])


@hypothesis_settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 1)] * 3, DIGITS, DIGITS, DIGITS), max_size=200)
)
def test_suffix_ranks_match_builtin_sort(rows):
    sorted_rows = sorted(rows)
    buckets = sorted(row[0] for row in rows)
    digits = np.array([row[1:] for row in rows], np.uint64).reshape(-1, 5)
    ranks = rank_suffixes(
        digits, np.array([buckets.index(row[0]) for row in rows], np.intp)
    )
    assert ranks.tolist() == [sorted_rows.index(row) for row in rows]


def assert_matches_brute_force(spark, corpus: dict, min_length: int) -> None:
    expected = brute_force.repeated_byte_spans(corpus, min_length)
    actual = suffix_dedup.dedup_substrings(
        documents(spark, corpus), min_length
    ).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected
    for row in actual:
        expected_bytes = bytearray((corpus[row.doc_id] or "").encode())
        assert row.n_bytes == len(expected_bytes)
        for start, end in reversed(expected[row.doc_id]):
            del expected_bytes[start:end]
        assert row.kept == expected_bytes


def test_removes_only_matches_of_at_least_fifty_bytes_with_an_earlier_document(spark):
    text = generate_text(1, 40).replace("é", "e")
    corpus = {
        -5: text,
        1: f"<{text[:49]}>",
        2: f"<{text[60:110]}>",
        3: text[:25],
        4: text[25:50],
    }
    result_df = suffix_dedup.dedup_substrings(documents(spark, corpus)).select(
        "doc_id", "kept"
    )
    assert {
        doc_id: deduped.decode() for doc_id, deduped in collect_sorted_rows(result_df)
    } == corpus | {2: "<>"}


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "limits",
    [{}, {"SORT_SIZE": 40}, {"SORT_SIZE": 500, "TALLY_EVERY": 1, "CROWDED_RUNS": 5}],
    ids=["plain", "small sorts", "crowded anchors"],
)
def test_matches_brute_force_on_duplicates_shared_passages_and_periodic_texts(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    passage = generate_text(1, 30)
    long_text = generate_text(2, 12_000)
    texts = [
        *(
            f"{generate_text(seed, 9)} {passage} {generate_text(-seed - 500, 9)}"
            for seed in range(10, 70)
        ),
        *(
            replace_random_words(generate_text(3, 80), seed, seed % 4)
            for seed in range(60)
        ),
        *("a" * size for size in (49, 50, 700, 700)),
        *(
            f"{generate_text(seed, 5)} {'ab€' * 90} {passage} {passage}"
            for seed in range(4)
        ),
        *(long_text, replace_random_words(long_text, 1, 30), None, ""),
    ]
    doc_ids = random.Random(1).sample(range(-(2**62), 2**61), len(texts))
    assert_matches_brute_force(spark, dict(zip(doc_ids, texts)), 50)


@pytest.mark.parametrize("size", [3, 8, 13, 64, 256])
def test_matches_brute_force_across_min_lengths_on_small_alphabet(spark, size):
    rng = random.Random(size)
    parts = ["".join(rng.choices("ab\0", k=1 + size // 9)) for _ in range(3)]
    corpus = {
        doc_id: "".join(rng.choices(parts, k=rng.randrange(90))) for doc_id in range(60)
    }
    assert_matches_brute_force(spark, corpus, size)
