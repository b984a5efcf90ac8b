"""Tests for the containment search, checked against a brute-force all-pairs comparison."""

import random

import pytest

from reeltally.llm import decontamination
from tests.llm import brute_force
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import make_dataframe, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "block_bytes", [2**20, 8_000], ids=["one block", "several blocks"]
)
def test_matches_brute_force_across_item_and_document_sizes(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    sizes = [0, 4, 5, 6, 9, 15, 16, 30, 60, 130, 400] * 4
    items = {
        item_id: generate_text(item_id, size) for item_id, size in enumerate(sizes)
    }
    items |= {100: None, 101: "again and " * 40}
    corpus = {}
    for doc_id in range(300):
        snippet = rng.choice(list(items.values())) or "nothing"
        format_variants = [
            snippet,
            f'"{snippet.upper()}!"',
            snippet.replace(" ", " - \n"),
        ]
        truncated = snippet[: len(snippet) * rng.randint(5, 9) // 10]
        snippet = rng.choice(
            [*format_variants, replace_random_words(snippet, doc_id), truncated]
        )
        prefix, suffix = (
            generate_text(seed + doc_id, rng.choice([0, 7, 2_000]))
            for seed in (1_000, 2_000)
        )
        corpus[doc_id] = f"{prefix} {snippet} {suffix}"
    benchmark = make_dataframe(spark, [*items.items()] * 2, ITEM_SCHEMA)
    expected = brute_force.leaks(corpus, items)
    assert len(expected) > 150
    actual = decontamination.find_contamination(documents(spark, corpus), benchmark)
    assert collect_sorted_rows(actual) == sorted(
        (*pair, score) for pair, score in expected.items()
    )


def test_containment_threshold_is_inclusive_and_shingles_do_not_span_documents(spark):
    words = generate_text(1, 24).split()
    words_by_doc = {1: words[:20], 2: words[:19], 3: words[19:], 4: words[::-1]}
    docs = documents(
        spark,
        {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc.items()},
    )
    benchmark = make_dataframe(spark, [(None, " ".join(words))], ITEM_SCHEMA)
    sorted_docs = docs.coalesce(1).sortWithinPartitions("doc_id")
    clean_docs = decontamination.decontaminate(sorted_docs, benchmark)
    assert [row[0] for row in collect_sorted_rows(clean_docs)] == [2, 3, 4]
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == 4
