"""Tests for paragraph clustering against all-pairs comparison, and for duplicate removal."""

import numpy as np
import pytest

from reeltally.llm import bucket_links
from reeltally.llm.minhash import Banding
from reeltally.llm.paragraph_dedup import (
    ParagraphDedupConfig,
    dedup_paragraphs,
    cluster_paragraphs,
)
from tests.llm import brute_force
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize("similarity", [0.05, 0.5, 0.8, 1.0])
def test_tuned_banding_reaches_target_recall_with_fewest_bands(similarity):
    banding = Banding.tuned(similarity, 0.999)
    assert banding.recall(similarity) >= 0.999
    assert Banding(banding.bands - 1, banding.rows).recall(similarity) < 0.999


@pytest.mark.parametrize("shared", [80, 40, 0])
def test_lsh_collision_rate_matches_predicted_recall(shared):
    banding = Banding.tuned(0.8, 0.999)
    starts = 100 * np.arange(5_000)
    set_size = 50 + shared // 2
    hashes = np.random.default_rng(0).integers(2**64, size=500_000, dtype=np.uint64)
    left_keys = banding.keys(hashes, starts, starts + set_size)
    right_keys = banding.keys(hashes, starts + 100 - set_size, starts + 100)
    expected = banding.recall(shared / 100)
    tolerance = 4 * (expected * (1 - expected) / len(starts)) ** 0.5
    assert (left_keys == right_keys).any(axis=0).mean() == pytest.approx(
        expected, abs=tolerance
    )


@pytest.mark.parametrize(
    "loose", [None, 1_000, 0], ids=["one batch", "many tiles", "regrouped"]
)
def test_clusters_match_connected_components_of_similar_pairs(
    request, spark, monkeypatch, loose
):
    if loose is not None:
        request.getfixturevalue("small_batches")
        monkeypatch.setattr(bucket_links, "BLOCK_WORDS", 400)
        monkeypatch.setattr(bucket_links, "MAX_LOOSE_BLOCKS", loose)
    edit_chain = [generate_text(1, 120)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    variants = [
        replace_random_words(generate_text(2, 70), seed, seed % 3)
        for seed in range(150)
    ]
    variants += [
        replace_random_words(text, 1_000 + seed)
        for seed, text in enumerate(variants[:60])
    ]
    variants += [
        " ".join(text.split()[: 55 + seed]) for seed, text in enumerate(variants[:15])
    ]
    lines = [
        *edit_chain,
        *variants,
        *(generate_text(seed, 19 + seed % 2) for seed in [*range(10, 50), 10, 11]),
    ]
    np.random.default_rng(0).shuffle(lines)
    corpus = {doc_id: "\n\n".join(lines[doc_id::70]) for doc_id in range(70)}
    clusters_df = cluster_paragraphs(
        documents(spark, corpus), ParagraphDedupConfig(recall=0.999999)
    )
    actual = {
        (doc_id, line): canonical_id
        for doc_id, line, *_, canonical_id in collect_sorted_rows(clusters_df)
    }
    assert actual == brute_force.find_canonical_paragraph_docs(corpus)


def test_large_bucket_yields_one_edge_per_near_duplicate(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "BLOCK_WORDS", 2_000)
    original = generate_text(3, 60)
    rows = [
        (node, 1, 60, replace_random_words(original, node)) for node in range(1, 600)
    ]
    rows.append((0, 9, 60, original))
    texts_df = make_dataframe(
        spark, rows, "node bigint, copies bigint, length int, text string"
    )
    edges_df = bucket_links.build_similarity_edges(
        texts_df.selectExpr("7L AS bucket", "node"), texts_df, 5, 0.8
    )
    assert collect_sorted_rows(edges_df) == [(node, 0) for node in range(1, 600)]


def test_large_bucket_of_partially_similar_texts_avoids_all_pairs_comparison(spark):
    """Only texts with the same edit are similar; all pairs would take 800 million comparisons."""
    prefix = generate_text(1, 15)
    suffix = generate_text(2, 15)
    text_expr = (
        f"concat('{prefix} ', id div 2, ' {suffix}', repeat(' end', id % 2)) AS text"
    )
    texts_df = spark.range(40_000).selectExpr(
        "id AS node", "1 AS copies", "31 AS length", text_expr
    )
    edges_df = bucket_links.build_similarity_edges(
        texts_df.selectExpr("7L AS bucket", "node"), texts_df, 5, 0.8
    )
    pairs = {(min(edge), max(edge)) for edge in collect_sorted_rows(edges_df)}
    assert pairs == {(node, node + 1) for node in range(0, 40_000, 2)}


def test_removes_later_duplicates_but_keeps_short_lines_and_repeats_within_document(
    spark,
):
    shared = generate_text(1, 48)
    repeated = generate_text(2, 30)
    short = "Thanks for reading this far."
    corpus = {
        1: f"{shared}\n{short}\n{shared}",
        2: f"{repeated}\n\n{shared} more\n{short}\n{repeated}",
        3: f" {shared}\t",
        4: f"{short}\n{shared}",
        5: f"  {generate_text(3, 200)}\r\n",
    }
    expected = corpus | {2: f"{repeated}\n{short}\n{repeated}", 3: "", 4: short}
    assert (
        dict(collect_sorted_rows(dedup_paragraphs(documents(spark, corpus))))
        == expected
    )


@pytest.mark.usefixtures("small_batches")
def test_passage_in_unrelated_paragraphs_is_kept_only_in_first_document(spark):
    passages = [
        f"{generate_text(1, 25)}\n{generate_text(2, 25)}",
        generate_text(3, 130),
        generate_text(4, 39),
    ]
    corpus = {
        doc_id: f"{generate_text(100 + doc_id, 60)} {passages[doc_id % 3]} {generate_text(200 + doc_id, 60)}"
        for doc_id in range(90)
    }
    for doc_id, text in collect_sorted_rows(dedup_paragraphs(documents(spark, corpus))):
        if doc_id < 3 or doc_id % 3 == 2:
            assert text == corpus[doc_id]
        else:
            assert text.startswith(generate_text(100 + doc_id, 60))
            assert text.endswith(generate_text(200 + doc_id, 60))
            assert len(text.split()) <= 120 + 20
