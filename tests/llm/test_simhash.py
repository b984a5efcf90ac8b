"""Tests for SimHash fingerprints and near-duplicate groups against brute force."""

import random
from itertools import pairwise

import numpy as np
import pytest

from reeltally.llm import hamming_index, simhash
from reeltally.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import make_dataframe, collect_sorted_rows


def make_clustered_fingerprints() -> list[int]:
    """Generate random walks of up to five bit flips per step, plus a cluster differing only in low bits."""
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value - 2**63)
    return [
        *fingerprints,
        *(2**50 + low_bits for low_bits in rng.sample(range(2**20), 400)),
    ]


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\vTWO",
        "É é\xa0x y z",
        "a b c d",
        "go " * 70_000 + generate_text(1, 50),
    ],
    ids=range(7),
)
def test_fingerprints_match_reference_implementation(text):
    assert simhash.compute_simhash(text.encode()) % 2**64 == brute_force.simhash(text)


def test_neighbors_in_gray_code_order_differ_by_one_bit(spark):
    for shift in (0, 58):
        fingerprints_df = spark.range(64).selectExpr(
            f"shiftleft(id, {shift}) AS fingerprint"
        )
        ranked = collect_sorted_rows(
            hamming_index.with_gray_rank(fingerprints_df).select("rank", "fingerprint")
        )
        assert {
            hamming_distance(left, right) for (_, left), (_, right) in pairwise(ranked)
        } == {1}


def test_search_returns_exactly_the_neighbors_in_the_same_page():
    fingerprints = np.sort(np.array(make_clustered_fingerprints())).view(np.uint64)
    page_sizes = np.array([1, 2, 5, 300, len(fingerprints) - 308])
    page_ids = np.repeat(np.arange(5), page_sizes)
    is_neighbor = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        page_ids[:, None] == page_ids
    )
    actual = hamming_index.PageForest(fingerprints, page_sizes).search(
        fingerprints, page_ids, 3
    )
    assert np.array_equal(actual, np.nonzero(is_neighbor))


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("limit", "page_size", "fanout"), [(3, 512, 16), (3, 8, 4), (1, 16, 16)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, monkeypatch, limit, page_size, fanout
):
    monkeypatch.setattr(hamming_index, "PAGE_SIZE", page_size)
    monkeypatch.setattr(hamming_index, "UPPER_FANOUT", fanout)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = materialize(
        make_dataframe(spark, zip(fingerprints), "fingerprint bigint")
    )
    edges = set(
        map(
            frozenset,
            collect_sorted_rows(
                hamming_index.build_hamming_edges(fingerprints_df, limit)
            ),
        )
    )
    actual = brute_force.min_reachable_nodes(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert actual == brute_force.min_reachable_nodes(
        fingerprints, lambda *pair: hamming_distance(*pair) <= limit
    )


def test_groups_near_duplicates_and_keeps_lowest_doc_id(spark):
    texts = [
        replace_random_words(generate_text(seed % 6, 300), seed, seed % 4)
        for seed in range(120)
    ] + [None, "", " "]
    corpus = dict(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in corpus.items()
    }
    groups = brute_force.min_reachable_nodes(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    docs_df = documents(spark, corpus)
    assert (
        dict(
            collect_sorted_rows(
                simhash.find_near_duplicate_groups(docs_df).drop("fingerprint")
            )
        )
        == groups
    )
    canonical_docs = {doc_id: corpus[doc_id] for doc_id in groups.values()}
    assert (
        dict(collect_sorted_rows(simhash.drop_near_duplicates(docs_df)))
        == canonical_docs
    )
