"""Tests for token encoding against the reference tokenizer, and harmonic packing invariants."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import tokens
from reeltally.llm.packing import HarmonicPacker, PackingConfig, Piece, pack_documents
from reeltally.llm.queries import TOKENIZER_FILE, pack_for_training
from reeltally.llm.tokens import TOKEN, Encoder, tokenizer_path
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0 ́Σİß😀'",
    "'s",
    "é",
    "<|endoftext|>",
    "12",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)
).map("".join)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = Encoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @hypothesis_settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
    def assert_ids_match(texts):
        actual = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, TOKEN).tolist() for ids in actual] == expected

    assert_ids_match()


@pytest.mark.parametrize(("words", "ids"), [(7, 10_000), (10_000, 50), (1, 0)])
def test_cache_overflow_does_not_change_token_ids(monkeypatch, words, ids):
    monkeypatch.setattr(tokens, "CACHE_WORDS", words)
    monkeypatch.setattr(tokens, "CACHE_TOKENS", ids)
    path = tokenizer_path(TOKENIZER_FILE)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for text in [
        generate_text(1, 500),
        f"{generate_text(2, 300)} {generate_text(1, 500)}",
        generate_text(2, 300),
    ]:
        (actual,) = encoder.encode(pa.array([text]))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(actual, TOKEN).tolist() == expected


def pack_lengths(lengths: list[int], config: PackingConfig) -> list:
    packer = HarmonicPacker(config)
    pieces = (
        Piece(doc_id, 0, size, np.arange(size)) for doc_id, size in enumerate(lengths)
    )
    return [sequence for piece in pieces for sequence in packer.add(piece)] + list(
        packer.close()
    )


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 128),
    st.integers(1, 20),
    st.integers(0, 128),
)
def test_packs_each_token_once_and_respects_size_classes(
    lengths, capacity, num_classes, max_gap
):
    packed_tokens = []
    for size_class, pieces in pack_lengths(
        lengths, PackingConfig(capacity, num_classes, max_gap)
    ):
        sizes = [len(piece.ids) for piece in pieces]
        assert min(sizes) > 0 and sum(sizes) <= capacity
        assert all(piece.start == piece.ids[0] for piece in pieces)
        if size_class:
            assert len(sizes) == size_class
            assert all(0 <= capacity // size_class - size <= max_gap for size in sizes)
        packed_tokens += [
            (piece.doc_id, token) for piece in pieces for token in piece.ids
        ]
    assert sorted(packed_tokens) == [
        (doc_id, pos) for doc_id, size in enumerate(lengths) for pos in range(size)
    ]


def test_splitting_documents_reduces_padding_below_one_percent():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.5, 1, 3_000)
        .clip(1, 4096)
        .astype(int)
        .tolist()
    )
    unsplit = pack_lengths(lengths, PackingConfig(max_gap=4096))
    split = pack_lengths(lengths, PackingConfig())
    assert sum(len(pieces) for _, pieces in unsplit) == len(lengths)
    assert (
        sum(lengths) / 4096 / len(unsplit)
        < 0.9
        < 0.99
        < sum(lengths) / 4096 / len(split)
    )


def test_pieces_reconstruct_documents_and_have_contiguous_offsets(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    corpus = {
        doc_id: generate_text(doc_id, rng.choice([0, 30, 150, 400, 1_500]))
        for doc_id in range(60)
    }
    pieces = pack_for_training(documents(spark, corpus | {-1: None})).collect()
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids)
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, TOKEN).tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    encoded = [
        tokenizer.encode(text, add_special_tokens=False) for text in corpus.values()
    ]
    assert ids_by_doc == {-1: [2]} | {
        doc_id: [*encoded[doc_id].ids, 2] for doc_id in corpus
    }
    assert max(sequence_lengths.values()) == 4096


@pytest.mark.parametrize(("words", "width"), [(2, 16), (3, 4), (15, 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, width):
    docs_df = documents(spark, {1: "the " * words})
    config = PackingConfig(capacity=16, pad_id=7)
    sequences_df = pack_documents(docs_df, tokenizer_path(TOKENIZER_FILE), config)
    ((n_tokens, ids),) = collect_sorted_rows(
        sequences_df.select("n_tokens", "token_ids")
    )
    assert n_tokens == words + 1
    assert np.frombuffer(ids, TOKEN)[words:].tolist() == [2] + [7] * (width - n_tokens)
