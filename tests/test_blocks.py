"""Test user-blocked sparse matrix multiplication against dense NumPy results."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from reeltally.operators import blocks
from reeltally.scratch import materialize
from tests.support import make_dataframe, collect_sorted_rows


def test_matrix_products_match_dense_across_blocks_chunks_and_strips(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 250)
    monkeypatch.setattr(blocks, "ENTRIES_PER_CHUNK", 100)
    monkeypatch.setattr(blocks, "STRIP_WIDTH", 2)
    rng = np.random.default_rng(1)
    weights = rng.random((300, 40)) * (rng.random((300, 40)) < 0.02)
    weights[:, 0] = weights[0, :] = 0.5
    user_ids = (np.arange(300) - 150) * 2**40
    movie_ids = (np.arange(40) - 20) * (2**35 + 1)
    rows = [(user_ids[u], movie_ids[m], weights[u, m]) for u, m in np.argwhere(weights)]
    entries_df = materialize(
        make_dataframe(spark, rows, "user_id bigint, movie_id bigint, weight double")
    )

    matrix = blocks.UserBlocks(entries_df)
    assert (matrix.mean_basket, matrix.mean_audience) == (
        len(rows) / 300,
        len(rows) / 40,
    )
    value_cols = [pmod("movie_id", lit(modulus)) / 2 for modulus in (5, 7, 13)]
    user_sums = weights @ (movie_ids[:, np.newaxis] % [5, 7, 13] / 2)
    ids, vectors = zip(*collect_sorted_rows(matrix.to_users(matrix.movies, value_cols)))
    assert ids == tuple(user_ids) and np.array(vectors) == pytest.approx(
        user_sums, rel=1e-12
    )

    user_means = user_sums / (weights > 0).sum(axis=1, keepdims=True)
    ids, user_counts, _, vectors = zip(
        *collect_sorted_rows(matrix.through_users(matrix.movies, value_cols, np.divide))
    )
    assert ids == tuple(movie_ids) and user_counts == tuple((weights > 0).sum(axis=0))
    assert np.array(vectors) == pytest.approx(weights.T @ user_means, rel=1e-12)
