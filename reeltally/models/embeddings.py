"""Low-dimensional movie and user embeddings from a truncated SVD of the rating matrix.

The leading singular vectors are found by randomized subspace iteration (Halko, Martinsson and
Tropp, 2011). Rows and columns are divided by the square root of their degree plus the mean degree
(Qin and Rohe, 2013), so neither popular nor rarely rated movies dominate. Each iteration sums over
blocks of users, so unlike alternating least squares it never collects all raters of a popular
movie in one task, and ids need not fit in 32 bits.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from reeltally.functions.ratings import MAX_SCORE, clip_to_scale
from reeltally.functions.vectors import dot, project, sum_vectors, l2_normalize
from reeltally.operators.blocks import UserBlocks
from reeltally.operators.picks import get_best_ratings
from reeltally.scratch import materialize

logger = logging.getLogger(__name__)

DIMENSIONS = 16

# Stop once an iteration increases the sum of the singular values by less than this fraction.
TOLERANCE = 0.01

# Components with an eigenvalue below this fraction of the largest are rounding noise, and zeroed.
_EPSILON = 1e-12


@dataclass(frozen=True)
class TasteEmbeddings:
    """A unit-length ``vector`` per movie and per user. Movies also have an ``audience`` count."""

    movies: DataFrame
    users: DataFrame


def movie_embeddings(ratings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Compute a unit-length ``embedding`` for each movie with an eligible rating.

    The dot product of two embeddings is their cosine similarity. Higher ratings get more weight.
    """
    weight = (clip_to_scale(col("rating")) / MAX_SCORE).alias("weight")
    entries = materialize(
        get_best_ratings(ratings).select("user_id", "movie_id", weight)
    )
    movies = embed(entries, dimensions).movies
    return movies.select(
        "movie_id", col("vector").cast("array<float>").alias("embedding")
    )


def embed(
    entries: DataFrame, dimensions: int = DIMENSIONS, tolerance: float = TOLERANCE
) -> TasteEmbeddings:
    """Embed a materialized table with one ``weight`` per ``user_id`` and ``movie_id``.

    Vectors are stored as unnormalized sums between iterations. The input and output normalization
    of each row or column are applied together, as a single ``scale`` factor.
    """
    matrix = UserBlocks(entries)
    mean_user_degree = matrix.mean_basket

    def normalize_by_degree(sums: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        return sums / (degrees + mean_user_degree)

    scale = 1 / (col("audience") + matrix.mean_audience)
    movies = matrix.movies.withColumns(
        {"vector": _random_initial_vector(dimensions), "scale": sqrt(scale)}
    )
    basis = axes = np.eye(dimensions)
    singular_sums = []
    # The first iteration starts from unnormalized random vectors, so its sum is not meaningful.
    while (
        len(singular_sums) < 3
        or singular_sums[-1] > (1 + tolerance) * singular_sums[-2]
    ):
        orthonormal_cols = [dot("vector", axis) * col("scale") for axis in basis]
        movie_sums = matrix.through_users(movies, orthonormal_cols, normalize_by_degree)
        movies = materialize(movie_sums.withColumn("scale", scale))
        basis, axes, singular_values = _orthogonalize(movies, dimensions)
        singular_sums.append(singular_values.sum())
        logger.info(
            "pass %d: singular values sum to %.4f",
            len(singular_sums),
            singular_sums[-1],
        )

    projected = movies.withColumn("vector", project("vector", axes))
    movies = projected.withColumn("vector", l2_normalize("vector"))
    users = matrix.to_users(movies, [col("vector")[axis] for axis in range(dimensions)])
    return TasteEmbeddings(
        movies.select("movie_id", "audience", "vector"),
        users.withColumn("vector", l2_normalize("vector")),
    )


def _random_initial_vector(dimensions: int) -> Column:
    """Build a deterministic pseudo-random initial vector by hashing the movie id."""
    axes = sequence(lit(1), lit(dimensions))
    return transform(axes, lambda axis: xxhash64("movie_id", axis) / 2.0**63)


def _orthogonalize(movies: DataFrame, dimensions: int) -> tuple[np.ndarray, ...]:
    """Return the whitening matrix, principal axes and singular values of the movie vectors.

    All three are ordered by descending singular value. Only the small Gram matrix of the
    coordinates is collected to the driver.
    """
    gram_rows = (
        movies.select(
            "vector", "scale", posexplode("vector").alias("axis", "coordinate")
        )
        .groupBy("axis")
        .agg(sum_vectors("vector", dimensions, "scale", "coordinate"))
    )
    gram_matrix = np.zeros((dimensions, dimensions))
    for axis, row in gram_rows.collect():
        gram_matrix[axis] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    # Eigenvector signs are arbitrary. Fix them so that embeddings are reproducible across runs.
    eigenvectors *= np.copysign(1, eigenvectors.sum(axis=0))
    eigenvalues = eigenvalues[::-1]
    axes = eigenvectors.T[::-1]
    norms = np.sqrt(
        np.where(eigenvalues > _EPSILON * eigenvalues[0], eigenvalues, np.inf)
    )
    return axes / norms[:, np.newaxis], axes, np.sqrt(norms[np.isfinite(norms)])
