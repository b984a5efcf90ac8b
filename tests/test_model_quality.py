"""Check that the models meet minimum quality thresholds on the generated ratings."""

import numpy as np
import pytest

from tests.support import QUERIES, collect_sorted_rows, run_checks_concurrently
from tests.test_models import (
    TRAINING_PREDICATE,
    build_dense_matrix,
    run_reference_query,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def fitting(request, spark, data_dir):
    yield from run_checks_concurrently(
        request, lambda name: collect_sorted_rows(QUERIES[name](spark, data_dir))
    )


@pytest.fixture
def found(request, fitting, name) -> list[tuple]:
    return fitting[request.node.name].result()


@pytest.mark.parametrize("name", ["predict_ratings"])
def test_prediction_rmse_beats_movie_mean_baseline(found, data_dir):
    training_sql = f"""(SELECT user_id, movie_id, max(rating) AS score
        FROM on_scale WHERE {TRAINING_PREDICATE} GROUP BY ALL)"""
    movie_means_sql = (
        f"SELECT movie_id, avg(score) FROM {training_sql} GROUP BY ROLLUP (movie_id)"
    )
    means = dict(run_reference_query(data_dir, movie_means_sql))
    errors = [
        (predicted - actual, means.get(m, means[None]) - actual)
        for _, m, actual, predicted in found
    ]
    model_rmse, baseline_rmse = np.sqrt(np.square(errors).mean(axis=0))
    assert model_rmse <= 0.97 * baseline_rmse


@pytest.mark.parametrize("name", ["recommendation_hit_rates"])
def test_recommendations_beat_popularity_baseline_on_hits_and_coverage(found):
    (_, _, baseline_hits, _, baseline_coverage), (_, _, hits, _, coverage) = found
    assert hits >= baseline_hits and coverage >= 2 * baseline_coverage


@pytest.mark.parametrize("name", ["cluster_users_by_taste"])
def test_clusters_explain_sufficient_variance(found, data_dir):
    genre_counts_sql = """SELECT user_id, genre, count(DISTINCT movie_id)
        FROM eligible JOIN genres USING (movie_id) GROUP BY ALL"""
    _, _, counts = build_dense_matrix(run_reference_query(data_dir, genre_counts_sql))
    vectors = counts / counts.sum(axis=1, keepdims=True)
    _, segments, assigned_distances = map(np.array, zip(*found))
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    min_distances = np.linalg.norm(vectors[:, np.newaxis] - centroids, axis=2).min(
        axis=1
    )
    assert np.mean(assigned_distances <= min_distances + 1e-9) >= 0.9
    assert (
        np.square(assigned_distances).sum()
        <= 0.7 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("name", ["predict_missing_genres"])
def test_genre_predictions_are_accurate_on_labeled_movies(found, data_dir):
    known_genres = set(
        run_reference_query(data_dir, "SELECT movie_id, genre FROM genres")
    )
    assert (
        np.mean(
            [
                (movie, genre) in known_genres
                for movie, has_genres, genre in found
                if has_genres
            ]
        )
        >= 0.85
    )


@pytest.mark.parametrize("name", ["fan_communities"])
def test_communities_have_high_modularity(found, data_dir):
    high_ratings_sql = (
        "SELECT DISTINCT user_id, movie_id, 1 FROM eligible WHERE rating >= 4"
    )
    _, movies, adjacency = build_dense_matrix(
        run_reference_query(data_dir, high_ratings_sql)
    )
    modularity_matrix = (
        adjacency
        - np.outer(adjacency.sum(axis=1), adjacency.sum(axis=0)) / adjacency.sum()
    )
    labels = [row[2] for row in found]
    same_community = np.equal.outer(labels[len(movies) :], labels[: len(movies)])
    assert modularity_matrix[same_community].sum() / adjacency.sum() >= 0.532
