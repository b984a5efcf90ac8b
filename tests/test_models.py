"""Test models against closed-form solutions, held-out ratings and synthetic clusters."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit, posexplode

from reeltally.models import (
    clustering,
    embeddings,
    genres,
    prediction,
    preference,
    recommender,
)
from reeltally.models.biases import BiasModel
from reeltally.operators import fixed_point
from reeltally.operators.picks import get_rated_movies
from reeltally.plans import definitions as sql
from reeltally.plans.models import TRAINING_CUTOFF
from reeltally.scratch import materialize
from reeltally.sources.tables import read_movies, read_ratings
from tests.samples import make_edge_case_tables
from tests.support import (
    QUERIES,
    assert_same_rows,
    open_duckdb,
    make_dataframe,
    collect_sorted_rows,
    run_checks_concurrently,
    write_data_dir,
)

NUM_TASTE_GROUPS = 8
TRAINING_PREDICATE = f"rated_at < TIMESTAMPTZ '{TRAINING_CUTOFF}'"


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    with open_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH {sql.TOP_SETS}, {sql.SCORES}, {sql.MOVIES} {query}"
        ).fetchall()


def build_dense_matrix(entries: list[tuple]) -> tuple[list, list, np.ndarray]:
    """Return the row keys, column keys and dense matrix for ``(row, column, value)`` entries."""
    rows, columns = (sorted({entry[axis] for entry in entries}) for axis in (0, 1))
    matrix = np.zeros((len(rows), len(columns)))
    for row, column, value in entries:
        matrix[rows.index(row), columns.index(column)] += value
    return rows, columns, matrix


@pytest.fixture(scope="module")
def islands_dir(tmp_path_factory):
    """Edge-case ratings plus a disconnected two-movie component that is slow to converge."""
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    isolated_ratings = [
        (
            user,
            movie,
            5.0 if (movie == 501) == (user % 10 > 0) else 1.0,
            timestamp,
            timestamp,
        )
        for user in range(1_000, 1_300)
        for movie in (501, 502)
    ]
    ratings = (
        make_edge_case_tables()["ratings"]
        + isolated_ratings
        + [(2_000, 503, 2.0, timestamp, timestamp)]
    )
    return write_data_dir(tmp_path_factory.mktemp("islands"), ratings=ratings)


@pytest.fixture(scope="module")
def cliques_dir(tmp_path_factory):
    """100 disjoint groups of five users rating the same four movies, each with 50 unique genres."""
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    ratings = [
        (u, u // 5 * 4 + m, 5.0, timestamp, timestamp)
        for u in range(500)
        for m in range(4)
    ]
    movie_tags = [
        "|".join(f"Tag {movie}-{tag}" for tag in range(50)) for movie in range(400)
    ]
    movies = [
        (movie, "Title", f"Group {movie // 4}|{tags}")
        for movie, tags in enumerate(movie_tags)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("cliques"), ratings=ratings, movies=movies
    )


@pytest.fixture(scope="module")
def running(request, spark, islands_dir, taste_dir, odd_dir, cliques_dir):
    paths = {
        "islands_dir": islands_dir,
        "taste_dir": taste_dir,
        "odd_dir": odd_dir,
        "cliques_dir": cliques_dir,
    }
    yield from run_checks_concurrently(
        request,
        lambda name, data: collect_sorted_rows(QUERIES[name](spark, paths[data])),
    )


@pytest.fixture
def found(request, running, name, data) -> list[tuple]:
    """Return the result rows of the query selected with ``parametrize_datasets``."""
    return running[request.node.name].result()


def parametrize_datasets(name: str, *datasets: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize(
        ("name", "data"), [(name, dataset) for dataset in datasets]
    )


@parametrize_datasets("movie_preference_rank", "islands_dir")
def test_preference_rank_matches_stationary_distribution(found, islands_dir):
    movies, _, adjacency = build_dense_matrix(
        run_reference_query(
            islands_dir,
            """SELECT e.movie_id, p.movie_id, count(DISTINCT user_id)
            FROM eligible e JOIN picks p USING (user_id) WHERE e.movie_id <> p.movie_id GROUP BY ALL
            UNION ALL SELECT movie_id, movie_id, 0 FROM eligible""",
        )
    )
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    link_probs = 0.85 * adjacency / np.maximum(out_degrees, 1)
    transition_matrix = link_probs + (1 - link_probs.sum(axis=1, keepdims=True)) / len(
        movies
    )
    expected = np.linalg.matrix_power(transition_matrix, 512)[0]
    scores = dict(found)
    assert scores == pytest.approx(dict(zip(movies, expected)), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


@parametrize_datasets("pick_strengths", "islands_dir")
def test_pick_strengths_match_fixed_point_solution(found, islands_dir):
    entries = run_reference_query(
        islands_dir, "SELECT DISTINCT user_id, movie_id, 1 FROM eligible"
    )
    _, movies, interactions = build_dense_matrix(entries)
    wins_by_movie = dict(
        run_reference_query(
            islands_dir, "SELECT movie_id, sum(1 / tie_size) FROM top_sets GROUP BY 1"
        )
    )
    wins = np.array([wins_by_movie.get(movie, 0) for movie in movies])
    expected = np.ones(len(movies))
    for _ in range(20_000):
        expected = (wins + 1) / (interactions.T @ (1 / (interactions @ expected)) + 1)
    assert dict(found) == pytest.approx(dict(zip(movies, expected)), rel=0.01)


def test_pick_strengths_converge_on_many_large_components(spark, monkeypatch):
    """In a group whose users all rate all its movies, strengths are proportional to wins plus 1."""
    monkeypatch.setattr(fixed_point, "MAX_STEPS", 30)
    rng = np.random.default_rng(1)
    rows = []
    expected = {}
    for group in range(40):
        num_movies, num_users = 2 + group % 3, 1_000 + 50 * group
        picks = rng.choice(num_movies, num_users, p=rng.dirichlet(np.ones(num_movies)))
        for user, pick in enumerate(picks, start=10_000 * group):
            rows += [
                (user, 10 * group + m, 5.0 if m == pick else 1.0)
                for m in range(num_movies)
            ]
        smoothed_wins = np.bincount(picks, minlength=num_movies) + 1
        expected |= dict(
            enumerate(smoothed_wins / smoothed_wins.mean(), start=10 * group)
        )
    ratings = materialize(
        make_dataframe(spark, rows, "user_id bigint, movie_id bigint, rating double")
    )
    assert dict(
        collect_sorted_rows(preference.pick_strengths(ratings))
    ) == pytest.approx(expected, rel=0.01)


@parametrize_datasets("debiased_movie_ratings", "islands_dir")
def test_debiased_ratings_match_ridge_solution(found, islands_dir):
    users, movies, scores = build_dense_matrix(
        run_reference_query(islands_dir, "FROM scores")
    )
    user_idx, movie_idx = np.nonzero(scores)
    design = np.hstack([np.eye(len(users))[user_idx], np.eye(len(movies))[movie_idx]])
    observed = scores[user_idx, movie_idx]
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    biases = np.linalg.solve(normal_matrix, design.T @ (observed - observed.mean()))[
        len(users) :
    ]
    assert [row[:2] for row in found] == list(zip(movies, (scores > 0).sum(axis=0)))
    assert [row[2] for row in found] == pytest.approx(
        observed.mean() + biases, abs=2e-4
    )


def test_predictions_beat_movie_mean_baseline_and_match_after_reload(
    spark, taste_dir, tmp_path
):
    ratings = read_ratings(spark, taste_dir)
    cold_start_df = make_dataframe(
        spark, [(-1, -1, 2.0, TRAINING_CUTOFF, TRAINING_CUTOFF)], ratings.schema
    )
    backtest = prediction.backtest_ratings(
        ratings.union(cold_start_df), TRAINING_CUTOFF, str(tmp_path)
    )
    actual = collect_sorted_rows(backtest.predictions)
    held_out = run_reference_query(
        taste_dir,
        f"""SELECT user_id, movie_id, max(rating) FROM on_scale
        GROUP BY ALL HAVING NOT bool_or({TRAINING_PREDICATE}) ORDER BY ALL""",
    )
    assert [row[:3] for row in actual] == [(-1, -1, 2.0), *held_out]
    assert all(0.5 <= row[3] <= 5 for row in actual)

    _, movies, training = build_dense_matrix(
        run_reference_query(
            taste_dir,
            f"SELECT user_id, movie_id, max(rating) FROM on_scale WHERE {TRAINING_PREDICATE} GROUP BY ALL",
        )
    )
    global_mean = training[training > 0].mean()
    movie_means = dict(zip(movies, training.sum(axis=0) / (training > 0).sum(axis=0)))
    residuals = [
        (predicted - label, movie_means.get(movie, global_mean) - label)
        for _, movie, label, predicted in actual
    ]
    rmse = np.sqrt(np.square(residuals).mean(axis=0))
    assert actual[0][3] == pytest.approx(global_mean)
    assert [backtest.model_error, backtest.baseline_error] == pytest.approx(rmse)
    assert backtest.model_error < 0.8 * backtest.baseline_error

    loaded_model = BiasModel.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.predict(backtest.predictions.drop("predicted_rating")), actual
    )


def load_and_validate_recommendations(
    spark, data_dir: str, output_dir
) -> tuple[dict, dict]:
    """Validate the recommendation lists and return each user's recommended and training movies."""
    recs_df = recommender.recommend_movies(
        read_ratings(spark, data_dir),
        TRAINING_CUTOFF,
        f"{output_dir}/model",
        f"{output_dir}/offers",
    )
    seen = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, movie, *_ in run_reference_query(
        data_dir, f"FROM on_scale WHERE {TRAINING_PREDICATE}"
    ):
        seen[user].add(movie)
    for user, *rec in collect_sorted_rows(recs_df):
        recs_by_user[user].append(rec)
    training_movies = set().union(*seen.values())
    assert recs_by_user.keys() == {
        user for user in seen if seen[user] != training_movies
    }
    for user, recs in recs_by_user.items():
        positions, movies, scores = zip(*recs)
        assert positions == tuple(
            range(1, min(10, len(training_movies - seen[user])) + 1)
        )
        assert (
            len(set(movies)) == len(movies)
            and set(movies) <= training_movies - seen[user]
        )
        assert list(scores) == sorted(scores, reverse=True)
    return {user: [rec[1] for rec in recs] for user, recs in recs_by_user.items()}, seen


def test_recommendations_beat_popularity_baseline_on_held_out_ratings(
    spark, taste_dir, tmp_path
):
    model_recs, seen = load_and_validate_recommendations(spark, taste_dir, tmp_path)
    held_out = set(
        run_reference_query(
            taste_dir,
            f"SELECT user_id, movie_id FROM on_scale WHERE NOT {TRAINING_PREDICATE}",
        )
    )
    rater_counts = Counter(movie for history in seen.values() for movie in history)
    ranked_movies = sorted(
        rater_counts, key=lambda movie: (-rater_counts[movie], movie)
    )
    baseline_recs = {
        user: [movie for movie in ranked_movies if movie not in seen[user]][:10]
        for user in seen
    }

    def count_hits(recs_by_user: dict) -> int:
        return sum(
            (user, movie) in held_out
            for user in recs_by_user
            for movie in recs_by_user[user]
        )

    assert count_hits(model_recs) > 2 * count_hits(baseline_recs)
    baseline_row, model_row = collect_sorted_rows(
        QUERIES["recommendation_hit_rates"](spark, taste_dir)
    )
    num_recs = 10 * len(seen)
    num_distinct_movies = len(set().union(*baseline_recs.values()))
    assert baseline_row == (
        "most_rated",
        num_recs,
        count_hits(baseline_recs),
        count_hits(baseline_recs) / num_recs,
        num_distinct_movies,
    )
    assert model_row[:3] == (
        "segments",
        num_recs,
        pytest.approx(count_hits(model_recs), rel=0.05),
    )
    loaded_model = recommender.SegmentRecommender.load(spark, f"{tmp_path}/model")
    assert loaded_model.users.count() == len(seen)


def test_recommendations_fall_back_when_segment_candidates_are_exhausted(
    spark, odd_dir, tmp_path
):
    assert load_and_validate_recommendations(spark, odd_dir, tmp_path)[0]


@pytest.mark.parametrize("data", ["taste_dir", "odd_dir"])
def test_taste_segments_are_compact_around_centroids(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    users, genre_names, counts = build_dense_matrix(
        run_reference_query(
            data_dir,
            """SELECT user_id, genre, count(DISTINCT movie_id)
            FROM eligible JOIN genres USING (movie_id) GROUP BY ALL
            UNION ALL SELECT 1, genre, 0 FROM genres""",
        )
    )
    vectors = counts / counts.sum(axis=1, keepdims=True)
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    actual = collect_sorted_rows(
        clustering.cluster_users_by_taste(ratings, movies, f"{tmp_path}/centers")
    )
    segments = np.array([row[1] for row in actual])
    assert [row[0] for row in actual] == users and set(segments) == set(range(8))

    centers = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(vectors[:, np.newaxis] - centers, axis=2)
    assigned_distances = distances[np.arange(len(users)), segments]
    assert [row[2] for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (
        np.square(assigned_distances).sum()
        <= 0.5 * np.square(vectors - vectors.mean(axis=0)).sum()
    )
    expected = [
        (s, genre, float(x))
        for s in range(8)
        for genre, x in zip(genre_names, centers[s])
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/centers"), expected)


def test_missing_genres_are_recovered(spark, taste_dir):
    result = genres.predict_genres(
        read_ratings(spark, taste_dir), read_movies(spark, taste_dir)
    )
    actual = collect_sorted_rows(result.predictions)
    assert [row[:2] for row in actual] == [
        (movie, movie % 10 > 0) for movie in range(120)
    ]
    assert all(
        genre == f"Genre {movie % NUM_TASTE_GROUPS}" for movie, _, genre in actual
    )
    assert result.accuracy == 1


def test_genre_prediction_has_no_label_leakage(spark):
    rows = [
        (1, 1, 5.0),
        (1, 2, 5.0),
        (2, 3, 5.0),
        (3, 4, 5.0),
        (None, 5, 5.0),
        (4, 6, 0.0),
    ]
    ratings = make_dataframe(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )

    def predict(catalog: dict[int, str]) -> list[str | None]:
        movies = make_dataframe(
            spark, catalog.items(), "movie_id bigint, genres string"
        )
        return [
            row[2]
            for row in collect_sorted_rows(
                genres.predict_genres(ratings, movies).predictions
            )
        ]

    assert predict({1: "Drama"}) == [None, "Drama", "Drama", "Drama"]
    assert predict({1: "A", 2: "B", 3: "C", 9: "C"}) == ["B", "A", "A", "C"]


@parametrize_datasets("movie_embeddings", "taste_dir")
def test_embedding_nearest_neighbors_share_a_taste_group(found):
    movies, vectors = map(np.array, zip(*found))
    assert vectors.shape == (120, 16)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(np.ones(120))
    nearest = (vectors @ vectors.T - 2 * np.eye(120)).argmax(axis=1)
    assert (
        np.mean(movies[nearest] % NUM_TASTE_GROUPS == movies % NUM_TASTE_GROUPS) >= 0.98
    )


@parametrize_datasets("movie_embeddings", "odd_dir")
def test_embeddings_handle_fewer_movies_than_dimensions(found, odd_dir):
    rated_movies = run_reference_query(
        odd_dir, "SELECT DISTINCT movie_id FROM eligible ORDER BY 1"
    )
    assert [row[:1] for row in found] == rated_movies
    assert all(np.linalg.norm(vector) == pytest.approx(1) for _, vector in found)


@parametrize_datasets("fan_communities", "taste_dir", "odd_dir")
def test_communities_reach_planted_partition_modularity(request, found, data):
    data_dir = request.getfixturevalue(data)
    users, movies, adjacency = build_dense_matrix(
        run_reference_query(
            data_dir,
            "SELECT DISTINCT user_id, movie_id, 1 FROM eligible WHERE rating >= 4",
        )
    )
    nodes = [
        *(("movie", movie) for movie in movies),
        *(("user", user) for user in users),
    ]
    assert [row[:2] for row in found] == nodes
    modularity_matrix = (
        adjacency
        - np.outer(adjacency.sum(axis=1), adjacency.sum(axis=0)) / adjacency.sum()
    )

    def compute_modularity(labels: list[int]) -> float:
        same_community = np.equal.outer(labels[len(movies) :], labels[: len(movies)])
        return modularity_matrix[same_community].sum() / adjacency.sum()

    planted_modularity = compute_modularity(
        [node % NUM_TASTE_GROUPS for _, node in nodes]
    )
    assert compute_modularity([row[2] for row in found]) >= max(
        planted_modularity - 0.01, 0
    )


@parametrize_datasets("fan_communities", "cliques_dir")
def test_each_disconnected_group_forms_a_separate_community(found):
    groups = {
        (node // (5 if kind == "user" else 4), community)
        for kind, node, community in found
    }
    assert (
        len(found) == 900
        and len(groups) == len({community for _, community in groups}) == 100
    )


@parametrize_datasets("predict_missing_genres", "cliques_dir")
def test_genre_prediction_handles_high_cardinality_genres(found):
    assert found == [(movie, True, f"Group {movie // 4}") for movie in range(400)]


@parametrize_datasets("cluster_users_by_taste", "cliques_dir")
def test_user_clustering_handles_high_cardinality_genres(found):
    assert len(found) == 500 and len({segment for _, segment, _ in found}) == 8
    assert len({(user // 5, segment) for user, segment, _ in found}) == 100


def test_embedding_converges_to_leading_singular_values(spark, taste_dir, caplog):
    _, _, interactions = build_dense_matrix(
        run_reference_query(
            taste_dir, "SELECT DISTINCT user_id, movie_id, 1 FROM eligible"
        )
    )
    user_degrees, movie_degrees = (
        degrees + degrees.mean()
        for degrees in (interactions.sum(axis=1), interactions.sum(axis=0))
    )
    singular_values = np.linalg.svd(
        interactions / np.sqrt(np.outer(user_degrees, movie_degrees)), compute_uv=False
    )[:NUM_TASTE_GROUPS]
    entries = get_rated_movies(read_ratings(spark, taste_dir)).withColumn(
        "weight", lit(1.0)
    )
    with caplog.at_level("INFO", embeddings.logger.name):
        embeddings.embed(materialize(entries), NUM_TASTE_GROUPS, tolerance=0.001)
    logged_sums = [
        record.args[1] for record in caplog.records if record.threadName == "MainThread"
    ]
    assert (
        logged_sums[-1] == pytest.approx(singular_values.sum(), rel=0.002)
        and logged_sums[-2] > 1.001 * logged_sums[-3]
    )


def test_models_do_not_depend_on_row_order_or_partitioning(spark, taste_dir):
    interactions_df = get_rated_movies(read_ratings(spark, taste_dir)).withColumn(
        "weight", lit(1.0)
    )

    def embed_and_cluster(entries):
        vectors = embeddings.embed(materialize(entries)).movies
        clustered_df = clustering.with_cluster(vectors, "movie_id", "cluster", 12)
        return clustered_df.select("movie_id", "cluster", posexplode("vector"))

    assert_same_rows(
        embed_and_cluster(interactions_df.repartition(5)),
        collect_sorted_rows(embed_and_cluster(interactions_df)),
    )
