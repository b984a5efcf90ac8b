"""Test operators against brute-force results, lowering thresholds to cover every code path."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sort_array

from reeltally.operators import (
    fixed_point,
    joins,
    likes,
    matrix,
    ordering,
    pairs,
    set_similarity,
    unseen,
)
from reeltally.operators.components import connected_components
from reeltally.operators.itemsets import find_frequent_itemsets
from reeltally.operators.ordering import number_rows, with_preceding_aggregate
from reeltally.operators.picks import top_picks
from tests.samples import NAN
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def baskets() -> dict[int, dict[int, float]]:
    """Skewed scores by user and movie: one hot movie, three near-full baskets, many small ones."""
    rng = random.Random(5)
    movies = [*range(-3, 36), 2**50]
    sizes = [40, 39, 38, 15, 12, *(rng.randint(1, 7) for _ in range(80))]
    movies_by_user = {
        user: {0, *rng.sample(movies[: 3 * size], size)}
        for user, size in enumerate(sizes)
    }
    return {
        user: {m: rng.randint(1, 10) / 2 for m in basket}
        for user, basket in movies_by_user.items()
    }


@pytest.fixture(scope="module")
def entries(spark, baskets):
    rows = [
        (user, movie, score)
        for user, basket in baskets.items()
        for movie, score in basket.items()
    ]
    return make_dataframe(spark, rows, "user_id bigint, movie_id bigint, score double")


ID_STRATEGY = st.none() | st.sampled_from([-(2**63), -1, 0, 2, 10, 2**63 - 1])
RATING_STRATEGY = st.none() | st.sampled_from([0.0, 4.9e-324, 1.0, 5.0]) | st.floats()


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.tuples(ID_STRATEGY, ID_STRATEGY, RATING_STRATEGY), min_size=20),
    st.integers(1, 5),
)
def test_top_picks_ignore_row_order_duplicates_and_partitioning(
    spark, rows, num_partitions
):
    best_by_user = {}
    for user, movie, rating in rows:
        if None not in (user, movie, rating) and rating > 4.9e-324:
            best_by_user[user] = min(best_by_user.get(user, (0, 0)), (-rating, movie))
    ratings = make_dataframe(
        spark, rows[::-1] + rows, "user_id bigint, movie_id bigint, rating double"
    )
    expected = [
        (user, movie, -neg_rating) for user, (neg_rating, movie) in best_by_user.items()
    ]
    assert_same_rows(top_picks(ratings.repartition(num_partitions)), expected)


def test_top_picks_support_custom_columns_and_no_rating_floor(spark):
    negative_rows = [("01", "2", -1.0), ("01", "10", -1.0), ("1", "8", -9.0)]
    rows = [*negative_rows, ("1", "7", NAN), ("2", "7", NAN)]
    reviews = make_dataframe(spark, rows, "reader string, book string, stars double")
    picks = top_picks(reviews, user="reader", item="book", rating="stars", floor=None)
    assert collect_sorted_rows(picks) == [("01", "10", -1.0), ("1", "8", -9.0)]


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, 0, 1, 2, None]), rng.randint(0, 30)) for _ in range(400)]
    df = make_dataframe(spark, rows, "key int, value int").repartition(5)
    expected = [
        (key, value, position)
        for key in (0, 1, 2, None)
        for position, value in enumerate(
            sorted(v for k, v in rows if k == key), start=1
        )
    ]
    assert_same_rows(number_rows(df, ["key"], ["value"]), expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_group_spanning_partitions_merges_into_one_sorted_row(spark, partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice(["same", f"title {n}"]), rng.choice([1, 1, 1, n]))
        for n in range(400)
    ]
    counts = make_dataframe(spark, rows, "title string, like_count bigint").repartition(
        5
    )
    expected = {count: sorted(t for t, c in rows if c == count) for _, count in rows}
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(likes.group_titles_by_count(counts), expected.items())


@pytest.mark.parametrize(
    ("aggregate", "brute_force"), [(F.min, min), (F.max, max), (F.sum, sum)]
)
def test_running_aggregates_accumulate_across_slices(spark, aggregate, brute_force):
    rng = random.Random(3)
    rows = [
        (step % 3, step, rng.randint(-50, 50))
        for step in rng.sample(range(-200, 200), 90)
    ]
    result_df = with_preceding_aggregate(
        make_dataframe(spark, rows, "key int, step int, value bigint"),
        "before",
        aggregate,
        "value",
        keys=["key"],
        order=col("step"),
        slice_by=floor(col("step") / 25),
    )
    preceding_values = [
        [v for k, s, v in rows if k == key and s < step] for key, step, _ in rows
    ]
    expected = [
        (*row, brute_force(values) if values else None)
        for row, values in zip(rows, preceding_values)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("min_users", "limits"),
    [
        (2, {}),
        (1, {"TILE_SIZE": 4, "GIANT_BASKET_SIZE": 10}),
        (3, {"TILE_SIZE": 4, "GIANT_BASKET_SIZE": 10, "USERS_PER_SHARD": 5}),
        (4, {"TILE_SIZE": 20, "GIANT_BASKET_SIZE": 20}),
        (2, {"TILE_SIZE": 4}),
        (2, {"TILE_SIZE": 2, "GIANT_BASKET_SIZE": 5, "GIANT_PAIR_SHARE": 0}),
    ],
    ids=[
        "plain",
        "single users",
        "shards and giants",
        "few giants",
        "tiles",
        "many giants",
    ],
)
def test_pair_counts_are_exact(monkeypatch, baskets, entries, min_users, limits):
    for name, value in limits.items():
        monkeypatch.setattr(pairs, name, value)
    user_counts = Counter(movie for basket in baskets.values() for movie in basket)
    diffs_by_pair = defaultdict(list)
    for basket in baskets.values():
        for a, b in combinations(
            sorted(basket, key=lambda movie: (user_counts[movie], movie)), 2
        ):
            diffs_by_pair[a, b].append(basket[a] - basket[b])
    expected = [
        (a, b, user_counts[a], user_counts[b], len(diffs), sum(diffs), max(diffs))
        for (a, b), diffs in diffs_by_pair.items()
        if len(diffs) >= min_users
    ]
    score_diff = col("score") - col("other_score")
    measures = {
        "total": pairs.PairMeasure(F.sum, score_diff),
        "widest": pairs.PairMeasure(F.max, score_diff),
    }
    pair_counts = pairs.count_pairs(entries, min_users, measures).select(
        "movie_id",
        "other_movie_id",
        "audience",
        "other_audience",
        "common_users",
        *measures,
    )
    assert_same_rows(pair_counts, expected)


@pytest.mark.parametrize("users", [127, 128], ids=["coded", "too many to code"])
def test_pair_measures_preserve_exact_scores(spark, users):
    rows = [(user, movie, user / 7) for user in range(users) for movie in (-5, 2**40)]
    rows += [(-1, -5, None), (-1, 2**40, None)]
    scores = make_dataframe(
        spark, rows, "user_id bigint, movie_id bigint, score double"
    )
    product = pairs.PairMeasure(F.sum, col("score") * col("other_score"))
    total = sum((user / 7) ** 2 for user in range(users))
    expected = [(-5, 2**40, users + 1, users + 1, users + 1, total)]
    assert_same_rows(pairs.count_pairs(scores, 2, {"product": product}), expected)


def test_frequent_itemsets_are_exact(baskets, entries):
    support_counts = Counter(
        movies
        for basket in baskets.values()
        for size in (2, 3, 4)
        for movies in combinations(sorted(basket), size)
    )
    itemsets_df = find_frequent_itemsets(entries.drop("score"), min_users=6, max_size=4)
    expected = [
        (list(movies), support)
        for movies, support in support_counts.items()
        if support >= 6
    ]
    assert {len(movies) for movies, _ in expected} == {2, 3, 4}
    assert_same_rows(itemsets_df.select(sort_array("movies"), "user_count"), expected)


@pytest.mark.parametrize(
    ("threshold", "min_size", "small_group"),
    [(0.5, 5, 100), (0.3, 1, 10), (1.0, 2, 100)],
)
def test_similarity_join_finds_all_pairs(
    monkeypatch, baskets, entries, threshold, min_size, small_group
):
    monkeypatch.setattr(ordering, "SMALL_GROUP", small_group)
    monkeypatch.setattr(set_similarity, "USERS_PER_SHARD", 3)
    eligible = {
        user: basket.keys()
        for user, basket in baskets.items()
        if len(basket) >= min_size
    }
    similarities = [
        (a, b, len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]))
        for a, b in combinations(eligible, 2)
    ]
    expected = [row for row in similarities if row[2] >= threshold]
    assert expected
    result_df = set_similarity.find_similar_baskets(
        entries.drop("score"), threshold, min_size
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("shard_size", [20, 1_000], ids=["salted", "unsalted"])
def test_connected_components_of_chain_star_and_isolated_edges(
    spark, monkeypatch, shard_size
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", shard_size)
    chain = [(node, node + 1) for node in range(300)]
    star = [(leaf, -1) for leaf in range(1_000, 1_200)]
    edges = [*chain, *star, (2_000, 2_001), (2_001, 2_000), (2**60, 2**60)]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, "a bigint, b bigint"))
    ):
        members[component].add(node)
    expected = [{-1, *range(1_000, 1_200)}, set(range(301)), {2_000, 2_001}, {2**60}]
    assert sorted(members.values(), key=min) == expected


@pytest.mark.parametrize("margin", [100, 1], ids=["within the head", "beyond the head"])
def test_top_unseen_returns_highest_ranked_unseen_movies(
    spark, monkeypatch, baskets, margin
):
    monkeypatch.setattr(unseen, "HEAD_MARGIN", margin)
    rankings = {0: list(range(-3, 40)), 1: list(range(35, -4, -1)), 2: [1, 0], 3: []}
    histories = {**baskets, 1_000: [None]}
    candidate_rows = [
        (key, movie, rank)
        for key in rankings
        for rank, movie in enumerate(rankings[key])
    ]
    seen_rows = [
        (user, user % 4, movie)
        for user, history in histories.items()
        for movie in history
    ]
    recs_df = unseen.get_top_unseen(
        make_dataframe(
            spark, seen_rows * 2, "user_id bigint, list_id int, movie_id bigint"
        ),
        make_dataframe(
            spark, candidate_rows, "list_id int, movie_id bigint, place int"
        ),
        order=["place"],
        size=3,
    )
    expected = [
        (user, position, movie)
        for user, history in histories.items()
        for position, movie in zip(
            (1, 2, 3), (m for m in rankings[user % 4] if m not in history)
        )
    ]
    assert_same_rows(recs_df.select("user_id", "position", "movie_id"), expected)


@pytest.mark.parametrize("shard_size", [6, 1_000], ids=["salted", "unsalted"])
@pytest.mark.parametrize("broadcast_limit", [0, 100_000], ids=["shuffled", "broadcast"])
def test_matrix_propagates_movie_values_through_users(
    monkeypatch, baskets, entries, shard_size, broadcast_limit
):
    monkeypatch.setattr(matrix, "ROWS_PER_SHARD", shard_size)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    expected = Counter()
    for basket in baskets.values():
        expected.update(dict.fromkeys(basket, 2 * sum(basket.values())))
    movie_values = entries.select("movie_id", lit(2).alias("value")).distinct()
    user_aggs = {"total": F.sum(col("value") * col("score"))}
    with matrix.rating_matrix(entries) as cached_matrix:
        totals = cached_matrix.through_users(
            movie_values, user_aggs, {"total": F.sum("total")}
        )
        assert_same_rows(totals, expected.items())


def test_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_STEPS", 3)
    diverging_update = {
        "image": col("value") + 1,
        "error": lit(1.0),
        "weight": lit(1.0),
    }
    with pytest.raises(fixed_point.NotConverged):
        initial_df = make_dataframe(spark, [(0.0,)], "value double")
        fixed_point.solve(
            initial_df, lambda df: df.withColumns(diverging_update), tolerance=0.1
        )
