"""Compare approximate queries with exact results, using enough rows to force sketch estimation."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta

import pytest

from reeltally.analytics.estimates import PERCENTILES, sampled_like_counts
from reeltally.plans import definitions as sql
from reeltally.sources.tables import read_ratings
from tests.samples import MOVIE_ROWS, make_edge_case_tables
from tests.support import (
    QUERIES,
    SQL_STATEMENTS,
    open_duckdb,
    make_line_rows,
    collect_sorted_rows,
    write_data_dir,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(7)
    start = datetime(2023, 10, 1, tzinfo=UTC)
    ratings = make_edge_case_tables()["ratings"]
    for _ in range(60_000):
        rated_at = start + timedelta(days=rng.uniform(0, 200))
        loaded_at = rated_at + timedelta(seconds=rng.expovariate(1e-4) - 2_000)
        movie_id = int(rng.paretovariate(0.6))
        ratings.append(
            (
                rng.randrange(25_000) * 10,
                movie_id,
                rng.randint(0, 10) / 2,
                rated_at,
                loaded_at,
            )
        )
    named_picks = [
        f"{n}\tTitle {int(rng.paretovariate(0.1))} (2000),Drama" for n in range(60_000)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("estimates"),
        ratings=ratings,
        movies=MOVIE_ROWS,
        named_pick_lines=make_line_rows({"a.tsv": [*named_picks, "", "1\tno title"]}),
    )


@pytest.fixture(scope="module")
def exact(data_dir):
    with open_duckdb(data_dir) as connection:
        yield lambda query: connection.sql(
            f"WITH {sql.PICKS}, {sql.MOVIES} {query}"
        ).fetchall()


def fraction_within_tolerance(
    estimates: dict, exact_counts: dict, rel_tol: float, abs_tol: int
) -> float:
    assert estimates.keys() == exact_counts.keys()
    is_close = [
        abs(estimates[key] - n) <= max(rel_tol * n, abs_tol)
        for key, n in exact_counts.items()
    ]
    return sum(is_close) / len(is_close)


def test_raters_per_movie(spark, data_dir, exact):
    actual = collect_sorted_rows(QUERIES["approx_raters_per_movie"](spark, data_dir))
    expected = exact(
        "SELECT movie_id, count(*), count(DISTINCT user_id) FROM eligible GROUP BY 1"
    )
    estimates, exact_counts = (
        {row[:2]: row[2] for row in rows} for rows in (actual, expected)
    )
    assert fraction_within_tolerance(estimates, exact_counts, 0.05, 2) >= 0.99
    assert fraction_within_tolerance(estimates, exact_counts, 0.1, 5) == 1


def test_genre_reach_counts_distinct_users_per_period(spark, data_dir, exact):
    actual = collect_sorted_rows(QUERIES["approx_genre_reach"](spark, data_dir))
    expected = exact("""SELECT genre, period, count(DISTINCT user_id) FROM (
            SELECT *, unnest([strftime(rated_at, '%Y-%m'), strftime(rated_at, '%Y'), 'all']) period
            FROM eligible JOIN genres USING (movie_id) WHERE rated_at IS NOT NULL
        ) GROUP BY ALL""")
    estimates, exact_counts = (
        {row[:2]: row[2] for row in rows} for rows in (actual, expected)
    )
    assert fraction_within_tolerance(estimates, exact_counts, 0.05, 2) >= 0.95
    assert fraction_within_tolerance(estimates, exact_counts, 0.1, 5) == 1


def test_heavy_hitter_titles_are_within_error_bound(spark, data_dir, exact):
    estimates = dict(
        collect_sorted_rows(QUERIES["approx_heavy_titles"](spark, data_dir))
    )
    exact_counts = dict(exact(f"FROM ({SQL_STATEMENTS['like_counts']})"))
    error_bound = sum(exact_counts.values()) / 1_000
    assert len(exact_counts) > 20_000
    assert {
        title for title, likes in exact_counts.items() if likes >= 2 * error_bound
    } <= estimates.keys()
    assert estimates and all(exact_counts[title] >= error_bound for title in estimates)
    assert all(
        abs(likes - exact_counts[title]) <= error_bound
        for title, likes in estimates.items()
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir, exact):
    actual = collect_sorted_rows(QUERIES["approx_activity_quantiles"](spark, data_dir))
    measures = {
        "delay_seconds": "floor(epoch(loaded_at - rated_at)) AS d FROM eligible WHERE d NOT NULL",
        "likes_per_movie": "like_count FROM likes",
        "movies_per_user": "count(DISTINCT movie_id) FROM eligible GROUP BY user_id",
        "raters_per_movie": "count(DISTINCT user_id) FROM eligible GROUP BY movie_id",
    }
    values = {
        name: sorted(value for (value,) in exact(f"SELECT {query_body}"))
        for name, query_body in measures.items()
    }
    assert [row[:2] for row in actual] == [
        (name, p) for name in measures for p in PERCENTILES
    ]
    for name, percentile, value in actual:
        min_rank = bisect_left(values[name], value) + 1
        max_rank = bisect_right(values[name], value)
        target_rank = percentile / 100 * len(values[name])
        tolerance = len(values[name]) / 1_000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_sampling_is_unbiased_and_deterministic(spark, data_dir, exact):
    estimates = dict(
        collect_sorted_rows(QUERIES["sampled_like_counts"](spark, data_dir))
    )
    exact_counts = dict(exact("FROM likes"))
    assert all(
        likes % 10 == 0 and likes <= 10 * exact_counts[movie]
        for movie, likes in estimates.items()
    )
    assert all(
        abs(estimates.get(movie, 0) - n) <= 20 + 12 * math.sqrt(n)
        for movie, n in exact_counts.items()
    )
    ratings_df = read_ratings(spark, data_dir)
    assert (
        dict(
            collect_sorted_rows(
                sampled_like_counts(ratings_df.union(ratings_df).repartition(3))
            )
        )
        == estimates
    )
