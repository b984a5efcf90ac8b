"""Test report boundary conditions on small hand-written inputs with explicit expected results."""

from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from statistics import correlation

import pytest

from reeltally.analytics.bundles import bundle_rules
from reeltally.sources.tables import RATING_SCHEMA
from tests.support import QUERIES, assert_same_rows, make_dataframe, write_data_dir


def make_utc_datetime(month: int, day: int = 1) -> datetime:
    return datetime(2024, month, day, tzinfo=UTC)


def make_rating_row(
    user, movie, rating, rated_at=make_utc_datetime(1), delay=timedelta()
) -> tuple:
    return user, movie, rating, rated_at, rated_at + delay


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        name: str, ratings: list[tuple], expected: list[tuple], movies=()
    ) -> None:
        data_dir = write_data_dir(tmp_path / name, ratings=ratings, movies=movies)
        assert_same_rows(QUERIES[name](spark, data_dir), expected)

    return assert_query_result


def test_row_is_late_only_when_delay_exceeds_168_hours(check):
    week = timedelta(hours=168)
    ratings = [
        make_rating_row(1, 1, 3.0, delay=week),
        make_rating_row(2, 1, 5.5, delay=week + timedelta(seconds=1)),
        make_rating_row(1, 1, 3.0, delay=week + timedelta(days=1)),
        make_rating_row(None, 9, 3.0, delay=week),
    ]
    expected = [
        (date(2024, 1, 8), 3, 1, 1, 1, 1, 0),
        (date(2024, 1, 9), 1, 0, 0, 0, 1, 1),
    ]
    check("daily_load_audit", ratings, expected, movies=[(1, "One", "Drama")])


def test_burst_baseline_uses_28_day_lookback_window(check):
    def make_ratings(movie: int, num_users: int, days_back: int) -> list[tuple]:
        return [
            make_rating_row(
                user, movie, 4.0, make_utc_datetime(3) - timedelta(days_back)
            )
            for user in range(num_users)
        ]

    # Ten raters count as a burst with 55 raters in the lookback window, but not with 56.
    prior_ratings = (
        make_ratings(1, 56, 28) + make_ratings(2, 55, 28) + make_ratings(3, 56, 29)
    )
    expected = [
        (1, date(2024, 2, 2), 56, 0, 4.0),
        (2, date(2024, 2, 2), 55, 0, 4.0),
        (2, date(2024, 3, 1), 10, 55, 4.0),
        (3, date(2024, 2, 1), 56, 0, 4.0),
        (3, date(2024, 3, 1), 10, 0, 4.0),
    ]
    current_ratings = (
        make_ratings(1, 10, 0)
        + make_ratings(2, 10, 0)
        + make_ratings(3, 10, 0)
        + make_ratings(4, 9, 0)
    )
    check("rating_bursts", prior_ratings + current_ratings, expected)


def test_top_pick_can_revert_to_previous_movie(check):
    events = [
        (10, 2.0, make_utc_datetime(1)),
        (10, 3.0, make_utc_datetime(1, 9)),
        (20, 4.0, make_utc_datetime(2)),
        (10, 4.0, make_utc_datetime(4)),
    ]
    ratings = [make_rating_row(1, *event) for event in events]
    expected_history = [
        (1, make_utc_datetime(1), make_utc_datetime(2), 10),
        (1, make_utc_datetime(2), make_utc_datetime(4), 20),
        (1, make_utc_datetime(4), None, 10),
    ]
    check("pick_history", ratings, expected_history)
    expected_monthly_counts = [
        (10, date(2024, 1, 1), 1, 0, 1),
        (10, date(2024, 2, 1), 0, 1, 0),
        (10, date(2024, 4, 1), 1, 0, 1),
        (20, date(2024, 2, 1), 1, 0, 1),
        (20, date(2024, 4, 1), 0, 1, 0),
    ]
    check("like_counts_over_time", ratings, expected_monthly_counts)


def test_previous_position_is_null_after_month_without_picks(check):
    picks = [(1, 10, 1), (1, 10, 3), (2, 20, 3), (3, 20, 3), (1, 10, 4)]
    expected = [
        (date(2024, 1, 1), 1, 10, 1, None),
        (date(2024, 3, 1), 1, 20, 2, None),
        (date(2024, 3, 1), 2, 10, 1, None),
        (date(2024, 4, 1), 1, 10, 1, 2),
    ]
    check(
        "monthly_like_chart",
        [make_rating_row(u, m, 5.0, make_utc_datetime(month)) for u, m, month in picks],
        expected,
    )


def test_retention_counts_raters_returning_after_inactive_months(check):
    end_of_january = make_utc_datetime(2) - timedelta(seconds=1)
    events = [
        (1, make_utc_datetime(1)),
        (1, make_utc_datetime(4)),
        (2, end_of_january),
        (3, make_utc_datetime(2)),
        (3, make_utc_datetime(2, 9)),
    ]
    ratings = [
        make_rating_row(user, 1, None, rated_at) for user, rated_at in events
    ] + [make_rating_row(2, None, 5.0, make_utc_datetime(3))]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    expected = [
        (january, 0, 2, 2, 1.0),
        (january, 3, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0),
    ]
    check("rater_retention", ratings, expected)


def test_median_of_even_count_averages_two_middle_scores(check):
    scores = [
        (1, 1, 1.0),
        (2, 1, 2.0),
        (3, 1, 4.0),
        (4, 1, 5.0),
        (4, 1, 0.5),
        (5, 1, 9.0),
    ]
    ratings = [make_rating_row(*score) for score in (*scores, (1, 2, 3.0))]
    expected_stats = [(1, 4, 3.0, 3.0, (10 / 3) ** 0.5), (2, 1, 3.0, 3.0, None)]
    check("movie_rating_stats", ratings, expected_stats)
    single_rating_profiles = [
        (2, 1, 2.0, 2.0, 1.0),
        (3, 1, 4.0, 4.0, 1.0),
        (4, 1, 5.0, 5.0, 2.0),
    ]
    check(
        "user_rating_profiles",
        ratings,
        [(1, 2, 2.0, 3.0, 1.0), *single_rating_profiles],
    )


def test_like_distribution_includes_zero_like_and_uncataloged_movies(check):
    ratings = [
        make_rating_row(user, movie, 5.0) for user, movie in enumerate([1, 1, 1, 9])
    ]
    expected = [(0, 2, 4, 1.0), (1, 1, 2, 1.0), (3, 1, 1, 0.75)]
    check(
        "like_count_distribution",
        ratings,
        expected,
        [(m, "Title", "") for m in (1, 2, 3, 3)],
    )


def test_fans_also_like_excludes_ratings_below_four(check):
    scores = [
        (1, 1, 5.0),
        (1, 2, 4.0),
        (1, 3, 3.5),
        (2, 1, 5.0),
        (2, 2, 4.5),
        (2, 4, 4.0),
    ]
    check(
        "fans_also_like",
        [make_rating_row(*row) for row in scores],
        [(1, 1, 2, 2, 1.0), (1, 2, 4, 1, 0.5)],
    )


def test_association_rules_require_50_percent_confidence(spark):
    baskets = [(1, 2), (1, 2), (1,), (1,), (1,), (3,)]
    rows = [
        make_rating_row(user, movie, 5.0)
        for user, movies in enumerate(baskets)
        for movie in movies
    ]
    rules = bundle_rules(make_dataframe(spark, rows, RATING_SCHEMA), min_users=2)
    assert_same_rows(rules, [("2", 1, 2, 1.0, 1.2)])


@pytest.mark.parametrize("step", [0.1, 1e-4, 1e-8, 1e-14])
def test_correlations_are_accurate_to_nine_decimals_on_nearly_equal_scores(check, step):
    levels = {1: [0, 1, 2, 3, 4, 5, 6, 7, 8, 9], 2: [1, 0, 2, 3, 5, 4, 6, 9, 8, 7]}
    scores = {
        movie: [4.1 + step * level for level in levels[movie]] for movie in levels
    }
    ratings = [
        make_rating_row(user, m, score)
        for m in scores
        for user, score in enumerate(scores[m])
    ]
    centered = (
        [float(Fraction(x) - Fraction(4.1)) for x in scores[movie]] for movie in scores
    )
    expected = round(correlation(*centered), 9)
    check("movie_rating_correlations", ratings, [(1, 2, 10, 3, 3, expected)])
