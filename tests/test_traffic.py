"""Test the shuffle write size of expensive jobs when inputs are too large to broadcast."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reeltally.analytics import affinity
from reeltally.models import embeddings, preference, recommender
from reeltally.operators import joins
from reeltally.scratch import materialize
from tests.support import settings

NUM_RATINGS = 200_000
CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def ratings(spark) -> DataFrame:
    """Generate 25 ratings per user within one of 16 groups of 40 movies, 10% after the cutoff."""
    return materialize(
        spark.range(NUM_RATINGS, numPartitions=8).selectExpr(
            "id div 25 AS user_id",
            "id div 25 % 16 * 40 + pmod(hash(id), 40) AS movie_id",
            "(1 + pmod(hash(id, 1), 10)) / 2 AS rating",
            "make_timestamp(if(id % 10 = 0, 2024, 2023), 6, 1, 0, 0, 0) AS rated_at",
        )
    )


@pytest.fixture
def bytes_per_rating(spark, monkeypatch) -> Callable[..., float]:
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    disk_block_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure_shuffle_bytes(job: Callable[..., DataFrame], *args) -> float:
        """Return shuffle bytes per rating, polling because Spark deletes shuffle files mid-job."""
        existing_files, file_sizes = get_shuffle_file_sizes(), {}
        with settings(spark, large_input_conf), ThreadPoolExecutor(1) as pool:
            future = pool.submit(lambda: materialize(job(*args)))
            while wait([future], timeout=0.5).not_done:
                file_sizes |= get_shuffle_file_sizes()
            assert not future.result().isEmpty()
        file_sizes |= get_shuffle_file_sizes()
        return (
            sum(size for file, size in file_sizes.items() if file not in existing_files)
            / NUM_RATINGS
        )

    return measure_shuffle_bytes


def test_embeddings_do_not_shuffle_a_vector_per_rating(bytes_per_rating, ratings):
    assert bytes_per_rating(embeddings.movie_embeddings, ratings) < 60


def test_backtest_shuffle_size_is_bounded(bytes_per_rating, ratings):
    assert bytes_per_rating(recommender.backtest_recommendations, ratings, CUTOFF) < 130


def test_recommendation_shuffle_size_is_bounded(bytes_per_rating, ratings, tmp_path):
    output_dirs = f"{tmp_path}/model", f"{tmp_path}/offers"
    assert (
        bytes_per_rating(recommender.recommend_movies, ratings, CUTOFF, *output_dirs)
        < 110
    )


def test_correlation_shuffle_size_is_bounded(bytes_per_rating, ratings):
    assert bytes_per_rating(affinity.movie_rating_correlations, ratings) < 85


def test_pick_strength_iterations_do_not_reshuffle_ratings(bytes_per_rating, ratings):
    assert bytes_per_rating(preference.pick_strengths, ratings) < 45
