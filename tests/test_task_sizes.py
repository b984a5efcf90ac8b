"""Test that jobs with row fan-out scale their task count with the input to bound task size."""

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from reeltally.analytics.users import favorite_genre_per_user
from reeltally.models.clustering import cluster_users_by_taste
from reeltally.models.genres import predict_genres
from reeltally.operators import partitions
from reeltally.scratch import materialize
from reeltally.streaming.trending import WINDOW_DAYS, TrendingChart

NUM_RATINGS = 4_200
NUM_TASKS = 42


@pytest.fixture(scope="module")
def ratings(spark) -> DataFrame:
    columns = "id div 6 AS user_id", "id * 7 % 101 AS movie_id", "4D AS rating"
    return materialize(spark.range(NUM_RATINGS, numPartitions=2).selectExpr(*columns))


@pytest.fixture(scope="module")
def movies(spark) -> DataFrame:
    columns = "id AS movie_id", "concat('A', id % 5, '|B', id % 3) AS genres"
    return materialize(spark.range(101, numPartitions=1).selectExpr(*columns))


@pytest.fixture
def widest_stage(spark, monkeypatch) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the maximum task count across the test's stages so far."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", NUM_RATINGS // NUM_TASKS)
    tracker = spark.sparkContext.statusTracker()
    job_group_id = uuid.uuid4().hex

    def get_max_task_count() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = [
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_favorite_genre_task_size_is_bounded(widest_stage, ratings, movies):
    assert len(favorite_genre_per_user(ratings, movies).collect()) == NUM_RATINGS // 6
    assert widest_stage() >= NUM_TASKS


def test_genre_prediction_task_size_is_bounded(widest_stage, ratings, movies):
    assert predict_genres(ratings, movies).predictions.count() == 101
    assert widest_stage() >= NUM_TASKS


def test_trending_window_task_size_is_bounded(spark, widest_stage, tmp_path):
    columns = "id AS user_id", "id % 3 AS movie_id", "DATE '2024-01-10' AS day"
    job = TrendingChart(spark, str(tmp_path))
    job.commit(spark.range(NUM_RATINGS // WINDOW_DAYS).selectExpr(*columns), 0)
    assert [row.user_count for row in job.chart.read().collect()] == [
        200
    ] * 3 * WINDOW_DAYS
    assert widest_stage() >= NUM_TASKS


def test_user_clustering_task_size_is_bounded(widest_stage, ratings, movies, tmp_path):
    assert (
        cluster_users_by_taste(ratings, movies, f"{tmp_path}/centers").count()
        == NUM_RATINGS // 6
    )
    assert widest_stage() >= NUM_TASKS
