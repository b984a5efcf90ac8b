"""Segment-based movie recommendations.

Users are embedded by the movies they rated and clustered into segments. A movie's score for a user
is the fraction of users in that segment who rated it. Sharing one ranked list per segment avoids
the cross join needed to score every movie for every user.
"""

import posixpath
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from reeltally.functions.ratings import is_on_scale
from reeltally.models.clustering import with_cluster
from reeltally.models.embeddings import embed
from reeltally.operators.joins import LookupTable, salted_join
from reeltally.operators.ordering import top_per_group
from reeltally.operators.partitions import estimate_task_count
from reeltally.operators.unseen import get_top_unseen
from reeltally.scratch import materialize, materialize_with_metrics
from reeltally.sources.sinks import read_table, write_table


@dataclass(frozen=True)
class SegmentRecommender:
    """Recommender that stores a ``segment`` per user and a ``score`` per segment and movie."""

    users: DataFrame
    scores: DataFrame

    @classmethod
    def fit(cls, interactions: DataFrame, num_segments: int = 24) -> Self:
        """Fit the model on a materialized table of distinct ``user_id`` and ``movie_id`` pairs."""
        vectors = embed(interactions.withColumn("weight", lit(1.0))).users
        users = LookupTable(
            with_cluster(vectors, "user_id", "segment", num_segments).drop("vector")
        )
        segment_sizes = users.rows.groupBy("segment").agg(count("*").alias("users"))
        rater_counts = (
            users.join_to(interactions, "user_id")
            .groupBy("segment", "movie_id")
            .agg(count("*").alias("raters"))
        )
        # One row per segment, so the broadcast does not grow with the data.
        scores = rater_counts.join(broadcast(segment_sizes), "segment").select(
            "segment", "movie_id", (col("raters") / col("users")).alias("score")
        )
        return cls(users.rows, scores)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            read_table(spark, posixpath.join(path, "users")),
            read_table(spark, posixpath.join(path, "scores")),
        )

    def save(self, path: str) -> Self:
        """Save the model and return a copy that reads from the saved tables."""
        return type(self)(
            write_table(self.users, posixpath.join(path, "users")),
            write_table(self.scores, posixpath.join(path, "scores")),
        )

    def recommend(self, interactions: DataFrame, size: int = 10) -> DataFrame:
        """Return the top ``size`` movies per user in the model, excluding their ``interactions``.

        If a segment has too few candidates, backfill with the most-rated movies overall, scored 0.
        """
        candidates = self.scores.select(
            col("segment").alias("list_id"), "movie_id", "score"
        )
        user_lists = self.users.select("user_id", col("segment").alias("list_id"))
        recs = materialize(
            _select_recommendations(
                _build_user_history(user_lists, interactions), candidates, size
            )
        )
        complete_users = recs.where(col("position") == size)
        incomplete_users, metrics = materialize_with_metrics(
            self.users.join(complete_users, "user_id", "anti"), users=count("*")
        )
        if not metrics["users"]:
            return recs
        excluded = interactions.select("user_id", "movie_id").union(
            recs.select("user_id", "movie_id")
        )
        history = _build_user_history(incomplete_users.select("user_id"), excluded)
        backfill = _recommend_most_rated_unseen(history, interactions, size).withColumn(
            "score", lit(0.0)
        )
        return top_per_group(
            recs.union(backfill), ["user_id"], [desc("score"), "position"], size
        )


def recommend_movies(
    ratings: DataFrame,
    cutoff: datetime,
    model_path: str,
    output_path: str,
    size: int = 10,
) -> DataFrame:
    """Train on in-range ratings before the cutoff, then write the model and its recommendations."""
    train_df = _build_training_set(ratings, cutoff)
    model = SegmentRecommender.fit(train_df).save(model_path)
    return write_table(model.recommend(train_df, size), output_path)


def backtest_recommendations(
    ratings: DataFrame, cutoff: datetime, size: int = 10
) -> DataFrame:
    """Compare the ``segments`` model with the ``most_rated`` baseline on a time-based split.

    Both are trained on ratings before the cutoff. A hit is a recommendation that the user rated at
    or after the cutoff. ``movie_count`` is the number of distinct movies recommended.
    """
    train_df = _build_training_set(ratings, cutoff)
    test_df = _get_rated_in_period(ratings, col("rated_at") >= cutoff)
    model = SegmentRecommender.fit(train_df)
    segment_recs = model.recommend(train_df, size).withColumn("model", lit("segments"))
    baseline_recs = _recommend_most_rated_unseen(train_df, train_df, size)
    recs = segment_recs.union(baseline_recs.withColumn("model", lit("most_rated")))
    # Partitioning by user alone keeps each user's recommendations together, so they compress well.
    # Within a (user, movie) window, a row with a null model comes from the test set.
    is_hit = bool_or(col("model").isNull()).over(
        Window.partitionBy("user_id", "movie_id")
    )
    return (
        recs.unionByName(test_df, allowMissingColumns=True)
        .repartition(estimate_task_count(model.users, fan_out=2 * size), "user_id")
        .withColumn("is_hit", is_hit)
        .where(col("model").isNotNull())
        .groupBy("model")
        .agg(
            count("*").alias("offer_count"),
            count_if("is_hit").alias("hit_count"),
            (count_if("is_hit") / count("*")).alias("hit_rate"),
            count_distinct("movie_id").alias("movie_count"),
        )
    )


def _build_training_set(ratings: DataFrame, cutoff: datetime) -> DataFrame:
    """Materialize the distinct user-movie pairs rated before the cutoff.

    Rows are clustered by user so that the many downstream per-user steps can combine map-side.
    """
    interactions = _get_rated_in_period(ratings, col("rated_at") < cutoff)
    by_user = interactions.repartition(estimate_task_count(ratings), "user_id")
    return materialize(by_user.sortWithinPartitions("user_id", "movie_id"))


def _get_rated_in_period(ratings: DataFrame, in_period: Column) -> DataFrame:
    return (
        ratings.where(is_on_scale() & in_period)
        .select("user_id", "movie_id")
        .distinct()
    )


def _recommend_most_rated_unseen(
    history: DataFrame, interactions: DataFrame, size: int
) -> DataFrame:
    list_id = lit(0).alias("list_id")
    popularity = interactions.groupBy("movie_id").agg(
        list_id, count("*").cast("double").alias("score")
    )
    return _select_recommendations(
        history.select("user_id", "movie_id", list_id), popularity, size
    )


def _build_user_history(users: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the movies each user has seen, plus one row per user with a null ``movie_id``."""
    return salted_join(seen, users, "user_id").unionByName(
        users, allowMissingColumns=True
    )


def _select_recommendations(
    history: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    recs = get_top_unseen(history, candidates, [desc("score"), "movie_id"], size)
    return recs.select("user_id", "position", "movie_id", "score")
