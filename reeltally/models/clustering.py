"""K-means clustering of a vector column, and user segmentation by genre preference."""

import logging

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    first,
    from_json,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from reeltally.operators.catalog import explode_movie_genres, rank_genres
from reeltally.operators.joins import LookupTable
from reeltally.operators.partitions import estimate_task_count
from reeltally.operators.picks import get_rated_movies
from reeltally.scratch import materialize, materialize_with_metrics
from reeltally.sources.sinks import write_table

logger = logging.getLogger(__name__)

# K-means always converges, so run it until no centroid moves by more than ``tol``.
KMEANS_OPTIONS = {"seed": 1, "maxIter": 2**31 - 1, "tol": 0.005}
POINTS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8


def with_cluster(
    df: DataFrame, key_col: str, output_col: str, num_clusters: int
) -> DataFrame:
    """Add each row's zero-based k-means cluster id, based on its dense or sparse ``vector``.

    K-means initialization depends on row order, so the input is partitioned and sorted by
    ``key_col`` alone. This makes the clusters deterministic across runs.
    """
    points, metrics = materialize_with_metrics(df, points=count("*"))
    if not metrics["points"]:
        return points.limit(0).withColumn(output_col, lit(0))
    is_array = points.schema["vector"].dataType != VectorUDT()
    features = array_to_vector("vector") if is_array else col("vector")
    features_df = points.withColumn("features", features)
    num_partitions = max(MIN_PARTITIONS, metrics["points"] // POINTS_PER_PARTITION)
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, predictionCol=output_col, solver="row", **KMEANS_OPTIONS
    )
    # Persist the input: ``fit`` evaluates it three times and would repeat the shuffle each time.
    training_df = features_df.select(key_col, "features").repartition(
        num_partitions, key_col
    )
    training_df = training_df.sortWithinPartitions(key_col).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        model = kmeans.fit(training_df.drop(key_col))
        logger.info("k-means settled after %d iterations", model.summary.numIter)
    finally:
        training_df.unpersist()
    return model.transform(features_df).drop("features")


def cluster_users_by_taste(
    ratings: DataFrame, movies: DataFrame, centroids_path: str, num_segments: int = 8
) -> DataFrame:
    """Assign each user a ``segment`` based on the genre distribution of their rated movies.

    ``distance`` is the user's Euclidean distance from the segment centroid. Centroids are written
    to ``centroids_path`` as ``segment``, ``genre`` and ``share``. Taste vectors are sparse, so the
    cost per user depends only on the number of genres they rated.
    """
    genres = materialize(explode_movie_genres(movies))
    genre_index = LookupTable(rank_genres(genres).drop("size"))
    taste_vectors = _build_taste_vectors(
        ratings,
        LookupTable(genre_index.join_to(genres, "genre").drop("genre")),
        genre_index.rows,
    )
    users = materialize(
        with_cluster(taste_vectors, "user_id", "segment", num_segments).drop("vector")
    )
    genre_shares = users.select("user_id", "segment", inline("taste"))

    # One row per segment, so these broadcasts do not grow with the data.
    segment_sizes = broadcast(users.groupBy("segment").count())
    centroids = LookupTable(
        genre_shares.join(segment_sizes, "segment")
        .groupBy("segment", "position")
        .agg((F.sum("share") / first("count")).alias("center"))
    )
    centroid_sq = F.pow("center", 2)
    diff_sq = F.pow(col("share") - col("center"), 2)
    centroid_stats = centroids.rows.groupBy("segment").agg(
        F.sum(centroid_sq).alias("squares"), count("*").alias("genres")
    )
    dense_centroids = (
        genre_index.rows.withColumn(
            "segment", explode(segment_sizes.agg(collect_list("segment")).scalar())
        )
        .join(centroids.rows, ["segment", "position"], "left")
        .select("segment", "genre", zeroifnull("center").alias("share"))
    )
    write_table(dense_centroids, centroids_path)

    # Genres the user has not rated contribute the full squared centroid value to the distance.
    unrated_sq_sum = when(
        count("*") < first("genres"), first("squares") - F.sum(centroid_sq)
    )
    return (
        centroids.join_to(genre_shares, ["segment", "position"])
        .join(broadcast(centroid_stats), "segment")
        .groupBy("user_id", "segment")
        .agg(
            sqrt(F.sum(diff_sq) + greatest(unrated_sq_sum, lit(0.0))).alias("distance")
        )
    )


def _build_taste_vectors(
    ratings: DataFrame, movie_genres: LookupTable, genre_index: DataFrame
) -> DataFrame:
    """Build each user's genre shares as a ``taste`` array of structs and a sparse ``vector``."""
    genre_counts = sort_array(collect_list(struct("position", "count")))
    taste = transform(
        "tallies",
        lambda entry: struct(
            entry["position"].alias("position"),
            (entry["count"] / col("total")).alias("share"),
        ),
    )
    # Spark has no built-in to create a sparse vector, but can parse one from its four JSON fields.
    vector_fields = struct(
        lit(0).alias("type"),
        lit(genre_index.count() + 1).alias("size"),
        col("taste.position").alias("indices"),
        col("taste.share").alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    vector = from_json(to_json(struct(vector_fields.alias("vector"))), schema)["vector"]
    return (
        movie_genres.join_to(get_rated_movies(ratings), "movie_id")
        .repartition(estimate_task_count(ratings), "user_id")
        .groupBy("user_id", "position")
        .count()
        .groupBy("user_id")
        .agg(genre_counts.alias("tallies"), F.sum("count").alias("total"))
        .select("user_id", taste.alias("taste"))
        .withColumn("vector", vector)
    )
