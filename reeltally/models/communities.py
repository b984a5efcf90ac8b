"""Community detection on the user-movie graph, by bipartite modularity (Barber, 2007).

Each high rating is an edge. Modularity is the fraction of edges within communities minus the
fraction expected by chance. With movie labels fixed, every user can choose their best community
independently, and vice versa. Alternating the two avoids the oscillation of plain label
propagation on bipartite graphs. Every movie starts in its own community, and after each pair of
updates, communities merge where that improves modularity (Liu and Murata, 2010). The number of
communities depends on the data, so labels, edge counts and volumes are all DataFrames. Edges are
partitioned once, and only the labels are shuffled to join them.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    zeroifnull,
)

from reeltally.operators.joins import LookupTable, lookup
from reeltally.operators.matrix import PartitionedRows, rating_matrix
from reeltally.operators.picks import get_highly_rated_movies
from reeltally.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def fan_communities(ratings: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign a community to each user and each movie that has a high rating.

    ``node_type`` is ``user`` or ``movie``, and ``node_id`` is its id. A community's id is that of
    its seed movie. Iteration stops once modularity improves by no more than ``min_gain``.
    """
    edges = high_ratings = materialize(get_highly_rated_movies(ratings))
    for node_type in ("user", "movie"):
        degrees = high_ratings.groupBy(f"{node_type}_id").agg(
            count("*").alias(f"{node_type}_degree")
        )
        edges = LookupTable(degrees).join_to(edges, f"{node_type}_id")
    edges, metrics = materialize_with_metrics(edges, total=count("*"))
    num_edges = max(metrics["total"], 1)

    with rating_matrix(edges, width=2) as matrix:
        movies = matrix.by_movie.sizes.selectExpr(
            "movie_id", "size AS degree", "movie_id AS community_id"
        )
        best_labels, last_modularity = None, -math.inf
        while True:
            users = materialize(
                _assign_best_community(
                    _count_community_links(matrix.by_movie, movies, "user"),
                    "user",
                    num_edges,
                )
            )
            edge_counts = materialize(
                _count_community_links(matrix.by_user, users, "movie")
            )
            movies, metrics = materialize_with_metrics(
                _assign_best_community(edge_counts, "movie", num_edges),
                modularity=zeroifnull(F.sum("surplus")) / num_edges,
            )
            logger.info("modularity %(modularity).4f", metrics)
            gain, last_modularity = (
                metrics["modularity"] - last_modularity,
                metrics["modularity"],
            )
            if gain > 0:
                best_labels = _nodes(users, "user").union(_nodes(movies, "movie"))
            if gain <= min_gain:
                return best_labels
            movies = materialize(
                _merge_communities(movies, users, edge_counts, num_edges)
            )


def _count_community_links(
    edges: PartitionedRows, neighbor_labels: DataFrame, node_type: str
) -> DataFrame:
    """Count each node's ``links`` per neighboring community, with that community's ``volume``."""
    labels = LookupTable(_compute_community_volumes(neighbor_labels)).join_to(
        neighbor_labels, "community_id"
    )
    degree = col(f"{node_type}_degree").alias("degree")
    return (
        edges.join(labels.drop("degree", "surplus"))
        .groupBy(f"{node_type}_id", degree, "community_id", "volume")
        .agg(count("*").alias("links"))
    )


def _assign_best_community(
    edge_counts: DataFrame, node_type: str, num_edges: int
) -> DataFrame:
    """Assign each node to the community with the largest ``surplus`` over its expected edges."""
    surplus = col("links") - col("degree") * (col("volume") / num_edges)
    best = F.max(struct(surplus.alias("surplus"), "community_id")).alias("best")
    group_cols = [f"{node_type}_id", "degree"]
    return edge_counts.groupBy(*group_cols).agg(best).select(*group_cols, "best.*")


def _merge_communities(
    movies: DataFrame, users: DataFrame, edge_counts: DataFrame, num_edges: int
) -> DataFrame:
    """Merge each community into its best neighbor, if that one is larger and not itself merging."""
    community_stats = struct(
        (col("users") + col("movies")).alias("volume"), col("id"), "users", "movies"
    )
    communities = (
        _compute_community_volumes(users)
        .toDF("id", "users")
        .join(_compute_community_volumes(movies).toDF("id", "movies"), "id")
    ).select("id", community_stats)
    endpoint_cols = ["community_id", "own"]
    movie_labels = LookupTable(movies.selectExpr("movie_id", "community_id AS own"))
    cross_edges = (
        movie_labels.join_to(edge_counts, "movie_id")
        .where(col("community_id") != col("own"))
        .groupBy(
            least(*endpoint_cols).alias("lesser"),
            greatest(*endpoint_cols).alias("greater"),
        )
        .agg(F.sum("links").alias("links"))
    )
    cross_edges = lookup(cross_edges, communities.toDF("lesser", "one"), "lesser")
    cross_edges = lookup(cross_edges, communities.toDF("greater", "other"), "greater")

    left, right = col("one"), col("other")
    expected_edges = left.users * (right.movies / num_edges) + right.users * (
        left.movies / num_edges
    )
    gain = col("links") - expected_edges

    def build_candidate(source: Column, target: Column) -> Column:
        return struct(source.alias("chooser"), struct(gain, target.alias("partner")))

    proposed_merges = materialize(
        cross_edges.where(gain > 0)
        .select(
            inline(
                array(build_candidate(left, right), build_candidate(right, left))
            ).alias("chooser", "offer")
        )
        .groupBy("chooser")
        .agg(F.max("offer")["partner"].alias("partner"))
        .where(col("chooser") < col("partner"))
        .selectExpr("chooser.id AS community_id", "partner.id AS target")
    )
    accepted_merges = lookup(
        proposed_merges,
        proposed_merges.selectExpr("community_id AS target"),
        "target",
        "anti",
    )
    return lookup(movies, accepted_merges, "community_id", "left").select(
        "movie_id", "degree", coalesce("target", "community_id").alias("community_id")
    )


def _compute_community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community_id").agg(F.sum("degree").alias("volume"))


def _nodes(members: DataFrame, node_type: str) -> DataFrame:
    node_id = col(f"{node_type}_id").alias("node_id")
    return members.select(lit(node_type).alias("node_type"), node_id, "community_id")
