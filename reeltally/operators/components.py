"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative, the minimum of itself and its neighbors in hash
order, and contracts the graph to the edges between representatives. A constant fraction of the
nodes is expected to be eliminated each time, so even a long chain needs only O(log n) iterations.
The first iteration uses the nodes' natural order, which immediately resolves every component whose
nodes are all adjacent to its minimum node.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from reeltally.operators.joins import choose_join_strategy
from reeltally.scratch import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with its ``component``.

    Two nodes share a label if and only if they are connected. Iterations with a high-degree node
    use salted joins.
    """
    edges = materialize(edge_list.toDF("node", "neighbor"))
    iterations = []
    for seed in count():
        representatives, node_metrics = materialize_with_metrics(
            _choose_representatives(edges, seed), degree=zeroifnull(F.max("degree"))
        )
        iterations.append(
            (
                representatives.drop("degree"),
                choose_join_strategy(node_metrics["degree"]),
            )
        )
        edges, edge_metrics = materialize_with_metrics(
            _contract_edges(edges, *iterations[-1]), edges=F.count("*")
        )
        if not edge_metrics["edges"]:
            break

    labels, _ = iterations.pop()
    for prev_labels, join_fn in reversed(iterations):
        labels = join_fn(
            prev_labels, labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        rank = xxhash64(node_col, lit(seed)) if seed else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    endpoints = edges.select(
        least(sort_key("node"), sort_key("neighbor")).alias("lesser"),
        explode(array("node", "neighbor")).alias("node"),
    )
    return endpoints.groupBy("node").agg(
        F.min("lesser")["node"].alias("component"), F.count("*").alias("degree")
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    relabeled = join_fn(edges, representatives, "node")
    relabeled = join_fn(
        relabeled, representatives.toDF("neighbor", "other"), "neighbor"
    )
    return (
        relabeled.where(col("component") != col("other"))
        .select(
            least("component", "other").alias("node"),
            greatest("component", "other").alias("neighbor"),
        )
        .distinct()
    )
