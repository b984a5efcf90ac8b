"""Frequent itemsets and association rules over highly rated movies, used to suggest bundles.

A user's basket is the set of movies they rated 4 or higher. An itemset is frequent if it appears in
at least ``min_users`` baskets and in at least ``1 / min_support_divisor`` of all baskets.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    explode,
    size,
    sort_array,
)

from reeltally.operators.itemsets import find_frequent_itemsets
from reeltally.operators.joins import lookup
from reeltally.operators.pairs import compute_audience_sizes
from reeltally.operators.picks import get_highly_rated_movies
from reeltally.scratch import materialize

MAX_SET_SIZE = 4
MIN_USERS = 5
MIN_SUPPORT_DIVISOR = 2_000


def frequent_movie_sets(
    ratings: DataFrame,
    min_users: int = MIN_USERS,
    min_support_divisor: int = MIN_SUPPORT_DIVISOR,
) -> DataFrame:
    """Return frequent itemsets of two to four movies with their support counts."""
    itemsets, _ = _mine_frequent_itemsets(
        materialize(get_highly_rated_movies(ratings)), min_users, min_support_divisor
    )
    return itemsets.select(
        _format_movie_ids("movies").alias("movie_ids"),
        size("movies").alias("set_size"),
        "user_count",
    )


def bundle_rules(
    ratings: DataFrame,
    min_confidence: float = 0.5,
    min_users: int = MIN_USERS,
    min_support_divisor: int = MIN_SUPPORT_DIVISOR,
) -> DataFrame:
    """Derive association rules ``given_movie_ids -> movie_id`` from the frequent itemsets.

    ``confidence`` is the fraction of baskets with the antecedent that also contain ``movie_id``.
    ``lift`` is the confidence divided by the fraction of all baskets that contain ``movie_id``.
    """
    baskets = materialize(get_highly_rated_movies(ratings))
    itemsets, num_baskets = _mine_frequent_itemsets(
        baskets, min_users, min_support_divisor
    )
    audience_sizes = materialize(compute_audience_sizes(baskets))
    antecedents = itemsets.union(audience_sizes.select(array("movie_id"), "audience"))
    rules = itemsets.withColumn("movie_id", explode("movies")).withColumn(
        "given", array_remove("movies", col("movie_id"))
    )
    confidence = col("user_count") / col("given_users")
    strong_rules = lookup(
        rules, antecedents.toDF("given", "given_users"), "given"
    ).where(confidence >= min_confidence)
    return lookup(strong_rules, audience_sizes, "movie_id").select(
        _format_movie_ids("given").alias("given_movie_ids"),
        "movie_id",
        "user_count",
        confidence.alias("confidence"),
        (confidence * num_baskets / col("audience")).alias("lift"),
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_users: int, min_support_divisor: int
) -> tuple[DataFrame, int]:
    """Return the frequent itemsets and the total number of baskets."""
    num_baskets = baskets.select("user_id").distinct().count()
    min_support = max(min_users, math.ceil(num_baskets / min_support_divisor))
    return find_frequent_itemsets(baskets, min_support, MAX_SET_SIZE), num_baskets


def _format_movie_ids(column_name: str) -> Column:
    return array_join(sort_array(column_name).cast("array<string>"), ",")
