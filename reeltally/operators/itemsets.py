"""Level-wise frequent itemset mining over movies (Agrawal and Srikant's Apriori).

Basket subsets are never enumerated. A frequent itemset is only extended with movies that could keep
it frequent, and only the users who support the itemset are checked for the added movie. Itemsets
list their rarest movie first, so those with the highest support have the fewest extensions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, element_at, get

from reeltally.operators.joins import lookup
from reeltally.operators.pairs import count_pairs
from reeltally.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_users: int, max_size: int
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` ``movies`` with support of at least ``min_users``.

    ``baskets`` has one row per ``user_id`` and ``movie_id``, and is scanned several times.
    """
    pairs = materialize(
        count_pairs(baskets, min_users).select(
            array("movie_id", "other_movie_id").alias("movies"),
            col("common_users").alias("user_count"),
        )
    )
    levels = [pairs]
    user_itemsets = None
    for size in range(3, max_size + 1):
        extensions = materialize(_generate_candidate_extensions(levels[-1], pairs))
        if user_itemsets is None:
            singletons = baskets.select("user_id", array("movie_id").alias("movies"))
            user_itemsets = _extend_user_itemsets(
                singletons,
                _split_last_item(extensions.select("movies").distinct()),
                baskets,
            )
        user_itemsets = _extend_user_itemsets(user_itemsets, extensions, baskets)
        if size < max_size:
            user_itemsets = materialize(user_itemsets)
        support_counts = user_itemsets.groupBy("movies").agg(
            count("*").alias("user_count")
        )
        levels.append(materialize(support_counts.where(col("user_count") >= min_users)))
    return reduce(DataFrame.union, levels)


def _split_last_item(itemsets: DataFrame) -> DataFrame:
    """Split each itemset into its prefix (``movies``) and its last item (``movie_id``)."""
    return itemsets.select(
        F.slice("movies", 1, F.size("movies") - 1).alias("movies"),
        element_at("movies", -1).alias("movie_id"),
    )


def _generate_candidate_extensions(
    frequent_itemsets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Pair each frequent itemset with every candidate ``movie_id`` that could extend it.

    A candidate must follow the itemset's last item in a frequent pair, and must also form a
    frequent itemset with its prefix.
    """
    successors = pairs.select(
        get("movies", 0).alias("last"), get("movies", 1).alias("movie_id")
    )
    prefixes = _split_last_item(frequent_itemsets)
    return (
        lookup(prefixes.withColumnRenamed("movie_id", "last"), successors, "last")
        .join(prefixes, ["movies", "movie_id"], "semi")
        .select(array_append("movies", col("last")).alias("movies"), "movie_id")
    )


def _extend_user_itemsets(
    user_itemsets: DataFrame, extensions: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Extend each user's itemsets with the candidate movies that are in that user's basket."""
    candidates = lookup(user_itemsets, extensions, "movies")
    return lookup(candidates, baskets, ["user_id", "movie_id"], "semi").select(
        "user_id", array_append("movies", col("movie_id")).alias("movies")
    )
