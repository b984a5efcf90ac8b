"""Select each user's top unseen movies from a ranked list.

To avoid joining users to entire lists, seen movies are mapped to ranks, and the gaps between those
ranks identify the unseen movies. Nearly all users have enough gaps in the head of their list; full
lists are ranked only as a fallback for the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from reeltally.operators.joins import LookupTable, lookup
from reeltally.operators.ordering import Order, number_rows, top_per_group
from reeltally.scratch import materialize, materialize_with_metrics

# Extra rows in the head of each list, beyond the number of movies requested.
HEAD_MARGIN = 250

_READER = ["user_id", "list_id"]
_ENTRY = ["list_id", "movie_id"]
_SLOT = ["list_id", "rank"]


def get_top_unseen(
    seen: DataFrame, lists: DataFrame, order: Order, size: int
) -> DataFrame:
    """Return each user's top ``size`` unseen movies: ``user_id``, ``position`` and the list columns.

    ``lists`` has one row per ``list_id`` and ``movie_id``. ``seen`` has ``user_id``, the user's
    ``list_id`` and a ``movie_id``; duplicates are allowed, and a null movie represents a user with
    no history. A user gets fewer than ``size`` movies only if their list is exhausted.
    """
    head_size = size + HEAD_MARGIN
    head = LookupTable(top_per_group(lists, ["list_id"], order, head_size, name="rank"))
    seen_ranks = collect_set("rank")
    candidate_ranks = sequence(lit(1), least(F.size(seen_ranks) + size, lit(head_size)))
    is_head_exhausted = F.size("gaps") < size
    user_gaps, metrics = materialize_with_metrics(
        head.join_to(seen, _ENTRY, "left")
        .groupBy(*_READER)
        .agg(F.slice(array_except(candidate_ranks, seen_ranks), 1, size).alias("gaps")),
        exhausted=count_if(is_head_exhausted),
    )
    unseen_ranks = (
        user_gaps.where(~is_head_exhausted)
        .select(*_READER, posexplode("gaps").alias("position", "rank"))
        .withColumn("position", col("position") + 1)
    )
    unseen_movies = head.join_to(unseen_ranks, _SLOT)
    if metrics["exhausted"]:
        fallback_users = user_gaps.where(is_head_exhausted).select(*_READER)
        unseen_movies = unseen_movies.unionByName(
            _search_full_lists(fallback_users, seen, lists, order, size)
        )
    return unseen_movies.select("user_id", "position", *lists.columns)


def _search_full_lists(
    users: DataFrame, seen: DataFrame, lists: DataFrame, order: Order, size: int
) -> DataFrame:
    """Find the top unseen movies for ``users`` by ranking their lists in full.

    Each of the first ``size`` gaps is at most ``size`` ranks after a seen movie or the start of the
    list, so only those ranks are checked.
    """
    user_lookup = LookupTable(users)
    required_lists = lookup(
        lists, user_lookup.rows.select("list_id").distinct(), "list_id", "semi"
    )
    ranked = number_rows(required_lists, ["list_id"], order).withColumnRenamed(
        "position", "rank"
    )
    history = user_lookup.join_to(seen, _READER, "semi").distinct()
    seen_ranks = materialize(lookup(history, ranked, _ENTRY).select(*_READER, "rank"))
    unseen_ranks = (
        seen_ranks.unionByName(user_lookup.rows.withColumn("rank", lit(0)))
        .withColumn("rank", explode(sequence(col("rank") + 1, col("rank") + size)))
        .distinct()
        .join(seen_ranks, [*_READER, "rank"], "anti")
    )
    return lookup(top_per_group(unseen_ranks, _READER, ["rank"], size), ranked, _SLOT)
