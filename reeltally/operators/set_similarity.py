"""Jaccard similarity self-join of baskets that compares only candidate pairs.

Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). With each basket sorted by
ascending movie frequency, two similar baskets must share a movie in their prefixes, so popular
movies rarely generate candidates. A bitmap filter then prunes nearly all candidates, and the rest
are verified against the full baskets. None of the filters produces false negatives.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reeltally.operators.joins import (
    LookupTable,
    explode_shards,
    lookup,
    shard_count,
    assign_shard,
)
from reeltally.operators.ordering import number_rows
from reeltally.operators.pairs import compute_audience_sizes
from reeltally.scratch import materialize, materialize_with_metrics

BITMAP_WORDS = 4
USERS_PER_SHARD = 2_000

# Tolerance for filter comparisons, so that floating-point rounding cannot drop a qualifying pair.
_SLACK = 1e-6
_WORDS = [f"word_{index}" for index in range(BITMAP_WORDS)]


def find_similar_baskets(
    baskets: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return pairs ``user_a < user_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    Both users must have at least ``min_size`` movies. ``baskets`` has one row per ``user_id`` and
    ``movie_id``, and is scanned several times.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    users, metrics = materialize_with_metrics(
        baskets.groupBy("user_id")
        .agg(count("*").alias("size"), *_bitmap_words())
        .where(col("size") >= min_size),
        largest=zeroifnull(F.max("size")),
    )
    entries = LookupTable(compute_audience_sizes(baskets)).join_to(baskets, "movie_id")
    ranked = number_rows(
        entries, ["user_id"], ["audience", "movie_id"], metrics["largest"]
    )
    # "remaining" is the suffix length, including this movie: an upper bound on overlap from here on.
    postings = materialize(
        lookup(ranked, users, "user_id")
        .withColumn("remaining", col("size") - col("position") + 1)
        .where(col("remaining") >= threshold * col("size") - _SLACK)
        .drop("position", "audience")
    )
    return _verify_candidate_pairs(
        _generate_candidate_pairs(postings, threshold), baskets, threshold
    )


def _bitmap_words() -> list[Column]:
    """Return aggregate expressions that build a basket's bitmap, with one hashed bit per movie."""
    bit_index = pmod(xxhash64("movie_id"), 64 * BITMAP_WORDS).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    return [
        bit_or(when(shiftright(bit_index, 6) == index, mask).otherwise(0)).alias(word)
        for index, word in enumerate(_WORDS)
    ]


def _generate_candidate_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of a smaller and a larger (``other_``) basket that pass every filter.

    Both sides of the join are sharded per movie, and each pair of shards has its own join key. This
    avoids skew by spreading a movie that occurs in many prefixes across many tasks.
    """
    # Two baskets qualify if their overlap is at least this fraction of their summed sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    can_be_smaller = col("remaining") >= 2 * min_overlap_ratio * col("size") - _SLACK
    shard_counts = postings.groupBy("movie_id").agg(
        shard_count(count_if(can_be_smaller), USERS_PER_SHARD).alias("rows"),
        shard_count(count("*"), USERS_PER_SHARD).alias("columns"),
    )
    with_shard_counts = lookup(postings, materialize(shard_counts), "movie_id")
    smaller = with_shard_counts.where(can_be_smaller).withColumns(
        {
            "row": assign_shard("user_id", col("rows")),
            "column": explode_shards(col("columns")),
        }
    )
    larger = with_shard_counts.withColumn("row", explode_shards(col("rows"))).select(
        "movie_id",
        "row",
        assign_shard("user_id", col("columns")).alias("column"),
        *(
            col(name).alias(f"other_{name}")
            for name in ["user_id", "size", "remaining", *_WORDS]
        ),
    )
    total_size = col("size") + col("other_size")
    hamming_distance = reduce(
        operator.add,
        (bit_count(col(word).bitwiseXOR(col(f"other_{word}"))) for word in _WORDS),
    )
    max_overlap = least(
        "remaining", "other_remaining", (total_size - hamming_distance) / 2
    )
    return (
        larger.join(smaller.hint("merge"), ["movie_id", "row", "column"])
        .where(max_overlap >= min_overlap_ratio * total_size - _SLACK)
        .where(struct("size", "user_id") < struct("other_size", "other_user_id"))
        .select("user_id", "other_user_id", total_size.alias("total"))
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, baskets: DataFrame, threshold: float
) -> DataFrame:
    """Filter on exact similarity, looking up each movie of the smaller basket in the larger one."""
    other_baskets = baskets.select(col("user_id").alias("other_user_id"), "movie_id")
    candidate_movies = lookup(candidates, baskets, "user_id")
    overlap = count("*")
    return (
        lookup(candidate_movies, other_baskets, ["other_user_id", "movie_id"], "semi")
        .groupBy(
            least("user_id", "other_user_id").alias("user_a"),
            greatest("user_id", "other_user_id").alias("user_b"),
        )
        .agg((overlap / (F.max("total") - overlap)).alias("similarity"))
        .where(col("similarity") >= threshold)
    )
