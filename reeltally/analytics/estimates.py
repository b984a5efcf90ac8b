"""Approximate aggregations using mergeable sketches and deterministic sampling."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from reeltally.functions.times import load_delay, utc_month
from reeltally.operators.catalog import extract_titles, explode_movie_genres
from reeltally.operators.joins import LookupTable
from reeltally.operators.picks import get_best_ratings, eligible_ratings, top_picks
from reeltally.scratch import materialize
from reeltally.sources.sinks import write_table

# HyperLogLog sketches have at most 2^12 registers, for a standard error of about 1.6%.
HLL_PRECISION = 12

# A KLL quantile sketch of this size has a normalized rank error of at most about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
PERCENTILES = (10, 25, 50, 75, 90, 99)

# Table-wide sketches are merged in groups of this many partitions before the final merge.
SKETCH_FAN_IN = 256


def raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact eligible rating count and approximate distinct rater count."""
    sketch = hll_sketch_agg("user_id", HLL_PRECISION)
    return (
        eligible_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_estimate(sketch).alias("approx_raters"),
        )
    )


def store_genre_sketches(ratings: DataFrame, movies: DataFrame, path: str) -> DataFrame:
    """Write one HyperLogLog sketch of raters per genre and month, and return the stored table."""
    timestamped = eligible_ratings(ratings).where(col("rated_at").isNotNull())
    monthly = timestamped.select(
        "user_id", "movie_id", utc_month("rated_at").alias("month_start")
    )
    sketches = (
        LookupTable(explode_movie_genres(movies))
        .join_to(monthly, "movie_id")
        .groupBy("month_start", "genre")
        .agg(hll_sketch_agg("user_id", HLL_PRECISION).alias("raters"))
    )
    return write_table(sketches, path)


def genre_reach(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct raters per genre by month, year and overall."""
    year = F.year("month_start")
    month = F.month("month_start")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("genre", "period")
        .agg(hll_sketch_estimate(hll_union_agg("raters")).alias("approx_users"))
    )


def heavy_titles(named_picks: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all titles with at least ``min_share`` of likes, none below half that.

    Builds fixed-size frequent-item sketches in a single pass. Their error is less than a quarter
    of ``min_share``, so the threshold is set to three quarters of it.
    """
    max_items_tracked = lit(math.ceil(16 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    partial_sketches = (
        _with_task_group(extract_titles(named_picks))
        .groupBy("task_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("title"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("likes"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to finalize, yields no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("likes").alias("likes"),
    )
    top_titles = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        merged.select("likes", inline(top_titles).alias("title", "approx_likes"))
        .where(col("approx_likes") >= 0.75 * min_share * col("likes"))
        .drop("likes")
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of user activity, movie audience size, like counts and load delay."""
    best_ratings = materialize(get_best_ratings(ratings))
    measures = {
        "movies_per_user": best_ratings.groupBy("user_id").count().select("count"),
        "raters_per_movie": best_ratings.groupBy("movie_id").count().select("count"),
        "likes_per_movie": top_picks(best_ratings)
        .groupBy("movie_id")
        .count()
        .select("count"),
        "delay_seconds": eligible_ratings(ratings).select(
            floor(load_delay() / 1_000_000)
        ),
    }
    measure_values = reduce(
        DataFrame.union,
        (
            df.toDF("value").withColumn("measure", lit(name))
            for name, df in measures.items()
        ),
    )
    sketches = (
        _with_task_group(measure_values.dropna())
        .groupBy("measure", "task_group")
        .agg(kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("measure")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), quantiles)
    return sketches.select(
        "measure", explode(by_percentile).alias("percentile", "approx_value")
    )


def sampled_like_counts(
    ratings: DataFrame, sample_divisor: int = 10, seed: int = 0
) -> DataFrame:
    """Extrapolate like counts from a sample of users, selected by id hash during the scan."""
    user_hash = shiftrightunsigned(xxhash64("user_id", lit(seed)), 1)
    sample = ratings.where(user_hash <= (2**63 - 1) // sample_divisor)
    return (
        top_picks(sample)
        .groupBy("movie_id")
        .agg((count("*") * sample_divisor).alias("approx_likes"))
    )


def _with_task_group(df: DataFrame) -> DataFrame:
    return df.withColumn("task_group", floor(spark_partition_id() / SKETCH_FAN_IN))
