"""Per-stage counts of valid, skipped and unmatched records.

Counters are ordinary aggregates rather than accumulators, so retried tasks cannot inflate them.
A counter table has the columns ``stage``, ``counter`` and ``n``, and includes zero counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from reeltally.functions.ratings import exceeds_rating_floor, top_rated_movie
from reeltally.scratch import materialize
from reeltally.sources.formats import (
    BAD_NUMBER,
    FIELD_COUNT,
    HEADER,
    VALID,
    has_status,
    parse_catalog,
    parse_picks,
    parse_ratings,
)
from reeltally.sources.sinks import tab_separated


def aggregate_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Aggregate rating lines in a single pass, for use by both the picks and their counters.

    The result has one row per user, with the pick as ``movie_id`` and the number of valid
    ``lines``, plus one row with a null ``user_id`` for each other status.
    """
    is_valid = has_status(VALID)
    return (
        parse_ratings(rating_lines)
        .groupBy(when(is_valid, col("user_id")).alias("user_id"), "status")
        .agg(
            top_rated_movie(is_valid & exceeds_rating_floor()).alias("movie_id"),
            count("*").alias("lines"),
        )
    )


def extract_picks(aggregates: DataFrame) -> DataFrame:
    """Extract the picks from the output of ``aggregate_rating_lines``."""
    return aggregates.where(col("movie_id").isNotNull()).select("user_id", "movie_id")


def compute_pick_counters(aggregates: DataFrame) -> DataFrame:
    """Compute the permissive pick job's counters from the output of ``aggregate_rating_lines``."""
    return _build_counter_table(
        aggregates,
        {
            ("ratings", "header_skipped"): _sum_where("lines", has_status(HEADER)),
            ("ratings", "invalid_lines"): _sum_where("lines", has_status(FIELD_COUNT)),
            ("ratings", "invalid_ratings"): _sum_where("lines", has_status(BAD_NUMBER)),
            ("ratings", "valid_lines"): _sum_where("lines", has_status(VALID)),
            ("top_pick", "output_records"): count("movie_id"),
            ("top_pick", "no_max_found"): count("user_id") - count("movie_id"),
        },
    )


def compute_name_counters(
    parsed_picks: DataFrame, parsed_catalog: DataFrame
) -> DataFrame:
    """Compute the name job's counters by aggregating both inputs per movie, without a join."""
    is_valid = has_status(VALID)

    def key_by_movie(parsed: DataFrame, is_pick: bool) -> DataFrame:
        movie_id = when(is_valid, col("movie_id")).alias("movie_id")
        return parsed.select(movie_id, "status", lit(is_pick).alias("is_pick"))

    movie_counts = (
        key_by_movie(parsed_picks, is_pick=True)
        .union(key_by_movie(parsed_catalog, is_pick=False))
        .groupBy("movie_id", "status")
        .agg(
            count_if("is_pick").alias("picks"),
            count_if(~col("is_pick")).alias("entries"),
        )
    )
    is_matched = (col("picks") > 0) & (col("entries") > 0)
    return _build_counter_table(
        movie_counts,
        {
            ("catalog", "header_skipped"): _sum_where("entries", has_status(HEADER)),
            ("catalog", "invalid_lines"): _sum_where(
                "entries", has_status(FIELD_COUNT)
            ),
            ("catalog", "valid_lines"): _sum_where("entries", is_valid),
            ("picks", "invalid_lines"): _sum_where("picks", has_status(FIELD_COUNT)),
            ("picks", "valid_lines"): _sum_where("picks", is_valid),
            ("join", "output_records"): _sum_where("picks", is_valid & is_matched),
            ("join", "no_join"): count_if(is_valid & ~is_matched),
        },
    )


def quality_counters(rating_lines: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Compute the counters of the pick and name jobs without writing their output."""
    aggregates = materialize(aggregate_rating_lines(rating_lines))
    pick_lines = extract_picks(aggregates).select(
        tab_separated("user_id", "movie_id").alias("line")
    )
    name_counters = compute_name_counters(
        parse_picks(pick_lines), parse_catalog(catalog_lines)
    )
    return compute_pick_counters(aggregates).union(name_counters)


def _sum_where(column: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def _build_counter_table(
    df: DataFrame, counters: dict[tuple[str, str], Column]
) -> DataFrame:
    entries = [
        struct(
            lit(stage).alias("stage"), lit(counter).alias("counter"), total.alias("n")
        )
        for (stage, counter), total in counters.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
