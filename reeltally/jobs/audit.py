"""Data quality audits that find input lines the jobs would drop or fail on."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from reeltally.functions.ratings import exceeds_rating_floor, preference_sort_key
from reeltally.sources.formats import (
    BAD_NUMBER,
    FIELD_COUNT,
    VALID,
    has_status,
    parse_catalog,
    parse_named_picks,
    parse_picks,
    parse_rating_export,
    parse_ratings,
    parse_title_counts,
    rejected,
)

NO_TITLE = "no_title"


def _parse_countable_picks(lines: DataFrame) -> DataFrame:
    """Parse named picks, also rejecting names without a title, as the like count job does."""
    missing_title = has_status(VALID) & ~col("movie_name").contains(")")
    status = when(missing_title, NO_TITLE).otherwise(col("status"))
    return parse_named_picks(lines).withColumn("status", status)


PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rating_lines": parse_ratings,
    "movie_lines": parse_catalog,
    "pick_lines": parse_picks,
    "named_pick_lines": _parse_countable_picks,
    "title_count_lines": parse_title_counts,
}


def rejected_lines(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return every malformed line with its source, file, offset and rejection reason.

    ``sources`` maps any of the keys in ``PARSERS`` to lines that were read with offsets.
    """
    rejected_dfs = [
        rejected(PARSERS[name](lines), "file_name", "byte_offset", "line").select(
            lit(name).alias("source"), "*"
        )
        for name, lines in sources.items()
    ]
    return reduce(DataFrame.union, rejected_dfs)


def strict_file_check(rating_lines: DataFrame) -> DataFrame:
    """Report per file if and where the strict job would fail, or skip a data row as the header."""
    is_bad_number = has_status(BAD_NUMBER)
    return (
        parse_rating_export(rating_lines)
        .groupBy("file_name")
        .agg(
            count_if(has_status(VALID)).alias("good_lines"),
            count_if(has_status(FIELD_COUNT)).alias("short_lines"),
            count_if(is_bad_number).alias("bad_lines"),
            F.min(when(is_bad_number, col("byte_offset"))).alias("first_bad_offset"),
            bool_or(col("is_first") & col("rating").isNotNull()).alias(
                "loses_data_row"
            ),
        )
    )


def reader_disagreements(rating_lines: DataFrame) -> DataFrame:
    """Return the users whose pick differs between strict and permissive parsing.

    Each line is parsed in both modes in a single pass. Both modes skip non-numeric ratings.
    """

    def build_candidate(reader: str) -> Column:
        candidate = struct(
            "user_id",
            lit(reader).alias("reader"),
            preference_sort_key().alias("preference"),
        )
        return when(has_status(VALID) & exceeds_rating_floor(), candidate).alias(reader)

    def aggregate_pick(reader: str) -> Column:
        best = F.min(when(col("reader") == reader, col("preference")))
        return best["item"].alias(f"{reader}_movie_id")

    strict_candidates = parse_rating_export(rating_lines).select(
        "line", "is_first", build_candidate("strict")
    )
    all_candidates = parse_ratings(strict_candidates).select(
        "strict", build_candidate("permissive")
    )
    return (
        all_candidates.select(inline(array("strict", "permissive")))
        .groupBy("user_id")
        .agg(aggregate_pick("strict"), aggregate_pick("permissive"))
        .where(~col("strict_movie_id").eqNullSafe(col("permissive_movie_id")))
    )
