"""Parsers for the line formats. Each keeps every line and adds parsed fields and a ``status``.

Jobs, counters, quarantines and audits share these parsers, so they all apply the same validation
rules. Spark's CSV reader is unsuitable: it skips blank lines, which must be counted, and
interprets quotes, which must be preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    inline,
    lit,
    raise_error,
    size,
    split,
    struct,
    when,
)

from reeltally.functions.text import (
    get_csv_field,
    get_field,
    is_csv,
    split_fields,
    to_double,
    parse_epoch_seconds,
    to_integer,
    trim,
)
from reeltally.functions.titles import parse_genres, release_year

VALID = "valid"
HEADER = "header"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
MALFORMED_CSV = "malformed_csv"
EMPTY_FIELD = "empty_field"

# A file's first line is a header if it contains this keyword (case-insensitive).
RATINGS_HEADER_WORD = "userid"
CATALOG_HEADER_WORD = "movieid"


def is_header(keyword: str | None = None) -> Column:
    """Check whether a line is the first in its file and contains ``keyword``, if given."""
    is_first = col("is_first")
    return (
        is_first
        if keyword is None
        else is_first & col("line").rlike(rf"(?i)\Q{keyword}\E")
    )


def drop_headers(lines: DataFrame, keyword: str | None = None) -> DataFrame:
    """Drop each file's first line. If ``keyword`` is given, drop only those that contain it."""
    return lines.where(~is_header(keyword))


def has_status(*statuses: str) -> Column:
    """Check whether a parsed line has one of the given statuses."""
    return col("status").isin(*statuses)


def select_valid_rows(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from the valid lines."""
    return parsed_df.where(has_status(VALID)).select(*columns)


def rejected(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and a rejection ``reason`` from the invalid, non-header lines."""
    invalid_df = parsed_df.where(~has_status(VALID, HEADER))
    return invalid_df.select(*columns, col("status").alias("reason"))


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating,epoch seconds`` permissively. All four fields are required."""
    parsed_df = _parse_ratings(
        lines, trim(col("line")), 4, is_header(RATINGS_HEADER_WORD)
    )
    return parsed_df.withColumn("rated_at", parse_epoch_seconds(get_field("fields", 3)))


def parse_rating_export(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating`` strictly, treating every file's first line as a header."""
    return _parse_ratings(lines, col("line"), 3, is_header())


def parse_strict_ratings(lines: DataFrame) -> DataFrame:
    """Parse a ratings export, skipping lines with too few fields and failing on non-numeric ratings."""
    error_message = format_string(
        "rating is not a number in %s: %s", "file_name", "line"
    )
    rating = array(struct("user_id", "movie_id", "rating"))
    error = raise_error(error_message)
    validated = when(has_status(VALID), rating).when(has_status(BAD_NUMBER), error)
    # If this check were a filter, Spark could run a later filter first and drop the invalid line.
    return parse_rating_export(lines).select(inline(validated))


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse ``movie,name``. The name is all text after the first comma, with quotes and genres."""
    return _with_column_evaluated_once(
        lines, "fields", split("line", ",", 2)
    ).withColumns(
        {
            "movie_id": get_field("fields", 0),
            "movie_name": get_field("fields", 1),
            "status": _first_matching_status(
                {
                    HEADER: is_header(CATALOG_HEADER_WORD),
                    FIELD_COUNT: size("fields") < 2,
                }
            ),
        }
    )


def parse_catalog_csv(lines: DataFrame) -> DataFrame:
    """Parse ``movie,title,genres`` as standard CSV, extracting the release year and genre array."""
    record = col("record")
    fields = when(
        is_csv(record, 3), array(*(get_csv_field(record, i, 3) for i in range(3)))
    )
    movie_id, title, genres = (get_field("fields", i) for i in range(3))
    records_df = _with_column_evaluated_once(lines, "record", trim(col("line")))
    return _with_column_evaluated_once(records_df, "fields", fields).withColumns(
        {
            "movie_id": movie_id,
            "title": title,
            "release_year": release_year(title),
            "genres": parse_genres(genres),
            "status": _first_matching_status(
                {
                    HEADER: is_header(CATALOG_HEADER_WORD),
                    MALFORMED_CSV: col("fields").isNull(),
                    EMPTY_FIELD: (movie_id == "") | (title == ""),
                }
            ),
        }
    )


def parse_picks(lines: DataFrame) -> DataFrame:
    """Parse ``user<TAB>movie``. Extra fields are ignored, and the user may be empty."""
    return _with_column_evaluated_once(
        lines, "fields", split_fields(col("line"), "\t")
    ).withColumns(
        {
            "user_id": get_field("fields", 0),
            "movie_id": get_field("fields", 1),
            "status": _first_matching_status({FIELD_COUNT: size("fields") < 2}),
        }
    )


def parse_named_picks(lines: DataFrame) -> DataFrame:
    """Parse ``user<TAB>name``, requiring exactly two fields after the line is trimmed."""
    return _with_column_evaluated_once(
        lines, "fields", split(trim(col("line")), "\t")
    ).withColumns(
        {
            "user_id": get_field("fields", 0),
            "movie_name": get_field("fields", 1),
            "status": _first_matching_status({FIELD_COUNT: size("fields") != 2}),
        }
    )


def parse_title_counts(lines: DataFrame, count_type: str = "int") -> DataFrame:
    """Parse ``title<TAB>count``, requiring exactly two fields and a count that fits ``count_type``."""
    count = to_integer(get_field("fields", 1), count_type)
    return _with_column_evaluated_once(
        lines, "fields", split(trim(col("line")), "\t")
    ).withColumns(
        {
            "title": get_field("fields", 0),
            "like_count": count.cast("bigint"),
            "status": _first_matching_status(
                {FIELD_COUNT: size("fields") != 2, BAD_NUMBER: count.isNull()}
            ),
        }
    )


def _parse_ratings(
    lines: DataFrame, record: Column, min_fields: int, header_condition: Column
) -> DataFrame:
    records_df = lines.withColumn("record", record)
    fields_df = _with_column_evaluated_once(
        records_df, "fields", split_fields(col("record"), ",")
    )
    raw_ratings_df = fields_df.withColumn("spelling", get_field("fields", 2))
    return _with_column_evaluated_once(
        raw_ratings_df, "rating", to_double(col("spelling"))
    ).withColumns(
        {
            "user_id": get_field("fields", 0),
            "movie_id": get_field("fields", 1),
            "status": _first_matching_status(
                {
                    HEADER: header_condition,
                    FIELD_COUNT: size("fields") < min_fields,
                    BAD_NUMBER: col("rating").isNull(),
                }
            ),
        }
    )


def _first_matching_status(conditions: dict[str, Column]) -> Column:
    status_exprs = [when(condition, status) for status, condition in conditions.items()]
    return coalesce(*status_exprs, lit(VALID))


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. Generator
    output is not inlined, and the operator stays within the same whole-stage codegen block.
    """
    return df.withColumn(name, explode(array(expr)))
