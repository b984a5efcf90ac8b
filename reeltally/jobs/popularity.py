"""Count the users whose top pick is each title, and group titles by like count."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.result import JobResult
from reeltally.operators.likes import (
    group_titles_by_count,
    paginate_buckets,
    count_likes,
    concat_titles,
)
from reeltally.sources.formats import (
    select_valid_rows,
    parse_named_picks,
    parse_title_counts,
)
from reeltally.sources.lines import read_lines
from reeltally.sources.sinks import validate_output_paths, read_tsv, write_tsv

COUNT_COLUMNS = ("title", "like_count")


def count_title_likes(
    spark: SparkSession, named_picks_path: str, output_path: str
) -> JobResult:
    """Write the number of named picks per title, sorted by title."""
    validate_output_paths(spark, [named_picks_path], [output_path])
    named_picks_df = select_valid_rows(
        parse_named_picks(read_lines(spark, named_picks_path)), "movie_name"
    )
    write_tsv(
        count_likes(named_picks_df),
        output_path,
        COUNT_COLUMNS,
        order=["title"],
        replace=True,
    )
    return JobResult(read_tsv(spark, output_path, "title string, like_count bigint"))


def group_titles(
    spark: SparkSession,
    counts_path: str,
    output_path: str,
    *,
    titles_per_line: int | None = None,
    count_type: str = "int",
) -> JobResult:
    """Read saved count files and write one line per like count, listing all its titles.

    Lines whose count does not fit ``count_type`` are skipped. If ``titles_per_line`` is set,
    buckets with more titles than that are split across multiple lines.
    """
    validate_output_paths(spark, [counts_path], [output_path])
    parsed_df = parse_title_counts(read_lines(spark, counts_path), count_type)
    return _write_buckets(
        select_valid_rows(parsed_df, *COUNT_COLUMNS), output_path, titles_per_line
    )


def rank_popularity(
    spark: SparkSession,
    named_picks_path: str,
    counts_path: str,
    output_path: str,
    *,
    titles_per_line: int | None = None,
) -> JobResult:
    """Count likes per title, save the counts, then group titles by like count."""
    validate_output_paths(spark, [named_picks_path], [counts_path, output_path])
    counts_df = count_title_likes(spark, named_picks_path, counts_path).rows
    return _write_buckets(counts_df, output_path, titles_per_line)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucket output directory into ``like_count`` and ``titles`` columns."""
    return read_tsv(spark, path, "like_count bigint, titles string")


def _write_buckets(
    counts_df: DataFrame, path: str, titles_per_line: int | None
) -> JobResult:
    if titles_per_line is None:
        buckets_df = group_titles_by_count(counts_df)
        sort_columns = ["like_count"]
    else:
        buckets_df = paginate_buckets(counts_df, titles_per_line)
        sort_columns = ["like_count", "page"]
    write_tsv(
        concat_titles(buckets_df),
        path,
        ["like_count", "titles"],
        sort_columns,
        replace=True,
    )
    return JobResult(read_buckets(counts_df.sparkSession, path))
