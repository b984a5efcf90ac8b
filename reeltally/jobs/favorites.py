"""Jobs that compute each user's favorite movie, by id and by name."""

from pyspark.sql import SparkSession

from reeltally import filesystem
from reeltally.jobs.counters import (
    compute_name_counters,
    compute_pick_counters,
    extract_picks,
    aggregate_rating_lines,
)
from reeltally.jobs.result import JobResult, collect_and_log_counters
from reeltally.operators.catalog import join_names
from reeltally.operators.picks import top_picks
from reeltally.scratch import materialize
from reeltally.sources.formats import (
    select_valid_rows,
    parse_catalog,
    parse_picks,
    parse_strict_ratings,
)
from reeltally.sources.lines import read_lines
from reeltally.sources.sinks import validate_output_paths, read_tsv, write_tsv

PICK_COLUMNS = ("user_id", "movie_id")
NAMED_PICK_COLUMNS = ("user_id", "movie_name")


def pick_strictly(
    spark: SparkSession, ratings_path: str, output_path: str
) -> JobResult:
    """Write each user's highest-rated movie id to a new directory, failing on a malformed rating.

    All input is read before the output directory is created, so a failed run leaves no output.
    """
    validate_output_paths(spark, [ratings_path], [output_path])
    if filesystem.exists(spark, output_path):
        raise FileExistsError(f"output folder {output_path} already exists")
    ratings = parse_strict_ratings(read_lines(spark, ratings_path))
    picks = materialize(top_picks(ratings).select(*PICK_COLUMNS))
    write_tsv(picks, output_path, PICK_COLUMNS, order=["user_id"])
    return JobResult(picks)


def pick_permissively(
    spark: SparkSession, ratings_path: str, output_path: str
) -> JobResult:
    """Write each user's highest-rated movie id, skipping and counting malformed lines."""
    validate_output_paths(spark, [ratings_path], [output_path])
    aggregates = materialize(aggregate_rating_lines(read_lines(spark, ratings_path)))
    picks = extract_picks(aggregates)
    write_tsv(picks, output_path, PICK_COLUMNS, order=["user_id"], replace=True)
    return JobResult(picks, collect_and_log_counters(compute_pick_counters(aggregates)))


def name_picks(
    spark: SparkSession, picks_path: str, catalog_path: str, output_path: str
) -> JobResult:
    """Join picks to the catalog and write each user's movie name, sorted by movie id."""
    validate_output_paths(spark, [picks_path, catalog_path], [output_path])
    picks = materialize(
        parse_picks(read_lines(spark, picks_path)).select(*PICK_COLUMNS, "status")
    )
    catalog = parse_catalog(read_lines(spark, catalog_path))
    named_picks = join_names(
        select_valid_rows(picks, *PICK_COLUMNS),
        select_valid_rows(catalog, "movie_id", "movie_name"),
    )
    write_tsv(
        named_picks,
        output_path,
        NAMED_PICK_COLUMNS,
        order=["movie_id", "user_id"],
        replace=True,
    )
    output_df = read_tsv(spark, output_path, "user_id string, movie_name string")
    return JobResult(
        output_df, collect_and_log_counters(compute_name_counters(picks, catalog))
    )


def name_favorites(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    picks_path: str,
    output_path: str,
) -> JobResult:
    """Write the name of each user's highest-rated movie, also saving the intermediate picks."""
    validate_output_paths(
        spark, [ratings_path, catalog_path], [picks_path, output_path]
    )
    pick_result = pick_permissively(spark, ratings_path, picks_path)
    name_result = name_picks(
        spark, filesystem.escape(picks_path), catalog_path, output_path
    )
    return JobResult(name_result.rows, pick_result.counters | name_result.counters)
