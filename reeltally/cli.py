"""Command-line interface. Exits with 0 on success, 1 if a job fails and 2 on a usage error."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from reeltally.incremental.catalog import open_catalog_table, upsert_catalog_files
from reeltally.incremental.likes import LikeCountStore
from reeltally.incremental.picks import merge_picks, open_pick_table
from reeltally.incremental.ratings import open_current_rating_table, upsert_ratings
from reeltally.jobs import audit, chain, favorites, ingest, popularity
from reeltally.jobs.result import JobResult
from reeltally.plans.index import all_queries
from reeltally.session import open_session
from reeltally.sources.lines import read_lines
from reeltally.sources.sinks import validate_output_paths, write_table
from reeltally.sources.stored import open_table
from reeltally.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from reeltally.streaming.daily import DailyRatingTracker
from reeltally.streaming.feeds import FILES_PER_BATCH
from reeltally.streaming.ingest import RatingDeduplicator, RatingLoader
from reeltally.streaming.job import StreamJob
from reeltally.streaming.picks import PickNameEnricher, TopPickTracker
from reeltally.streaming.popularity import BucketTracker, LikeCounter
from reeltally.streaming.sessions import SessionTracker
from reeltally.streaming.trending import TrendingChart

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "load-ratings": RatingLoader,
    "dedupe-ratings": RatingDeduplicator,
    "top-picks": TopPickTracker,
    "name-picks": PickNameEnricher,
    "like-counts": LikeCounter,
    "buckets": BucketTracker,
    "daily-ratings": DailyRatingTracker,
    "trending": TrendingChart,
    "sessions": SessionTracker,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its counters as ``stage<TAB>counter<TAB>n``."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    paths = [value for name, value in options.items() if name.endswith("_path")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    try:
        result = handler(open_session(inputs=paths), **options)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"reeltally: {error}", file=sys.stderr)
        return 1
    if isinstance(result, JobResult):
        for (stage, counter), total in result.counters.items():
            print(stage, counter, total, sep="\t")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Movie rating jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, **choice_args: Iterable[str]
    ) -> argparse.ArgumentParser:
        """Add a subcommand with at most one choice argument, followed by path arguments."""
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=handler)
        for arg, choices in choice_args.items():
            subparser.add_argument(
                arg, choices=choices, metavar=arg.upper(), help="one of %(choices)s"
            )
        for path_arg in path_args:
            subparser.add_argument(f"{path_arg}_path", metavar=path_arg.upper())
        return subparser

    add_command("pick-strict", favorites.pick_strictly, "ratings", "output")
    add_command("pick", favorites.pick_permissively, "ratings", "output")
    add_command("name-picks", favorites.name_picks, "picks", "catalog", "output")
    add_command(
        "name-favorites",
        favorites.name_favorites,
        "ratings",
        "catalog",
        "picks",
        "output",
    )
    add_command("count-likes", popularity.count_title_likes, "named_picks", "output")
    group_parser = add_command(
        "group-titles", popularity.group_titles, "counts", "output"
    )
    group_parser.add_argument("--count-type", choices=["int", "bigint"], default="int")
    popularity_parser = add_command(
        "popularity", popularity.rank_popularity, "named_picks", "counts", "output"
    )
    chain_parser = add_command("chain", chain.run_chain, "ratings", "catalog", "output")
    for bucket_parser in (group_parser, popularity_parser, chain_parser):
        bucket_parser.add_argument("--titles-per-line", type=int, metavar="N")
    chain_parser.add_argument(
        "--resume-from",
        choices=chain.STAGE_FOLDERS,
        help="trust this folder, whatever made it",
    )

    add_command("load-ratings", ingest.load_ratings, "ratings", "table", "quarantine")
    add_command(
        "load-catalog", ingest.load_clean_catalog, "catalog", "table", "quarantine"
    )
    add_command("load-catalog-names", ingest.load_catalog_names, "catalog", "table")
    add_command("check-strict", _check_strict, "ratings", "output")
    add_command("compare-readers", _compare_readers, "ratings", "output")
    add_command(
        "list-rejected", _list_rejected, "input", "output", source=audit.PARSERS
    )

    query_parser = add_command(
        "query", _run_query, "data", "output", query=all_queries()
    )
    query_parser.add_argument(
        "--keep-in",
        metavar="FOLDER",
        help="where to keep the query's model, centers or sketches",
    )
    add_command(
        "merge", _merge, "load", "table", kind=["picks", "ratings", "likes", "catalog"]
    )
    add_command("export", _export, "table", "output")
    stream_parser = add_command(
        "stream", _run_stream, "source", "output", job=STREAM_JOBS
    )
    stream_parser.add_argument(
        "--catalog",
        help="catalog files for name-picks; the typed movies table for like-counts",
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    return parser


def _check_strict(spark: SparkSession, ratings_path: str, output_path: str) -> None:
    """Write a table showing whether and where each rating file would fail the strict job."""
    validate_output_paths(spark, [ratings_path], [output_path])
    write_table(
        audit.strict_file_check(read_lines(spark, ratings_path, offsets=True)),
        output_path,
    )


def _compare_readers(spark: SparkSession, ratings_path: str, output_path: str) -> None:
    """Write a table of the users whose strict and permissive picks differ."""
    validate_output_paths(spark, [ratings_path], [output_path])
    write_table(
        audit.reader_disagreements(read_lines(spark, ratings_path)), output_path
    )


def _list_rejected(
    spark: SparkSession, source: str, input_path: str, output_path: str
) -> None:
    """Write a table of the malformed lines in one input format, with offsets and reasons."""
    validate_output_paths(spark, [input_path], [output_path])
    lines = read_lines(spark, input_path, offsets=True)
    write_table(audit.rejected_lines({source: lines}), output_path)


def _merge(spark: SparkSession, kind: str, load_path: str, table_path: str) -> None:
    """Merge typed ratings or catalog files into a stored table, creating it on the first load."""
    validate_output_paths(spark, [load_path], [table_path])
    if kind == "catalog":
        lines = read_lines(spark, load_path, offsets=True)
        upsert_catalog_files(open_catalog_table(spark, table_path), lines)
        return
    new_ratings = spark.read.schema(RATING_SCHEMA).parquet(load_path)
    if kind == "picks":
        merge_picks(open_pick_table(spark, table_path), new_ratings)
    elif kind == "ratings":
        upsert_ratings(open_current_rating_table(spark, table_path), new_ratings)
    else:
        LikeCountStore(spark, table_path).apply(new_ratings)


def _run_stream(
    spark: SparkSession,
    job: str,
    source_path: str,
    output_path: str,
    catalog: str | None,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Start or resume a streaming job; without --every, process the available data and stop."""
    validate_output_paths(spark, [source_path], [output_path])
    job_class = STREAM_JOBS[job]
    static_inputs = []
    if job_class in (PickNameEnricher, LikeCounter) and not catalog:
        raise ValueError(f"the {job} stream needs --catalog")
    if job_class is PickNameEnricher:
        static_inputs.append(read_lines(spark, catalog))
    elif job_class is LikeCounter:
        static_inputs.append(spark.read.schema(MOVIE_SCHEMA).parquet(catalog))
    stream_job = job_class(spark, output_path, *static_inputs)
    stream_job.start(source_path, every, files_per_batch).awaitTermination()


def _export(spark: SparkSession, table_path: str, output_path: str) -> None:
    """Export the current snapshot of a table maintained by merge or stream as plain Parquet."""
    validate_output_paths(spark, [table_path], [output_path])
    write_table(open_table(spark, table_path).read(), output_path)


def _run_query(
    spark: SparkSession,
    query: str,
    data_path: str,
    output_path: str,
    keep_in: str | None,
) -> None:
    """Run a named query on a data directory and write the result as a Parquet table."""
    query_fn = all_queries()[query]
    query_kwargs = {"keep_in": keep_in} if keep_in else {}
    if query_kwargs and "keep_in" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"the {query} query makes nothing to keep")
    validate_output_paths(spark, [data_path], [output_path, *query_kwargs.values()])
    write_table(query_fn(spark, data_path, **query_kwargs), output_path)
