"""Operators for movie names, titles and genres, and for joining picks to the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from reeltally.functions.titles import extract_title, parse_genres
from reeltally.operators.joins import LookupTable, lookup
from reeltally.operators.ordering import number_rows
from reeltally.scratch import materialize, materialize_with_metrics

# Source tags that distinguish picks from catalog entries in a tagged union.
PICK_TAG = "U"
CATALOG_TAG = "M"


def deduplicate_movie_names(
    catalog: DataFrame, name_col: str = "movie_name"
) -> DataFrame:
    """Keep each movie's bytewise greatest non-null name, so the result is order-independent."""
    valid_df = catalog.where(col("movie_id").isNotNull() & col(name_col).isNotNull())
    return valid_df.groupBy("movie_id").agg(F.max(name_col).alias(name_col))


def count_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Return one name per movie, with its counts of catalog lines and distinct names."""
    return (
        catalog.groupBy("movie_id", "movie_name")
        .agg(count("*").alias("lines"))
        .groupBy("movie_id")
        .agg(
            F.max("movie_name").alias("movie_name"),
            F.sum("lines").alias("line_count"),
            count("*").alias("name_count"),
        )
    )


def join_names(picks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner-join ``movie_name`` onto picks, deduplicating the catalog first to avoid fan-out."""
    return LookupTable(deduplicate_movie_names(catalog)).join_to(picks, "movie_id")


def extract_titles(named_picks: DataFrame) -> DataFrame:
    """Replace ``movie_name`` with its extracted ``title``, dropping rows that have none."""
    with_title_df = named_picks.where(col("movie_name").contains(")"))
    return with_title_df.withColumn("title", extract_title(col("movie_name"))).drop(
        "movie_name"
    )


def extract_catalog_titles(movies: DataFrame) -> DataFrame:
    """Return the extracted ``title`` of each movie in the typed catalog that has one."""
    return extract_titles(
        deduplicate_movie_names(movies.withColumnRenamed("title", "movie_name"))
    )


def with_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join the full ``title`` from the typed catalog; it is null if the movie has none."""
    return lookup(df, deduplicate_movie_names(movies, "title"), "movie_id", "left")


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` and ``genre`` pairs across all rows of the typed catalog."""
    return (
        movies.where(col("movie_id").isNotNull())
        .select("movie_id", explode(parse_genres("genres")).alias("genre"))
        .distinct()
    )


def rank_genres(genres: DataFrame) -> DataFrame:
    """Assign each ``genre`` a ``position`` by descending movie count (``size``), then by name."""
    counts = genres.groupBy("genre").agg(count("*").alias("size"))
    materialized, metrics = materialize_with_metrics(counts, genres=count("*"))
    return materialize(
        number_rows(materialized, [], [desc("size"), "genre"], metrics["genres"])
    )


def tagged_union(picks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union picks and catalog rows, tagged by ``source``, with the user or name as ``payload``."""

    def tag_rows(df: DataFrame, tag: str, payload_col: str) -> DataFrame:
        return df.select(
            "movie_id", lit(tag).alias("source"), col(payload_col).alias("payload")
        )

    return tag_rows(picks, PICK_TAG, "user_id").union(
        tag_rows(catalog, CATALOG_TAG, "movie_name")
    )


def unmatched_keys(picks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the movie ids that appear in only one input.

    ``reason`` is ``missing_name`` for ids only in picks and ``unpicked`` for catalog-only ids.
    """
    key_stats = (
        tagged_union(picks, catalog)
        .groupBy("movie_id")
        .agg(
            count_if(col("source") == PICK_TAG).alias("pick_count"),
            bool_or(col("source") == CATALOG_TAG).alias("listed"),
        )
    )
    return key_stats.where(col("listed") != (col("pick_count") > 0)).select(
        "movie_id",
        when(col("listed"), "unpicked").otherwise("missing_name").alias("reason"),
        "pick_count",
    )
