"""Count likes per title and group titles into buckets by like count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    sort_array,
    spark_partition_id,
    struct,
)

from reeltally.operators.catalog import extract_catalog_titles, extract_titles
from reeltally.operators.ordering import number_rows, partition_by_range
from reeltally.operators.picks import likes_per_movie, top_picks


def count_likes(named_picks: DataFrame) -> DataFrame:
    """Return the ``like_count`` per extracted title.

    Rows are not deduplicated, and movies that share a title are counted together.
    """
    return (
        extract_titles(named_picks).groupBy("title").agg(count("*").alias("like_count"))
    )


def likes_per_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``like_count`` per extracted title from the typed tables.

    Picks are pre-aggregated per movie, so the catalog join has one row per join key.
    """
    return (
        likes_per_movie(top_picks(ratings))
        .join(extract_catalog_titles(movies), "movie_id")
        .groupBy("title")
        .agg(F.sum("like_count").alias("like_count"))
    )


def group_titles_by_count(title_counts: DataFrame) -> DataFrame:
    """Return one row per ``like_count``, with its ``titles`` in an ascending array.

    The data is heavily skewed: about half of a catalog shares one count. Titles are therefore
    range-partitioned and sorted in parallel, and the final aggregation only concatenates the sorted
    runs. A bucket over Spark's 2 GB row limit fails the job; ``paginate_buckets`` avoids this.
    """
    sorted_runs = (
        partition_by_range(
            title_counts.select("like_count", "title"), ["like_count", "title"]
        )
        .withColumn("run", spark_partition_id())
        .groupBy("like_count", "run")
        .agg(sort_array(collect_list("title")).alias("titles"))
    )
    run_array = sort_array(collect_list(struct("run", "titles")))
    return sorted_runs.groupBy("like_count").agg(
        flatten(run_array["titles"]).alias("titles")
    )


def paginate_buckets(title_counts: DataFrame, page_size: int) -> DataFrame:
    """Split each bucket into numbered pages of at most ``page_size`` ascending ``titles``."""
    if page_size < 1:
        raise ValueError(f"a page must hold at least one title, not {page_size}")
    numbered = number_rows(
        title_counts.select("like_count", "title"), ["like_count"], ["title"]
    )
    page = ceil(col("position") / page_size).alias("page")
    return numbered.groupBy("like_count", page).agg(
        sort_array(collect_list("title")).alias("titles")
    )


def concat_titles(buckets: DataFrame) -> DataFrame:
    """Concatenate the ``titles`` array of each bucket or page into a space-separated string."""
    return buckets.withColumn("titles", concat_ws(" ", "titles"))
