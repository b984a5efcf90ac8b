"""Count-based movie recommendations. A movie's fans are the users who have it as their top pick."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from reeltally.operators.joins import LookupTable
from reeltally.operators.ordering import top_per_group
from reeltally.operators.picks import (
    get_highly_rated_movies,
    likes_per_movie,
    top_picks,
)
from reeltally.operators.unseen import get_top_unseen


def fans_also_like(ratings: DataFrame, top_n: int = 5) -> DataFrame:
    """For each picked movie, return the other movies most often rated highly by its fans."""
    fan_lookup = _build_fan_lookup(ratings)
    order = [desc("fan_count"), "movie_id"]
    top_movies = top_per_group(
        _count_fan_favorites(ratings, fan_lookup), ["pick_movie_id"], order, top_n
    )
    fan_totals = fan_lookup.rows.groupBy("pick_movie_id").agg(
        count("*").alias("all_fans")
    )
    return top_movies.join(fan_totals, "pick_movie_id").select(
        col("pick_movie_id").alias("movie_id"),
        "position",
        col("movie_id").alias("other_movie_id"),
        "fan_count",
        (col("fan_count") / col("all_fans")).alias("fan_share"),
    )


def recommend_unseen_popular(ratings: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend to each user the most-liked movies for which they have no row in ``ratings``."""
    global_list_id = lit(0).alias("list_id")
    candidates = likes_per_movie(top_picks(ratings)).select(global_list_id, "*")
    seen = ratings.where(col("user_id").isNotNull()).select(
        "user_id", global_list_id, "movie_id"
    )
    return get_top_unseen(
        seen, candidates, [desc("like_count"), "movie_id"], top_n
    ).drop("list_id")


def recommend_from_fellow_fans(ratings: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend the unseen movies most often rated highly by users with the same top pick."""
    fan_lookup = _build_fan_lookup(ratings)
    column_mapping = {"pick_movie_id": "list_id"}
    candidates = _count_fan_favorites(ratings, fan_lookup).withColumnsRenamed(
        column_mapping
    )
    rated_movies = ratings.select("user_id", "movie_id")
    seen = fan_lookup.join_to(rated_movies, "user_id").withColumnsRenamed(
        column_mapping
    )
    return get_top_unseen(
        seen, candidates, [desc("fan_count"), "movie_id"], top_n
    ).select(
        "user_id",
        "position",
        col("list_id").alias("pick_movie_id"),
        "movie_id",
        "fan_count",
    )


def _build_fan_lookup(ratings: DataFrame) -> LookupTable:
    picks = top_picks(ratings)
    return LookupTable(picks.select("user_id", col("movie_id").alias("pick_movie_id")))


def _count_fan_favorites(ratings: DataFrame, fan_lookup: LookupTable) -> DataFrame:
    """Count the fans of each picked movie who rate each other movie highly."""
    return (
        fan_lookup.join_to(get_highly_rated_movies(ratings), "user_id")
        .where(col("movie_id") != col("pick_movie_id"))
        .groupBy("pick_movie_id", "movie_id")
        .agg(count("*").alias("fan_count"))
    )
