"""Like count reports. A like is a user's top pick, so each user contributes at most one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    floor,
    grouping,
    inline,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
)

from reeltally.functions.titles import release_year
from reeltally.operators.catalog import (
    extract_catalog_titles,
    explode_movie_genres,
    with_title,
)
from reeltally.operators.joins import lookup
from reeltally.operators.likes import (
    group_titles_by_count,
    concat_titles,
    likes_per_title,
)
from reeltally.operators.ordering import top_per_group, top_rows
from reeltally.operators.picks import (
    likes_per_movie,
    get_picks_for_all_users,
    top_picks,
    get_top_rated_movies,
)

# Possible outcomes for a user in the pipeline from ratings to like counts.
OUTCOMES = ("no_pick", "no_name", "no_parenthesis", "counted")


def popularity_buckets(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count likes per title and group titles by count in one plan, without intermediate files."""
    return concat_titles(group_titles_by_count(likes_per_title(ratings, movies)))


def most_liked_titles(
    ratings: DataFrame, movies: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top titles by like count, with each one's share of all likes that have a title."""
    like_counts = likes_per_title(ratings, movies)
    total_likes = like_counts.agg(F.sum("like_count")).scalar()
    return top_rows(like_counts, [desc("like_count"), "title"], top_n).select(
        "position",
        "title",
        "like_count",
        (col("like_count") / total_likes).alias("like_share"),
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most-liked movies per genre. A movie is ranked in each of its genres."""
    candidates = likes_per_movie(top_picks(ratings)).join(
        explode_movie_genres(movies), "movie_id"
    )
    top_movies = top_per_group(
        candidates, ["genre"], [desc("like_count"), "movie_id"], top_n
    )
    return with_title(top_movies, movies).select(
        "genre", "position", "movie_id", "title", "like_count"
    )


def likes_by_genre_and_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count likes and liked movies by genre and release decade, with subtotals and a grand total.

    The decade subtotals and grand total are aggregated before exploding genres, which avoids
    double-counting users without needing a distinct count.
    """
    decade = (floor(release_year("title") / 10) * 10).cast("int")
    liked_movies = with_title(likes_per_movie(top_picks(ratings)), movies).withColumn(
        "decade", decade
    )

    def roll_up_decades(
        df: DataFrame, detail_label: str, rollup_label: str
    ) -> DataFrame:
        level = when(grouping("decade") == 0, detail_label).otherwise(rollup_label)
        return df.groupingSets([["genre", "decade"], ["genre"]], "genre", "decade").agg(
            level.alias("level"),
            F.sum("like_count").alias("like_count"),
            count("*").alias("movie_count"),
        )

    by_genre = roll_up_decades(
        liked_movies.join(explode_movie_genres(movies), "movie_id", "left"),
        "genre_decade",
        "genre",
    )
    overall = roll_up_decades(
        liked_movies.withColumn("genre", lit(None).cast("string")), "decade", "total"
    )
    return by_genre.union(overall).select(
        "level", "genre", "decade", "like_count", "movie_count"
    )


def like_count_distribution(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count movies per like count, with the cumulative share of likes at or above each count."""
    catalog_movies = movies.where(col("movie_id").isNotNull()).select(
        "movie_id", lit(0)
    )
    histogram = (
        top_picks(ratings)
        .select("movie_id", lit(1).alias("likes"))
        .union(catalog_movies)
        .groupBy("movie_id")
        .agg(F.sum("likes").alias("like_count"))
        .groupBy("like_count")
        .agg(count("*").alias("movie_count"))
    )
    # An unpartitioned window is safe: n users yield fewer than sqrt(2n) + 1 distinct like counts.
    running_window = Window.orderBy(desc("like_count"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    like_sum = F.sum(col("like_count") * col("movie_count"))
    return histogram.withColumns(
        {
            "movies_at_least": F.sum("movie_count").over(running_window),
            "like_share_at_least": try_divide(
                like_sum.over(running_window), like_sum.over(full_window)
            ),
        }
    )


def tie_shared_like_counts(ratings: DataFrame) -> DataFrame:
    """Measure how sensitive each movie's like count is to the tie-breaking rule.

    ``least_likes`` is the count if the movie loses every tie, ``most_likes`` if it wins every tie,
    and ``shared_likes`` if tied movies split the like evenly.
    """
    top_rated = get_top_rated_movies(ratings)
    ties = top_rated.groupBy("user_id").agg(
        count("*").alias("tie_size"), F.min("movie_id").alias("winner")
    )
    return (
        lookup(top_rated, ties, "user_id")
        .groupBy("movie_id")
        .agg(
            count_if(col("tie_size") == 1).alias("least_likes"),
            count("*").alias("most_likes"),
            count_if(col("movie_id") == col("winner")).alias("like_count"),
            F.sum(1 / col("tie_size")).alias("shared_likes"),
        )
    )


def lost_likes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count users and distinct picked movies for each outcome in ``OUTCOMES``."""
    no_pick, no_name, no_parenthesis, counted = OUTCOMES
    outcome = (
        when(col("movie_id").isNull(), no_pick)
        .when(col("title").isNull(), no_name)
        .when(~col("title").contains(")"), no_parenthesis)
        .otherwise(counted)
    )

    def aggregate_outcome(name: str) -> Column:
        user_count = coalesce(F.sum(when(outcome == name, col("like_count"))), lit(0))
        movie_count = count(when(outcome == name, col("movie_id")))
        return struct(
            lit(name).alias("outcome"),
            user_count.alias("user_count"),
            movie_count.alias("movie_count"),
        )

    per_movie = with_title(likes_per_movie(get_picks_for_all_users(ratings)), movies)
    return per_movie.agg(array(*map(aggregate_outcome, OUTCOMES)).alias("all")).select(
        inline("all")
    )


def title_collisions(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies that share a truncated title, with per-movie and per-title like counts."""
    movie_likes = _count_titled_movie_likes(ratings, movies)
    duplicate_titles = (
        movie_likes.groupBy("title")
        .agg(count("*").alias("movies"), F.sum("like_count").alias("title_like_count"))
        .where(col("movies") > 1)
    )
    return lookup(movie_likes, duplicate_titles, "title").select(
        "movie_id", "title", "like_count", "title_like_count"
    )


def title_variants(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find titles whose likes are split by differences in case, whitespace or Unicode form.

    Returns one row per variant in the catalog, with its own ``like_count``, the most-liked variant
    as ``main_title``, and the total across variants as ``merged_like_count``.
    """
    normalized_title = trim(regexp_replace("title", r"(?U)\s+", " "))
    variants = (
        _count_titled_movie_likes(ratings, movies)
        .groupBy("title")
        .agg(F.sum("like_count").alias("like_count"))
        .withColumn("folded", collate(normalized_title, "UNICODE_CI"))
    )
    variant_groups = (
        variants.groupBy("folded")
        .agg(
            count("*").alias("spellings"),
            min_by("title", struct(-col("like_count"), "title")).alias("main_title"),
            F.sum("like_count").alias("merged_like_count"),
        )
        .where(col("spellings") > 1)
    )
    return lookup(variants, variant_groups, "folded").drop("folded", "spellings")


def _count_titled_movie_likes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    movie_likes = extract_catalog_titles(movies).join(
        likes_per_movie(top_picks(ratings)), "movie_id", "left"
    )
    return movie_likes.fillna({"like_count": 0})
