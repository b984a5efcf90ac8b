"""Data quality checks on ingested ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_date,
    when,
)

from reeltally.functions.ratings import (
    MAX_SCORE,
    MIN_SCORE,
    RATING_KEY_COLUMNS,
    top_rated_movie,
)
from reeltally.functions.times import (
    ALLOWED_DELAY,
    load_delay,
    to_microseconds,
    utc_day,
)
from reeltally.operators.joins import LookupTable
from reeltally.operators.picks import eligible_ratings, get_user_scores


def daily_load_audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count incomplete, out-of-range, unknown-movie, late and duplicate rows per load day.

    Rows are pre-aggregated by day and movie before the catalog join. A day's duplicate count is its
    row count minus the distinct ratings first loaded that day, which avoids ranking duplicates.
    """
    flags = {
        "row_count": lit(True),
        "incomplete_rows": greatest(
            *(col(name).isNull() for name in RATING_KEY_COLUMNS)
        ),
        "off_scale_rows": ~col("rating").between(MIN_SCORE, MAX_SCORE),
        "unknown_movie_rows": col("movie_id").isNotNull(),
        "late_rows": load_delay() > to_microseconds(ALLOWED_DELAY),
    }
    per_movie = ratings.groupBy(utc_day("loaded_at").alias("load_day"), "movie_id").agg(
        *(count_if(flag).alias(name) for name, flag in flags.items())
    )
    catalog_ids = movies.select("movie_id", lit(True).alias("listed")).distinct()
    unmatched_count = when(col("listed"), 0).otherwise(col("unknown_movie_rows"))
    daily_counts = (
        per_movie.join(catalog_ids, "movie_id", "left")
        .withColumn("unknown_movie_rows", unmatched_count)
        .groupBy("load_day")
        .agg(*(F.sum(name).alias(name) for name in flags))
    )
    first_seen_counts = (
        ratings.groupBy(*RATING_KEY_COLUMNS)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(utc_day("loaded_at").alias("load_day"))
        .agg(count("*").alias("originals"))
    )
    return (
        daily_counts.join(first_seen_counts, "load_day", "left")
        .withColumn("repeated_rows", col("row_count") - coalesce("originals", lit(0)))
        .drop("originals")
    )


def rating_bursts(
    ratings: DataFrame, min_raters: int = 10, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find days when a movie's rater count exceeds ``factor`` times its trailing daily average."""
    timestamped = ratings.where(col("rated_at").isNotNull())
    daily_stats = (
        get_user_scores(
            timestamped.withColumn("rating_day", utc_day("rated_at")),
            within=["rating_day"],
        )
        .groupBy("movie_id", "rating_day")
        .agg(count("*").alias("rater_count"), avg("score").alias("mean_score"))
    )
    trailing_window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("rating_day"))
        .rangeBetween(-prior_days, -1)
    )
    rater_count = col("rater_count")
    return (
        daily_stats.withColumn(
            "prior_raters", coalesce(F.sum(rater_count).over(trailing_window), lit(0))
        )
        .where(
            (rater_count >= min_raters)
            & (prior_days * rater_count > factor * col("prior_raters"))
        )
        .select("movie_id", "rating_day", "rater_count", "prior_raters", "mean_score")
    )


def likes_without_bursts(ratings: DataFrame) -> DataFrame:
    """Return movies whose like count changes when ratings made during bursts are excluded.

    ``calm_like_count`` is the adjusted count, with affected users falling back to their next-best movie.
    """
    bursts = rating_bursts(ratings).select(
        "movie_id", "rating_day", lit(True).alias("in_burst")
    )
    eligible = eligible_ratings(ratings).withColumn("rating_day", utc_day("rated_at"))
    user_picks = (
        LookupTable(bursts)
        .join_to(eligible, ["movie_id", "rating_day"], "left")
        .groupBy("user_id")
        .agg(
            top_rated_movie(lit(True)).alias("actual"),
            top_rated_movie(col("in_burst").isNull()).alias("calm"),
        )
    )
    return (
        user_picks.unpivot([], ["actual", "calm"], "pick", "movie_id")
        .where(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            count_if(col("pick") == "actual").alias("like_count"),
            count_if(col("pick") == "calm").alias("calm_like_count"),
        )
        .where(col("like_count") != col("calm_like_count"))
    )
