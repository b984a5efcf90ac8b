"""Reports on how top picks and likes change over time. Rows with a null ``rated_at`` are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    months_between,
    unix_date,
)

from reeltally.functions.ratings import preference_sort_key
from reeltally.functions.times import utc_day, utc_month
from reeltally.operators.ordering import number_rows, with_preceding_aggregate
from reeltally.operators.picks import eligible_ratings, likes_per_movie, top_picks
from reeltally.scratch import materialize


def pick_history(ratings: DataFrame) -> DataFrame:
    """Return each user's top picks as SCD Type 2 rows; the current pick has a null ``valid_to``."""
    periods = with_preceding_aggregate(
        materialize(_find_pick_changes(ratings).drop("former_movie_id")),
        "valid_to",
        F.min,
        "valid_from",
        keys=["user_id"],
        order=desc("valid_from"),
        slice_by=-unix_date(utc_day("valid_from")),
    )
    return periods.select("user_id", "valid_from", "valid_to", "movie_id")


def like_flows(ratings: DataFrame) -> DataFrame:
    """Count the distinct users whose top pick changed directly from one movie to another."""
    return (
        _find_pick_changes(ratings)
        .where(col("former_movie_id").isNotNull())
        .groupBy("former_movie_id", "movie_id")
        .agg(count_distinct("user_id").alias("user_count"))
    )


def monthly_like_chart(ratings: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank movies by likes from each month's ratings only, including the previous month's rank."""
    like_counts = likes_per_movie(
        _compute_monthly_picks(ratings), within=["month_start"]
    )
    ranked = number_rows(like_counts, ["month_start"], [desc("like_count"), "movie_id"])
    position = col("position").cast("int")
    previous_ranks = ranked.select(
        add_months("month_start", 1).alias("month_start"),
        "movie_id",
        position.alias("previous_position"),
    )
    return (
        ranked.where(col("position") <= top_n)
        .join(previous_ranks, ["month_start", "movie_id"], "left")
        .select("month_start", position, "movie_id", "like_count", "previous_position")
    )


def like_counts_over_time(ratings: DataFrame) -> DataFrame:
    """Return each movie's cumulative like count at the end of every month it gained or lost likes.

    Both windows run over monthly aggregates, so their partition sizes do not depend on how many
    ratings a user or movie has.
    """
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    pick_changes = (
        _compute_monthly_picks(ratings)
        .withColumn("standing", F.min(preference_sort_key()).over(user_window)["item"])
        .withColumn("former", lag("standing").over(user_window))
        .where(~col("standing").eqNullSafe(col("former")))
        .unpivot("month_start", ["standing", "former"], "role", "movie_id")
        .where(col("movie_id").isNotNull())
    )
    deltas = pick_changes.groupBy("movie_id", "month_start").agg(
        count_if(col("role") == "standing").alias("gained"),
        count_if(col("role") == "former").alias("lost"),
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month_start")
    return deltas.withColumn(
        "like_count", F.sum(col("gained") - col("lost")).over(movie_window)
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping users by the month of their first rating.

    Any row with a non-null user, movie and timestamp counts as activity. Each user's set of months
    is bounded by the date range and is partially aggregated before the shuffle.
    """
    cohort_activity = (
        ratings.dropna(subset=["user_id", "movie_id", "rated_at"])
        .groupBy("user_id")
        .agg(collect_set(utc_month("rated_at")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def _find_pick_changes(ratings: DataFrame) -> DataFrame:
    """Return the timestamps at which each user's top pick is first set or changes movie.

    The running aggregate is partitioned by day to avoid skew from highly active users.
    """
    best_per_timestamp = (
        eligible_ratings(_filter_timestamped(ratings))
        .groupBy("user_id", col("rated_at").alias("valid_from"))
        .agg(F.min(preference_sort_key()).alias("best"))
    )
    with_prior_best = with_preceding_aggregate(
        best_per_timestamp,
        "held",
        F.min,
        "best",
        keys=["user_id"],
        order=asc("valid_from"),
        slice_by=utc_day("valid_from"),
    )
    best, prior_best = col("best"), col("held")
    return with_prior_best.where(
        prior_best.isNull()
        | ((best < prior_best) & (best["item"] != prior_best["item"]))
    ).select(
        "user_id",
        "valid_from",
        prior_best["item"].alias("former_movie_id"),
        best["item"].alias("movie_id"),
    )


def _filter_timestamped(ratings: DataFrame) -> DataFrame:
    return ratings.where(col("rated_at").isNotNull())


def _compute_monthly_picks(ratings: DataFrame) -> DataFrame:
    by_month = _filter_timestamped(ratings).withColumn(
        "month_start", utc_month("rated_at")
    )
    return top_picks(by_month, within=["month_start"])
