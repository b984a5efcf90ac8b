"""Per-movie rating statistics and rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from reeltally.operators.catalog import with_title
from reeltally.operators.joins import lookup
from reeltally.operators.ordering import top_rows, with_preceding_aggregate
from reeltally.operators.picks import (
    get_best_ratings,
    likes_per_movie,
    top_picks,
    get_user_scores,
)
from reeltally.scratch import materialize

# The cumulative sum over a movie's score histogram is partitioned into this many bins per star.
_HISTOGRAM_BINS_PER_STAR = 1_000


def movie_pick_rates(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the fraction of each movie's raters who have it as their top pick."""
    best_ratings = materialize(get_best_ratings(ratings))
    rater_counts = best_ratings.groupBy("movie_id").agg(count("*").alias("rater_count"))
    counts = rater_counts.join(
        likes_per_movie(top_picks(best_ratings)), "movie_id", "left"
    )
    return with_title(counts.fillna({"like_count": 0}), movies).select(
        "movie_id",
        "title",
        "rater_count",
        "like_count",
        (col("like_count") / col("rater_count")).alias("pick_rate"),
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and sample standard deviation of each movie's scores.

    All are derived from a score histogram, which avoids collecting a popular movie's raw scores.
    """
    score = col("score")
    frequency = col("users")
    rater_count = col("rater_count")
    histogram = materialize(
        get_user_scores(ratings)
        .groupBy("movie_id", "score")
        .agg(count("*").alias("users"))
    )
    totals = histogram.groupBy("movie_id").agg(
        F.sum(frequency).alias("rater_count"),
        (F.sum(score * frequency) / F.sum(frequency)).alias("mean_score"),
    )
    cumulative = with_preceding_aggregate(
        histogram,
        "users_below",
        F.sum,
        "users",
        keys=["movie_id"],
        order=score,
        slice_by=floor(score * _HISTOGRAM_BINS_PER_STAR),
    )

    def score_at_rank(rank: Column) -> Column:
        return F.min(when(coalesce("users_below", lit(0)) + frequency >= rank, score))

    median = (
        score_at_rank(ceil(rater_count / 2)) + score_at_rank(floor(rater_count / 2) + 1)
    ) / 2
    sum_of_squares = F.sum(frequency * F.pow(score - col("mean_score"), 2))
    return (
        lookup(cumulative, totals, "movie_id")
        .groupBy("movie_id", "rater_count")
        .agg(
            F.max("mean_score").alias("mean_score"),
            median.alias("median_score"),
            sqrt(try_divide(sum_of_squares, rater_count - 1)).alias("score_stddev"),
        )
    )


def best_rated_movies(
    ratings: DataFrame, movies: DataFrame, top_n: int = 100, prior_raters: int = 25
) -> DataFrame:
    """Rank movies by Bayesian average, adding ``prior_raters`` pseudo-ratings at the global mean."""
    totals = materialize(
        get_user_scores(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("rater_count"), F.sum("score").alias("score_sum"))
    )
    global_mean = totals.agg(F.sum("score_sum") / F.sum("rater_count")).scalar()
    weighted_scores = totals.withColumn(
        "weighted_score",
        (col("score_sum") + prior_raters * global_mean)
        / (col("rater_count") + prior_raters),
    )
    top_movies = top_rows(weighted_scores, [desc("weighted_score"), "movie_id"], top_n)
    return with_title(top_movies, movies).select(
        "position", "movie_id", "title", "rater_count", "weighted_score"
    )
