"""Co-occurrence, similarity and correlation reports for movies and users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    corr,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from reeltally.operators.components import connected_components
from reeltally.operators.joins import lookup, salted_join
from reeltally.operators.ordering import top_per_group
from reeltally.operators.pairs import PairMeasure, count_pairs
from reeltally.operators.picks import (
    get_rated_movies,
    get_top_rated_movies,
    get_user_scores,
)
from reeltally.operators.set_similarity import find_similar_baskets
from reeltally.scratch import materialize, materialize_with_metrics

_CORRELATION_DECIMALS = 9

# Below this ratio of variance to mean square, the sum-of-squares formula loses too much precision.
_MIN_STABLE_VARIANCE = 1e-4

_PAIR_COLUMNS = ["movie_id", "other_movie_id"]


def co_favorite_pairs(ratings: DataFrame, min_users: int = 2) -> DataFrame:
    """Return movie pairs that tie for the highest rating of at least ``min_users`` users."""
    pairs = count_pairs(
        materialize(get_top_rated_movies(ratings).drop("rating")), min_users
    )
    return pairs.select(
        *_ordered_pair_columns(), col("common_users").alias("user_count")
    )


def similar_movies(
    ratings: DataFrame, top_n: int = 10, min_users: int = 3
) -> DataFrame:
    """Return each movie's nearest neighbors by Jaccard similarity of their audiences."""
    overlaps = _compute_audience_similarity(
        materialize(get_rated_movies(ratings)), min_users
    )
    forward = struct("movie_id", "other_movie_id")
    backward = struct(
        col("other_movie_id").alias("movie_id"), col("movie_id").alias("other_movie_id")
    )
    directed = overlaps.select(
        inline(array(forward, backward)), "common_users", "similarity"
    )
    nearest = top_per_group(
        directed, ["movie_id"], [desc("similarity"), "other_movie_id"], top_n
    )
    return nearest.select(
        "movie_id", "position", "other_movie_id", "common_users", "similarity"
    )


def movie_audience_groups(
    ratings: DataFrame, min_users: int = 3, min_similarity: float = 0.1
) -> DataFrame:
    """Group movies into connected components by audience similarity, labeled by smallest id."""
    baskets = materialize(get_rated_movies(ratings))
    edges = _compute_audience_similarity(baskets, min_users).where(
        col("similarity") >= min_similarity
    )
    components = materialize(
        connected_components(edges.select("movie_id", "other_movie_id"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = lookup(components, groups, "component").withColumnRenamed(
        "node", "movie_id"
    )
    return (
        baskets.select("movie_id")
        .distinct()
        .join(members, "movie_id", "left")
        .select(
            "movie_id",
            coalesce("group_id", "movie_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def movie_rating_correlations(ratings: DataFrame, min_users: int = 10) -> DataFrame:
    """Compute preference counts and Pearson correlation for pairs with enough common raters."""
    x, y = col("score"), col("other_score")
    sum_terms = {
        "wins": (x > y).cast("int"),
        "losses": (x < y).cast("int"),
        "x": x,
        "y": y,
        "xx": x * x,
        "yy": y * y,
        "xy": x * y,
    }
    measures = {name: PairMeasure(F.sum, value) for name, value in sum_terms.items()}
    # Track min and max because floating-point sums cannot distinguish zero from near-zero variance.
    for name in ("x", "y"):
        measures[f"min_{name}"] = PairMeasure(F.min, sum_terms[name])
        measures[f"max_{name}"] = PairMeasure(F.max, sum_terms[name])

    def comoment(first: str, second: str) -> Column:
        return col("common_users") * col(first + second) - col(first) * col(second)

    def loses_precision(name: str) -> Column:
        return comoment(name, name) < _MIN_STABLE_VARIANCE * col("common_users") * col(
            2 * name
        )

    scores = materialize(get_user_scores(ratings))
    both_vary = (col("min_x") < col("max_x")) & (col("min_y") < col("max_y"))
    is_unstable = both_vary & (loses_precision("x") | loses_precision("y"))
    pairs, metrics = materialize_with_metrics(
        count_pairs(scores, min_users, measures), delicate=count_if(is_unstable)
    )
    pearson = try_divide(
        comoment("x", "y"), sqrt(comoment("x", "x") * comoment("y", "y"))
    )
    if metrics["delicate"]:
        pairs = pairs.join(
            _compute_centered_correlations(pairs.where(is_unstable), scores),
            _PAIR_COLUMNS,
            "left",
        )
        pearson = coalesce("centered", pearson)
    in_id_order = col("movie_id") < col("other_movie_id")
    return pairs.select(
        *_ordered_pair_columns(),
        "common_users",
        when(in_id_order, col("wins")).otherwise(col("losses")).alias("prefer_a"),
        when(in_id_order, col("losses")).otherwise(col("wins")).alias("prefer_b"),
        when(both_vary, F.round(pearson, _CORRELATION_DECIMALS)).alias("correlation"),
    )


def similar_users(
    ratings: DataFrame, min_similarity: float = 0.5, min_movies: int = 5
) -> DataFrame:
    """Return pairs of users with similar sets of rated movies, and their Jaccard similarity."""
    return find_similar_baskets(
        materialize(get_rated_movies(ratings)), min_similarity, min_movies
    )


def _compute_centered_correlations(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Recompute correlations of low-variance pairs, subtracting the minimum score for stability."""
    raters = salted_join(
        scores, pairs.select(*_PAIR_COLUMNS, "min_x", "min_y"), "movie_id"
    )
    other_scores = scores.withColumnsRenamed(
        {"movie_id": "other_movie_id", "score": "other_score"}
    )
    centered_corr = corr(col("score") - col("min_x"), col("other_score") - col("min_y"))
    common_raters = lookup(raters, other_scores, ["user_id", "other_movie_id"])
    return common_raters.groupBy(*_PAIR_COLUMNS).agg(centered_corr.alias("centered"))


def _compute_audience_similarity(baskets: DataFrame, min_users: int) -> DataFrame:
    intersection_size = col("common_users")
    union_size = col("audience") + col("other_audience") - intersection_size
    return count_pairs(baskets, min_users).withColumn(
        "similarity", intersection_size / union_size
    )


def _ordered_pair_columns() -> list[Column]:
    return [
        least("movie_id", "other_movie_id").alias("movie_a"),
        greatest("movie_id", "other_movie_id").alias("movie_b"),
    ]
