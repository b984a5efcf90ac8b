"""Exact co-occurrence counts: the number of users whose basket contains both movies of a pair.

A self-join on the user would shuffle one row per pair and send a large basket to a single task.
Instead, pairs are aggregated in the task that generates them and filtered before the next shuffle:

* Movies whose audience is too small to reach the threshold are filtered out first.
* Each pair is keyed by its less popular movie, the *anchor*. For each movie, a basket emits a
  *stripe*: an array of the basket's more popular movies. The most popular movie therefore has no
  stripes.
* Stripes dominate shuffle volume, so movies are encoded as 32-bit indexes, and low-cardinality
  scores are dictionary-encoded as one byte each.
* Large baskets are split into tiles and large audiences into shards, so that no array, group or
  task grows with a hot user or movie key.
* Giant baskets are never exploded into pairs, however many there are. They are probed for
  candidate pairs: those found in regular baskets, and those that occur in enough giant baskets.
  To find the latter, movies that occur in the same giant baskets are counted as one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reeltally.operators.joins import (
    LookupTable,
    explode_shards,
    lookup,
    salted_join,
    shard_count,
    assign_shard,
)
from reeltally.operators.ordering import number_rows
from reeltally.scratch import materialize, materialize_with_metrics

TILE_SIZE = 512
USERS_PER_SHARD = 10_000
PAIRS_PER_TASK = 1_000_000
MAX_TASKS = 500_000

# Probing requires retaining pairs that are still below the threshold. That is only worthwhile for
# a basket above this size whose pair count is at least this fraction of the regular baskets' total.
GIANT_BASKET_SIZE = 2_048
GIANT_PAIR_SHARE = 0.25

# Scores are shuffled as one-byte codes if there are at most this many distinct values.
MAX_SCORE_CODES = 127

_PAIR = ["movie_id", "other_movie_id"]


@dataclass(frozen=True)
class PairMeasure:
    """A per-pair ``F.sum``, ``F.min`` or ``F.max`` of an expression over ``score`` and ``other_score``."""

    aggregate: Callable[..., Column]
    value: Column


def compute_audience_sizes(baskets: DataFrame) -> DataFrame:
    """Return each movie's ``audience``: the number of baskets that contain it."""
    return baskets.groupBy("movie_id").agg(count("*").alias("audience"))


def count_pairs(
    baskets: DataFrame,
    min_users: int,
    measures: Mapping[str, PairMeasure] | None = None,
) -> DataFrame:
    """Return one row per pair of movies that co-occur in at least ``min_users`` baskets.

    ``baskets`` has one row per ``user_id`` and ``movie_id``, with a ``score`` if measures are
    given, and is scanned several times. The result has ``movie_id`` and ``audience`` for the less
    popular movie, ``other_movie_id`` and ``other_audience`` for the other, ``common_users`` and the
    measures. If the audience sizes are equal, the smaller id comes first.
    """
    stripe_cols = ["movie_id", "score"] if measures else ["movie_id"]
    measures = {**_user_count_measure(), **(measures or {})}
    movies = LookupTable(
        _with_movie_index(
            compute_audience_sizes(baskets).where(col("audience") >= min_users)
        )
    )
    entries = (
        movies.join_to(baskets.select("user_id", *stripe_cols), "movie_id")
        .drop("movie_id")
        .withColumnRenamed("number", "movie_id")
    )
    layout = _Layout.measure(entries, set_aside_giants=True)
    if "score" in stripe_cols:
        layout = replace(layout, scores=_build_score_dictionary(baskets))
    if layout.giants is None:
        counts = _count_pairs_by_shard(
            entries, stripe_cols, measures, min_users, layout
        )
    else:
        counts = _count_pairs_with_large_baskets(
            materialize(entries), stripe_cols, measures, min_users, layout
        )
    counts = counts.where(col("common_users") >= min_users).drop("audience")
    for prefix in ("", "other_"):
        id_mapping = movies.rows.selectExpr(
            "number", f"movie_id AS {prefix}movie_id", f"audience AS {prefix}audience"
        )
        counts = lookup(
            counts.withColumnRenamed(f"{prefix}movie_id", "number"),
            id_mapping,
            "number",
        )
        counts = counts.drop("number")
    return counts.select(*_PAIR, "audience", "other_audience", *measures)


def _with_movie_index(movies: DataFrame) -> DataFrame:
    """Add a sequential index column, ``number``, ordered by movie id."""
    materialized, metrics = materialize_with_metrics(movies, count=count("*"))
    movie_index = col("position").cast("int" if metrics["count"] < 2**31 else "bigint")
    numbered = number_rows(materialized, [], ["movie_id"], metrics["count"])
    return numbered.select(*movies.columns, movie_index.alias("number"))


def _build_score_dictionary(baskets: DataFrame) -> Column | None:
    """Return the distinct scores as an array literal, or None if there are none or too many."""
    scores = baskets.select("score").where(col("score").isNotNull())
    distinct_scores = scores.distinct().take(MAX_SCORE_CODES + 1)
    if not 0 < len(distinct_scores) <= MAX_SCORE_CODES:
        return None
    return array(
        *(
            lit(score).cast(baskets.schema["score"].dataType)
            for (score,) in distinct_scores
        )
    )


@dataclass(frozen=True)
class _Layout:
    """Partitioning plan derived from basket sizes, plus the optional ``scores`` dictionary."""

    giants: LookupTable | None
    tile_counts: DataFrame | None
    tasks: int
    scores: Column | None = None

    @classmethod
    def measure(cls, entries: DataFrame, set_aside_giants: bool) -> "_Layout":
        size = col("size")
        sizes, metrics = materialize_with_metrics(
            entries.groupBy("user_id").agg(count("*").alias("size")),
            pairs=zeroifnull(F.sum(F.pow(size, 2) / 2)),
            largest=zeroifnull(F.max(size)),
        )
        giant_threshold = None
        estimated_pairs = metrics["pairs"]
        if set_aside_giants and metrics["largest"] > GIANT_BASKET_SIZE:
            giant_threshold, estimated_pairs = _find_large_basket_threshold(sizes)
        tile_counts = sizes.where(size > TILE_SIZE).select(
            "user_id", shard_count(size, TILE_SIZE).alias("tiles")
        )
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        return cls(
            giants=giant_threshold
            and LookupTable(sizes.where(size >= giant_threshold).select("user_id")),
            tile_counts=tile_counts if metrics["largest"] > TILE_SIZE else None,
            tasks=min(
                max(parallelism, int(estimated_pairs / PAIRS_PER_TASK)), MAX_TASKS
            ),
        )


def _find_large_basket_threshold(sizes: DataFrame) -> tuple[int | None, float]:
    """Return the minimum basket size worth probing, if any, and the estimated pair count below it."""
    size = col("size")
    size_histogram = sizes.groupBy(size > GIANT_BASKET_SIZE, floor(log2(size))).agg(
        F.min(size).alias("least"), F.sum(F.pow(size, 2) / 2).alias("pairs")
    )
    cumulative_pairs = 0.0
    for min_size, pair_count in sorted(
        size_histogram.select("least", "pairs").collect()
    ):
        if (
            min_size > GIANT_BASKET_SIZE
            and min_size**2 / 2 >= GIANT_PAIR_SHARE * cumulative_pairs
        ):
            return min_size, cumulative_pairs
        cumulative_pairs += pair_count
    return None, cumulative_pairs


def _user_count_measure() -> dict[str, PairMeasure]:
    return {"common_users": PairMeasure(F.sum, lit(1))}


def _build_stripes(
    entries: DataFrame, stripe_cols: list[str], layout: _Layout
) -> DataFrame:
    """For each entry and tile of its basket, collect the more popular entries as ``other_`` arrays."""
    if layout.tile_counts is None:
        entries = entries.withColumn("tiles", lit(1))
    else:
        entries = lookup(entries, layout.tile_counts, "user_id", "left").fillna(
            {"tiles": 1}
        )
    tiles = entries.groupBy(
        "user_id", "tiles", assign_shard("movie_id", col("tiles")).alias("tile")
    ).agg(sort_array(collect_list(struct("audience", *stripe_cols))).alias("entries"))

    array_cols = [col("entries")[name].alias(f"other_{name}") for name in stripe_cols]
    exploded = tiles.select(
        "user_id", *array_cols, posexplode("entries").alias("index", "anchor")
    )
    stripes = exploded.withColumns(
        {
            f"other_{name}": F.slice(
                f"other_{name}", col("index") + 2, F.size("other_movie_id")
            )
            for name in stripe_cols
        }
    ).drop("index")
    if layout.tile_counts is not None:
        stripes = stripes.unionByName(_build_cross_tile_stripes(tiles, stripe_cols))
    return (
        stripes.select("*", "anchor.*")
        .drop("anchor")
        .where(F.size("other_movie_id") > 0)
    )


def _build_cross_tile_stripes(tiles: DataFrame, stripe_cols: list[str]) -> DataFrame:
    """Build stripes across the tiles of a basket, using a separate join key for each tile pair."""
    replicated = tiles.where("tiles > 1").withColumn(
        "partner", explode_shards(col("tiles"))
    )
    replicated = replicated.where("partner != tile")
    partner_tiles = replicated.select(
        "user_id",
        col("partner").alias("tile"),
        col("tile").alias("partner"),
        col("entries").alias("others"),
    )
    return (
        replicated.join(partner_tiles.hint("merge"), ["user_id", "tile", "partner"])
        .select("user_id", "others", explode("entries").alias("anchor"))
        .withColumn("others", F.filter("others", lambda other: other > col("anchor")))
        .select(
            "user_id",
            "anchor",
            *(col("others")[name].alias(f"other_{name}") for name in stripe_cols),
        )
    )


def _count_pairs_by_shard(
    entries: DataFrame,
    stripe_cols: list[str],
    measures: Mapping[str, PairMeasure],
    min_users: int,
    layout: _Layout,
) -> DataFrame:
    """Aggregate pairs within each shard of an anchor's audience, then merge the partial results."""
    num_shards = shard_count("audience", USERS_PER_SHARD)
    if layout.scores is not None:
        score_code = array_position(layout.scores, col("score")).cast("tinyint")
        entries = entries.withColumn("score", score_code)
    stripes = _build_stripes(entries, stripe_cols, layout)
    repartitioned = stripes.withColumn(
        "shard", assign_shard("user_id", num_shards)
    ).repartition(layout.tasks, "movie_id", "shard")
    stripe_index = explode(sequence(lit(0), F.size("other_movie_id") - 1))
    exploded = repartitioned.withColumn("index", stripe_index).withColumns(
        {f"other_{name}": get(f"other_{name}", "index") for name in stripe_cols}
    )
    if layout.scores is not None:
        exploded = exploded.withColumns(
            {
                name: get(layout.scores, col(name) - 1)
                for name in ("score", "other_score")
            }
        )
    partial_counts = exploded.groupBy(*_PAIR, "audience", "shard").agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    return _merge_partial_counts(
        partial_counts.where((col("common_users") >= min_users) | (num_shards > 1)),
        measures,
    )


def _count_pairs_with_large_baskets(
    entries: DataFrame,
    stripe_cols: list[str],
    measures: Mapping[str, PairMeasure],
    min_users: int,
    layout: _Layout,
) -> DataFrame:
    """Count pairs in regular baskets, then add the giant baskets' contribution to each candidate."""
    giant_entries = materialize(layout.giants.join_to(entries, "user_id", "semi"))
    user_set_hash = struct(
        *(bit_xor(xxhash64("user_id", lit(seed))) for seed in (0, 1))
    )
    movies, metrics = materialize_with_metrics(
        giant_entries.groupBy("movie_id", "audience").agg(
            user_set_hash.alias("holders"), count("*").alias("giants")
        ),
        most=F.max("giants"),
    )
    regular_entries = layout.giants.join_to(entries, "user_id", "anti")
    counts = materialize(
        _count_pairs_by_shard(
            regular_entries, stripe_cols, measures, min_users - metrics["most"], layout
        )
    )
    candidates = counts.select(*_PAIR, "audience")
    if metrics["most"] >= min_users:
        frequent_movies = movies.where(col("giants") >= min_users)
        candidates = candidates.union(
            _find_large_basket_pairs(giant_entries, frequent_movies, min_users)
        ).distinct()

    anchor_entries = giant_entries.select("user_id", *stripe_cols)
    other_entries = anchor_entries.toDF(
        "user_id", *(f"other_{name}" for name in stripe_cols)
    )
    matches = lookup(
        lookup(candidates, anchor_entries, "movie_id"),
        other_entries,
        ["user_id", "other_movie_id"],
    )
    measure_cols = (measure.value.alias(name) for name, measure in measures.items())
    return _merge_partial_counts(
        counts.unionByName(matches.select(*_PAIR, "audience", *measure_cols)), measures
    )


def _find_large_basket_pairs(
    giant_entries: DataFrame, movies: DataFrame, min_users: int
) -> DataFrame:
    """Return the pairs that reach ``min_users`` in giant baskets alone.

    Movies that occur in the same giant baskets form a group (``kind``). Pairs are counted for one
    representative per group, then expanded to all members.
    """
    movie_groups = materialize(
        movies.groupBy("holders").agg(
            F.min("movie_id").alias("kind"),
            shard_count(count("*"), TILE_SIZE).alias("tiles"),
        )
    )
    representatives = materialize(
        lookup(
            giant_entries,
            movie_groups.selectExpr("kind AS movie_id"),
            "movie_id",
            "semi",
        )
    )
    layout = _Layout.measure(representatives, set_aside_giants=False)
    counts = _count_pairs_by_shard(
        representatives, ["movie_id"], _user_count_measure(), min_users, layout
    )
    frequent_pairs = materialize(
        counts.where(col("common_users") >= min_users).select(*_PAIR)
    )
    group_pairs = frequent_pairs.union(frequent_pairs.select(*reversed(_PAIR))).union(
        movie_groups.select("kind", "kind")
    )
    tiled_pairs = lookup(
        group_pairs.toDF("own_kind", "kind"), movie_groups, "kind"
    ).select("own_kind", "kind", explode_shards(col("tiles")).alias("tile"))

    entry = struct("audience", "movie_id")
    tile = assign_shard("movie_id", col("tiles"))
    members = materialize(salted_join(movies, movie_groups, "holders"))
    anchors = members.select(col("kind").alias("own_kind"), entry.alias("anchor"))
    others = members.select("kind", tile.alias("tile"), entry.alias("other"))
    return (
        salted_join(anchors, tiled_pairs, "own_kind")
        .repartition("kind", "tile")
        .join(others, ["kind", "tile"])
        .where(col("anchor") < col("other"))
        .select("anchor.movie_id", "other.movie_id", "anchor.audience")
    )


def _merge_partial_counts(
    partial_counts: DataFrame, measures: Mapping[str, PairMeasure]
) -> DataFrame:
    return partial_counts.groupBy(*_PAIR, "audience").agg(
        *(measure.aggregate(name).alias(name) for name, measure in measures.items())
    )
