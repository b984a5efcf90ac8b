"""Pre-partition rows so iterative jobs can join them with new values without reshuffling them."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, zeroifnull

from reeltally.operators.joins import (
    can_broadcast,
    explode_shards,
    lookup,
    shard_count,
    assign_shard,
)
from reeltally.scratch import materialize, materialize_with_metrics

ROWS_PER_SHARD = 50_000
ROWS_PER_PARTITION = 2_000_000
MAX_PARTITIONS = 500_000


@dataclass(frozen=True)
class PartitionedRows:
    """Rows prepared for repeated joins on one key.

    ``sizes`` holds each key's row count in ``size``. ``join`` joins ``rows`` to a DataFrame that
    has one row per key.
    """

    rows: DataFrame
    sizes: DataFrame
    key_count: int
    mean_size: float
    join: Callable[[DataFrame], DataFrame]


@contextmanager
def pin(
    rows: DataFrame, key: str, spread_by: str, width: int | None = None
) -> Iterator[PartitionedRows]:
    """Prepare rows for repeated joins on ``key``.

    If ``width``, the number of values per key, is given and there are few enough keys, the values
    are broadcast. Otherwise the rows are shuffled once and cached, and hot keys are salted: their
    rows are sharded by ``spread_by`` and their values replicated to each shard. Partitions lost
    with an executor are recomputed from ``rows``, which should therefore be materialized.
    """
    size = col("size")
    sizes, metrics = materialize_with_metrics(
        rows.groupBy(key).agg(count("*").alias("size")),
        keys=count("*"),
        total=zeroifnull(F.sum(size)),
        hot=count_if(size > ROWS_PER_SHARD),
    )
    make_partitioned_rows = partial(
        PartitionedRows,
        sizes=sizes,
        key_count=metrics["keys"],
        mean_size=metrics["total"] / max(metrics["keys"], 1),
    )
    if width and can_broadcast(metrics["keys"], columns=width + 1):
        yield make_partitioned_rows(
            rows, join=lambda values: rows.join(broadcast(values), key)
        )
        return

    hot_key_sizes = sizes.where(size > ROWS_PER_SHARD).withColumnRenamed(
        "size", "_size"
    )
    hot_keys = materialize(hot_key_sizes) if metrics["hot"] else None
    join_keys = [key] if hot_keys is None else [key, f"{key}_shard"]
    num_shards = shard_count("_size", ROWS_PER_SHARD)

    def add_salt(df: DataFrame, shard: Column) -> DataFrame:
        if hot_keys is None:
            return df
        return (
            lookup(df, hot_keys, key, "left")
            .withColumn(join_keys[1], shard)
            .drop("_size")
        )

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(num_cores, metrics["total"] // ROWS_PER_PARTITION), MAX_PARTITIONS
    )
    cached = (
        add_salt(rows, assign_shard(spread_by, num_shards))
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(values: DataFrame) -> DataFrame:
        return cached.join(
            add_salt(values, explode_shards(num_shards)).hint("merge"), join_keys
        )

    try:
        # Populate the cache now; Spark's planner only uses its partitioning once it is populated.
        cached.count()
        yield make_partitioned_rows(cached, join=join)
    finally:
        cached.unpersist()


@dataclass(frozen=True)
class RatingMatrix:
    """Sparse user-movie matrix, prepared for repeated joins by user and by movie."""

    by_user: PartitionedRows
    by_movie: PartitionedRows

    def through_users(
        self,
        movies: DataFrame,
        user_aggs: Mapping[str, Column],
        movie_aggs: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate movie values per user, then aggregate those results per movie."""
        users = (
            self.by_movie.join(movies)
            .groupBy("user_id")
            .agg(*_alias_columns(user_aggs))
        )
        return (
            self.by_user.join(users)
            .groupBy("movie_id")
            .agg(*_alias_columns(movie_aggs))
        )


@contextmanager
def rating_matrix(entries: DataFrame, width: int = 1) -> Iterator[RatingMatrix]:
    """Build a ``RatingMatrix`` from one row per ``user_id`` and ``movie_id``.

    ``width`` is the number of values per movie that will be joined to the matrix.
    """
    with (
        pin(entries, "user_id", spread_by="movie_id") as by_user,
        pin(by_user.rows, "movie_id", spread_by="user_id", width=width) as by_movie,
    ):
        yield RatingMatrix(by_user, by_movie)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
