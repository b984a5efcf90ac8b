"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Use ``LookupTable`` and ``salted_join`` on rows scanned directly from a table, where a second pass
to detect hot keys is cheap. Use ``lookup`` in the middle of a query plan, where that pass would
recompute all upstream work.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from reeltally.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20

# A key is hot if it has more than ROWS_PER_SHARD rows. Capping the salted keys and their shards
# bounds the hot-key list and the replication of the other side. Spark splits any remaining skew.
ROWS_PER_SHARD = 100_000
MAX_HOT_KEYS = 10_000
MAX_SHARDS = 10_000


def can_broadcast(rows: int, columns: int, string_bytes: int = 0) -> bool:
    """Return whether a table is small enough to broadcast.

    Each row is estimated at 8 bytes per column plus 16 bytes of overhead.
    """
    return rows * (8 * columns + 16) + string_bytes <= MAX_BROADCAST_BYTES


class LookupTable:
    """A materialized table of scalar columns, joined by broadcast if small and by salting if not."""

    def __init__(self, rows: DataFrame) -> None:
        string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
        string_bytes = zeroifnull(F.sum(octet_length(concat_ws("", *string_cols))))
        self.rows, metrics = materialize_with_metrics(
            rows, count=count("*"), text=string_bytes
        )
        self._is_small = can_broadcast(
            metrics["count"], len(rows.columns), metrics["text"]
        )

    def join_to(
        self, rows: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows``, which may be skewed, to this table (inner, left, semi or anti)."""
        if self._is_small:
            return rows.join(broadcast(self.rows), _as_list(on), how)
        return salted_join(rows, self.rows, on, how)


def salted_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, first counting the keys of ``rows`` to salt hot ones.

    The salt is derived from each row's input partition id, so even exact duplicates are spread
    across shards.
    """
    keys = _as_list(on)
    hot_keys, num_shards = _find_hot_keys(rows, keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_key_size = df.join(broadcast(hot_keys), keys, "left")
        return with_key_size.withColumn("_salt", salt).drop("_size")

    with_partition_id = rows.withColumn("_salt", spark_partition_id())
    salted_df = add_salt(with_partition_id, pmod("_salt", num_shards))
    replicated_df = add_salt(other, explode_shards(num_shards))
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def partition_by_key(
    rows: DataFrame, key: str, tasks: int, like: DataFrame
) -> DataFrame:
    """Repartition by ``key`` into ``tasks`` partitions, salting hot keys across several of them.

    Hot keys are detected in ``like``, a materialized table with a key distribution and row counts
    similar to those of ``rows``.
    """
    hot_keys, num_shards = _find_hot_keys(like, [key])
    return (
        rows.withColumn("_salt", spark_partition_id())
        .join(broadcast(hot_keys), key, "left")
        .select(*rows.columns, pmod("_salt", num_shards).alias("_salt"))
        .repartition(tasks, key, "_salt")
        .drop("_salt")
    )


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows``, which may be skewed, with ``other``.

    Spark broadcasts ``other`` if it is under the broadcast threshold. Otherwise, AQE splits skewed
    partitions across tasks according to their size, but only if the join does not share its
    shuffles. If it shares a partitioning with an upstream or downstream aggregate, a hot key runs
    in a single task. Recomputing the join keys before and after the join prevents that reuse.
    """
    keys = _as_list(on)

    def recompute_keys(df: DataFrame) -> DataFrame:
        return df.withColumns({key: greatest(key, key) for key in keys})

    return recompute_keys(recompute_keys(rows).join(recompute_keys(other), keys, how))


def choose_join_strategy(max_group_size: int) -> Callable[..., DataFrame]:
    """Return ``salted_join`` if the measured group size indicates a hot key, else ``lookup``."""
    return salted_join if max_group_size > ROWS_PER_SHARD else lookup


def shard_count(group_size: Column | str, shard_size: int) -> Column:
    """Return how many shards of about ``shard_size`` rows a group needs, or 1 for a null size."""
    size = col(group_size) if isinstance(group_size, str) else group_size
    return greatest(ceil(size / shard_size), lit(1)).cast("int")


def assign_shard(hash_col: str, num_shards: Column) -> Column:
    """Assign a shard by hashing ``hash_col``, so the result is stable across task retries."""
    return pmod(xxhash64(hash_col), num_shards).cast("int")


def explode_shards(num_shards: Column) -> Column:
    """Return a generator expression that emits one row per shard id."""
    return explode(sequence(lit(0), num_shards - 1))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return the hottest keys with their ``_size``, and an expression for their shard count."""
    hot_keys = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .where(col("_size") > ROWS_PER_SHARD)
        .orderBy(desc("_size"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys, least(shard_count("_size", ROWS_PER_SHARD), lit(MAX_SHARDS))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
