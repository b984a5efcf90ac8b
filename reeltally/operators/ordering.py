"""Sorting, ranking and running aggregates over groups that may not fit in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from reeltally.operators.joins import lookup
from reeltally.scratch import materialize

Order = Sequence[Column | str]

SMALL_GROUP = 50_000

# Merge function for the partial results of each running aggregate. Null means "no rows".
_COMBINE: dict[Callable[..., Column], Callable[[Column, Column], Column]] = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


def partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows by ``order``.

    The input partition id breaks ties, so a large number of equal rows is still spread across
    several partitions.
    """
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.repartitionByRange(*order, "_origin").drop("_origin")


def sort_across_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort globally by range-partitioning and then sorting within each partition."""
    return partition_by_range(df, order).sortWithinPartitions(*order)


def top_rows(df: DataFrame, order: Order, size: int) -> DataFrame:
    """Return the top ``size`` rows with a 1-based ``position``.

    Each task emits only its local top rows.
    """
    top_df = df.orderBy(*order).limit(size)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, size: int, name: str = "position"
) -> DataFrame:
    """Return the top ``size`` rows per group, with their 1-based position in column ``name``.

    For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit before the shuffle, so a skewed group shuffles at most ``size`` rows per map task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).where(col(name) <= size)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, max_group_size: int | None = None
) -> DataFrame:
    """Add a 1-based ``position`` within each group, scaling to groups of any size.

    Rows are globally sorted and numbered within each partition. Only one count per group and
    partition goes through a window, to compute that partition's offset. If the caller provides a
    measured ``max_group_size`` of at most ``SMALL_GROUP``, a plain window is used instead.
    """
    if max_group_size is not None and max_group_size <= SMALL_GROUP:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("position", position.cast("bigint"))
    numbered = materialize(
        sort_across_partitions(df, [*keys, *order]).withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys, "_slice").alias("_part")
    offsets = (
        numbered.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last"))
        .select(join_key, (cumulative_count - col("_last")).alias("_shift"))
    )
    return lookup(numbered.select("*", join_key), offsets, "_part").select(
        *df.columns, (col("_row") + col("_shift")).alias("position")
    )


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_fn: Callable[..., Column],
    value: str,
    *,
    keys: Sequence[str],
    order: Column,
    slice_by: Column,
) -> DataFrame:
    """Add the ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over the group's preceding rows.

    ``slice_by`` must be a coarser form of ``order``, such as the day of a timestamp. One window
    runs within each slice and another over the per-slice aggregates, so no task processes a whole
    group. The result is null for the first row of a group. Keys and slices must not be null.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return agg_fn(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn("_slice", slice_by)
    prior_slice_aggs = (
        sliced.groupBy(*slice_keys)
        .agg(agg_fn(value).alias(value))
        .select(*slice_keys, aggregate_preceding(keys, "_slice").alias("_carried"))
        .where(col("_carried").isNotNull())
    )
    combined = _COMBINE[agg_fn](col("_carried"), aggregate_preceding(slice_keys, order))
    return sliced.join(prior_slice_aggs, slice_keys, "left").select(
        *df.columns, combined.alias(name)
    )
