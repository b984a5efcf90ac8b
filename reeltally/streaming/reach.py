"""Date range filters that push down to Parquet scans, selecting the days a batch can affect."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, unix_date

# Late rows can spread a batch over many dates. The smallest gaps are merged to stay within this limit.
MAX_RANGES = 32


def build_date_range_filter(
    dates: DataFrame, range_predicate: Callable[[Column, Column], Column]
) -> Column:
    """Combine ``range_predicate(first, last)`` with OR over the ranges that cover a date column.

    ``first`` and ``last`` are the inclusive bounds of a range, in days since the epoch.
    """
    day_window = Window.orderBy("day")
    epoch_days = dates.select(unix_date(dates.columns[0]).alias("day")).distinct()
    boundaries = (
        epoch_days.select("day", lag("day").over(day_window).alias("before"))
        .withColumn("latest", F.max("day").over(Window.partitionBy()))
        .where(col("before").isNull() | (col("day") - col("before") > 1))
        .orderBy((col("day") - col("before")).desc_nulls_first())
        .take(MAX_RANGES)
    )
    if not boundaries:
        return lit(False)
    starts, previous_ends, max_days = zip(*sorted(boundaries), strict=True)
    ranges = zip(starts, [*previous_ends[1:], max_days[0]], strict=True)
    return reduce(
        operator.or_, (range_predicate(lit(first), lit(last)) for first, last in ranges)
    )
