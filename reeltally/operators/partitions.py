"""Partition sizing by row count, for aggregations with nearly as many groups as rows.

Spark sizes tasks by compressed input bytes. That is a poor estimate of memory use if the rows are
narrow, or if the task explodes them before grouping or sorting.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
MAX_TASKS = 500_000


def estimate_task_count(table: DataFrame, fan_out: int = 1) -> int:
    """Estimate the task count for a materialized table whose rows each expand to ``fan_out`` rows."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return min(
        max(parallelism, math.ceil(table.count() * fan_out / ROWS_PER_TASK)), MAX_TASKS
    )
