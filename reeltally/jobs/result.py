"""Job result type and counter collection."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

Counters = dict[tuple[str, str], int]


@dataclass(frozen=True)
class JobResult:
    """A job's final output rows and its counters, keyed by stage and counter name."""

    rows: DataFrame
    counters: Counters = field(default_factory=dict)


def collect_and_log_counters(counters_df: DataFrame) -> Counters:
    """Collect and log a counter table. Its row count is small and fixed by the job."""
    counters = {(row.stage, row.counter): row.n for row in counters_df.collect()}
    for (stage, counter), total in counters.items():
        logger.info("%s.%s = %d", stage, counter, total)
    return counters
