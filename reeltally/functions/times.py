"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

# A row is late if ``loaded_at`` is more than this long after ``rated_at``.
ALLOWED_DELAY = timedelta(hours=168)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and the timestamp."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_microseconds(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def load_delay() -> Column:
    """Return ``loaded_at - rated_at`` in microseconds; negative if the sender's clock was ahead."""
    return unix_micros("loaded_at") - unix_micros("rated_at")
