"""Column expressions for parsing movie titles, release years and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    lit,
    regexp_extract,
    sort_array,
    split,
    when,
)

# Placeholder that catalogs use for an empty genre list.
NO_GENRES = "(no genres listed)"


def extract_title(name: Column) -> Column:
    """Return the name up to and including its last ``)``, or null if there is none.

    Raw names include trailing genres, as in ``Quiet Engine (1988),Sci-Fi``, so the parenthesis
    after the year marks the end of the title.
    """
    return when(name.contains(")"), regexp_extract(name, r"(?s)\A(.*\))", 1))


def release_year(title: Column | str) -> Column:
    """Extract the last four-digit number in parentheses, or return null if there is none."""
    return regexp_extract(title, r"(?s)\A.*\(([0-9]{4})\)", 1).try_cast("int")


def parse_genres(genres: Column | str) -> Column:
    """Parse a ``|``-separated string into a sorted array of distinct genres."""
    return sort_array(array_except(split(genres, r"\|"), lit(["", NO_GENRES])))
