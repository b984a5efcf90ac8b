"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import (
    affinity,
    estimates,
    file_jobs,
    history,
    incremental,
    likes,
    models,
    movies,
    steps,
    streams,
    suggestions,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    file_jobs,
    steps,
    users,
    likes,
    movies,
    history,
    affinity,
    suggestions,
    estimates,
    incremental,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
