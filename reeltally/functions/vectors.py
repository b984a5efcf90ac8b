"""Arithmetic on short vectors, stored as array columns and referenced by column name.

When the size is known, terms are unrolled, which Spark evaluates much faster than nested
higher-order functions. Expressions are built as SQL, which takes one JVM call instead of hundreds.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    expr,
    lit,
    sqrt,
    try_divide,
    zip_with,
)


def dot(vector: str, weights: Sequence[float]) -> Column:
    """Return the dot product with a constant vector."""
    return expr(
        _dot_product_sql(f"`{vector}`", _array_literal_sql(weights), len(weights))
    )


def project(vector: str, axes: Sequence[Sequence[float]]) -> Column:
    """Return the array of dot products with each constant vector in ``axes``."""
    matrix = f"array({', '.join(map(_array_literal_sql, axes))})"
    return expr(
        f"transform({matrix}, axis -> {_dot_product_sql(f'`{vector}`', 'axis', len(axes[0]))})"
    )


def sum_vectors(vector: str, size: int, *weight_cols: str) -> Column:
    """Aggregate vectors by element-wise sum, multiplying each by the given weight columns."""
    factors = "".join(f"`{weight_col}` * " for weight_col in weight_cols)
    sums = ", ".join(f"sum({factors}`{vector}`[{index}])" for index in range(size))
    return expr(f"array({sums})")


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: str) -> Column:
    """Scale the vector to unit length. The zero vector is returned unchanged."""
    norms = array_repeat(length(vector), F.size(vector))
    return zip_with(vector, norms, lambda x, norm: coalesce(try_divide(x, norm), x))


def _dot_product_sql(left: str, right: str, size: int) -> str:
    return " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(size))


def _array_literal_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
