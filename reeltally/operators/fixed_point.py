"""Fixed-point solver for ``value = f(value)`` on a DataFrame with one value per key.

Every iteration scans the ratings, so the goal is to minimize iterations. Anderson acceleration
(Walker and Ni, 2011) starts each one from the combination of recent results that minimizes the
residual. The history stays in the DataFrame; only the residuals' inner products reach the driver.
"""

import logging
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    col,
    get,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from reeltally.functions.vectors import dot, sum_vectors
from reeltally.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

MEMORY = 12
MAX_STEPS = 500

# Ridge regularization keeps the mixing weights well defined when recent residuals are collinear.
_RIDGE = 1e-10

# Relative changes below this threshold are treated as zero error, since they are floating-point
# noise from the large sums for popular movies.
_NOISE = 1e-11


class NotConverged(RuntimeError):
    """Raised when the iteration limit is reached before the error is within tolerance."""


def solve(
    start: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_extrapolation: float = math.inf,
) -> DataFrame:
    """Iterate from ``start`` until no row's ``error`` exceeds the tolerance.

    ``step_fn`` receives the DataFrame with its current ``value`` and adds three columns: ``image``,
    which is ``f(value)``; ``weight``, the weight of that row's residual; and ``error``, whose
    maximum absolute value bounds the error of all current values. The result has the columns of
    ``start``. If ``f`` is nonlinear, set ``max_extrapolation`` to limit how far an accelerated
    value may deviate from the latest image.
    """
    residual = (col("image") - col("value")) * sqrt("weight")
    history_cols = {
        "images": F.slice(array_prepend("images", col("image")), 1, MEMORY),
        "changes": F.slice(array_prepend("changes", residual), 1, MEMORY),
    }
    is_converged = F.abs(col("image") - col("value")) < _NOISE * (1 + F.abs("value"))
    error_cols = {
        "change": residual,
        "error": when(is_converged, 0.0).otherwise(F.abs("error")),
    }
    metric_exprs = {
        "error": zeroifnull(F.max("error")),
        "products": sum_vectors("changes", MEMORY, "change"),
    }
    state_df = start.withColumns(
        dict.fromkeys(history_cols, array_repeat(lit(0.0), MEMORY))
    )
    gram_matrix = np.zeros((0, 0))
    for iteration in range(1, MAX_STEPS + 1):
        updated_df = step_fn(state_df).withColumns(history_cols | error_cols)
        state_df, metrics = materialize_with_metrics(
            updated_df.select(*start.columns, *history_cols, *error_cols),
            **metric_exprs,
        )
        logger.info("step %d: error bound %.3g", iteration, metrics["error"])
        if metrics["error"] <= tolerance:
            return state_df.select(*start.columns)
        gram_matrix = _update_gram_matrix(gram_matrix, metrics["products"])
        latest = get("images", 0)
        mixed = greatest(
            dot("images", _solve_mixing_weights(gram_matrix)),
            latest - max_extrapolation,
        )
        state_df = state_df.withColumn(
            "value", least(mixed, latest + max_extrapolation)
        )
    raise NotConverged(
        f"the error bound is still {metrics['error']:.3g} after {MAX_STEPS} steps"
    )


def _update_gram_matrix(
    products: np.ndarray, latest_products: Sequence[float]
) -> np.ndarray:
    """Prepend the latest residual's inner products to the Gram matrix, capped at ``MEMORY``."""
    updated = np.pad(products, (1, 0))[:MEMORY, :MEMORY]
    updated[0, :] = updated[:, 0] = latest_products[: len(updated)]
    return updated


def _solve_mixing_weights(products: np.ndarray) -> np.ndarray:
    """Return weights that sum to one and minimize the norm of the combined residual."""
    scale = 1 / np.sqrt(np.diag(products))
    normalized = products * np.outer(scale, scale) + _RIDGE * np.eye(len(scale))
    weights = scale * np.linalg.solve(normalized, scale)
    return weights / weights.sum()
