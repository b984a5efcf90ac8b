"""Fixtures for the corpus operators."""

import pytest

from tests.support import settings


@pytest.fixture
def small_batches(spark):
    """Split small inputs into many partitions and Arrow batches so groups cross their boundaries."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 5,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with settings(spark, overrides):
        yield
