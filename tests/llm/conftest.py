"""Fixtures for the training-data operator tests."""

import pytest

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def small_batches(spark):
    """Make a few dozen rows span several Arrow batches, as a real corpus does."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 23}):
        yield
