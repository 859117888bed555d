"""Spark settings for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def small_batches(settings):
    """Use few partitions and small Arrow batches so small inputs run fast but span boundaries."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
