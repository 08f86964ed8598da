"""Spark config overrides that simulate large-scale execution on a small corpus."""

import pytest

from plumehouse.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture
def spread_out(settings) -> None:
    """Disable broadcast joins and partition coalescing, and use small Arrow batches."""
    settings(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
