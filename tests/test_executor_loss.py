"""Tests that multi-step jobs return the same result when all executor state is lost between steps."""

import pytest

from tallylake.catalog import find_queries
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    ["rejected_rows", "merge_corrections", "log_version_sizes", "merchant_flow_rank"],
)
def test_job_recovers_from_executor_loss(spark, awkward_data, hot_keys, losses, name):
    assert_matches_sql(spark, find_queries()[name], awkward_data)
    assert any(losses)
