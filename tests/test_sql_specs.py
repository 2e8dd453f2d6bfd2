"""Tests that every query with a SQL spec returns exactly the same rows as that spec."""

import pytest

from tallylake.catalog import QUERY_PACKAGES, find_queries
from tallylake.operators.joins import BROADCAST_BYTES_SETTING
from tallylake.sql_specs import SHARED_RELATIONS_PATH, sql_spec
from tests.compare import assert_matches_sql
from tests.tables import settings

QUERIES = find_queries()
QUERIES_WITH_SQL_SPEC = [name for name, query in QUERIES.items() if sql_spec(query)]

QUERIES_WITH_SKEW_HANDLING = [
    "rejected_rows",
    "csv_ingest",
    "stream_csv_ingest",
    "merge_new_transactions",
    "merge_corrections",
    "dormant_customer_erasure",
    "logged_table_import",
    "delivery_impact",
    "id_spelling_variants",
    "incremental_totals_refresh",
    "totals_change_history",
    "duplicate_conflicts",
    "audit_sample",
    "merchant_amount_limits",
    "double_charge_suspects",
    "linked_customer_ids",
    "served_dump_check",
    "log_version_sizes",
    "log_repeated_uploads",
    "customer_summary",
    "merchant_daily_totals",
    "merchant_shared_customers",
    "merchant_flow_rank",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec(spark, any_data, name):
    assert_matches_sql(spark, QUERIES[name], any_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SKEW_HANDLING)
def test_query_matches_sql_spec_with_hot_keys_and_broadcast_disabled(
    spark, awkward_data, hot_keys, name
):
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert_matches_sql(spark, QUERIES[name], awkward_data)


def test_every_sql_file_belongs_to_a_query():
    spec_names = {
        path.stem
        for package in QUERY_PACKAGES
        for path in SHARED_RELATIONS_PATH.parents[1].glob(f"{package}/sql/*.sql")
    }
    assert spec_names == set(QUERIES_WITH_SQL_SPEC)
