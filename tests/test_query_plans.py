"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tallylake.quality.deliveries import delivery_schema_check
from tallylake.reports.commit_logs import log_repeated_uploads
from tallylake.reports.customers import top_customers_per_day
from tallylake.reports.history import table_history, version_change_feed
from tallylake.reports.totals import daily_customer_totals
from tallylake.sources.deliveries import open_deliveries
from tallylake.sources.served import ServedTable, read_served
from tallylake.workspace import get_shared_folder
from tests.tables import settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single)", plan))


def test_daily_totals_prune_versions_and_columns_and_shuffle_twice(
    spark, small_data, plan_of
):
    plan = plan_of(daily_customer_totals(spark, small_data))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(batch_version.*LessThanOrEqual\(batch_version",
        plan,
    )
    assert "merchant" not in plan
    assert "partial_min" in plan and "partial_sum" in plan
    assert count_shuffles(plan) == 2


def test_history_reads_only_the_version_column(spark, small_data, plan_of):
    plan = plan_of(table_history(spark, small_data))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<batch_version:bigint>"]


def test_full_change_feed_uses_one_scan_and_one_shuffle(spark, small_data, plan_of):
    plan = plan_of(version_change_feed(spark, small_data))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


def test_top_customers_are_limited_before_the_shuffle(spark, small_data, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(top_customers_per_day(spark, small_data)),
    )


def test_delivered_lines_are_split_once_and_never_shuffled(spark, small_data, plan_of):
    plan = plan_of(
        open_deliveries(spark, small_data)
        .good_rows()
        .filter("transaction_id IS NOT NULL")
    )
    assert (plan.count("split(raw_line"), count_shuffles(plan)) == (1, 0)
    assert "partial_count" in plan_of(delivery_schema_check(spark, small_data))


def test_log_lines_are_parsed_once(spark, small_data, plan_of):
    assert plan_of(log_repeated_uploads(spark, small_data)).count("from_json") == 1


def test_date_filter_prunes_served_table_partitions(
    spark, small_data, tmp_path, plan_of
):
    ServedTable(spark, tmp_path).upsert(read_served(spark, small_data))
    plan = plan_of(
        read_served(spark, tmp_path).filter("transaction_date = '2025-03-10'")
    )
    assert re.search(r"PartitionFilters: \[.*= 2025-03-10", plan)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
