import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from tallylake.operators.skew import HOT_ROWS_SETTING
from tallylake.session import build_session, build_local_settings
from tests.awkward import write_edge_case_tables
from tests.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    conf = build_local_settings(4) | {"spark.sql.session.timeZone": "America/New_York"}
    # Many tiny jobs finish sooner without the JVM's optimising compiler.
    conf[
        "spark.driver.extraJavaOptions"
    ] += " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def hot_keys(spark) -> Iterator[None]:
    """Lower the hot key threshold and disable AQE coalescing so small shuffles keep multiple partitions."""
    with settings(
        spark,
        {
            HOT_ROWS_SETTING: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def losses(spark, monkeypatch) -> list[int]:
    """Simulate executor loss by dropping shuffle outputs and cached partitions after every checkpoint and write.

    The returned list records the number of shuffles affected by each loss.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    lost_shuffle_counts = []

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    preexisting_shuffle_ids = get_shuffle_ids()

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            lost_shuffle_ids = get_shuffle_ids() - preexisting_shuffle_ids
            tracker.removeOutputsOnExecutor(spark_env.executorId())
            tracker.incrementEpoch()
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            lost_shuffle_counts.append(len(lost_shuffle_ids))
            return result

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_executor_loss(DataFrame.checkpoint)
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
    return lost_shuffle_counts
