"""Recovery drill: crash the daily run at its two most critical points and restart it from persisted state."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import is_finite
from tallylake.functions.times import transaction_date
from tallylake.plans.daily_run import DailyRun, create_working_run
from tallylake.plans.ingest import ingest_files
from tallylake.plans.serving import load_totals
from tallylake.sources.dated_table import Manifest
from tallylake.sources.deliveries import open_deliveries
from tallylake.sources.lake import Commit, open_lake
from tallylake.sources.lake_writer import LakeWriter, StagedWrite
from tallylake.sources.served import ServedTable

log = logging.getLogger(__name__)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingLakeWriter(LakeWriter):
    """Crashes halfway through the input files, after a file's rows are staged but before they are committed."""

    fatal_write: StagedWrite | None = None

    def stage_versions(self, *args, **kwargs) -> dict[int, StagedWrite]:
        staged = super().stage_versions(*args, **kwargs)
        if staged:
            self.fatal_write = staged[sorted(staged)[len(staged) // 2]]
        return staged

    def commit(self, staged: StagedWrite, write_mode: str, **details) -> Commit:
        if staged == self.fatal_write:
            raise SimulatedCrash(f"before the commit of version {self.next_version}")
        return super().commit(staged, write_mode, **details)


class CrashingServedTable(ServedTable):
    """Crashes during an upsert, after the date partitions are written but before the manifest is published."""

    def publish(self, manifest: Manifest) -> None:
        raise SimulatedCrash("midway through the upsert")


@contextmanager
def until_stopped() -> Iterator[None]:
    try:
        yield
    except SimulatedCrash as crash:
        log.info("the drill stopped the run %s", crash)


def run_with_simulated_crashes(run: DailyRun) -> None:
    """Start ``run`` three times: crash during ingestion, crash during the load, then run to completion."""
    spark = run.spark
    with until_stopped():
        ingest_files(
            open_deliveries(spark, run.deliveries_location),
            CrashingLakeWriter(spark, run.lake_root),
        )
    with until_stopped():
        run.ingest()
        load_totals(
            open_lake(spark, run.lake_root), CrashingServedTable(spark, run.served_root)
        )
    run.run()


def compute_daily_control_totals(
    lake_rows: DataFrame, served_rows: DataFrame
) -> DataFrame:
    """Return the lake row count and the count and sum of served totals per date, to detect a faulty restart."""
    lake_dates = lake_rows.select(transaction_date(), F.lit(True).alias("in_lake"))
    return (
        lake_dates.unionByName(
            served_rows.select("transaction_date", "daily_total"),
            allowMissingColumns=True,
        )
        .groupBy("transaction_date")
        .agg(
            F.count("in_lake").alias("lake_rows"),
            F.count_if(F.col("in_lake").isNull()).alias("served_keys"),
            F.sum(
                F.when(is_finite("daily_total"), F.col("daily_total")).otherwise(0.0)
            ).alias("served_sum"),
        )
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the daily run twice, then return daily control totals for the lake and the served table."""
    run = create_working_run(spark, data_dir)
    run_with_simulated_crashes(run)
    return compute_daily_control_totals(
        open_lake(spark, run.lake_root).rows(),
        ServedTable(spark, run.served_root).read(),
    )
