"""The daily pipeline: ingest deliveries, load totals, publish them to the keyed store and report history."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import transaction_date
from tallylake.plans.export import ingest_export
from tallylake.plans.ingest import IngestReport, ingest_files
from tallylake.plans.publishing import KeyedStore, TableStore, publish_changes
from tallylake.plans.refresh import create_or_refresh_totals
from tallylake.plans.serving import LoadReport, load_totals
from tallylake.plans.working_copies import create_working_served_table
from tallylake.reports.history import report_history
from tallylake.schemas import TOTAL_KEY
from tallylake.sources.csv_export import write_export
from tallylake.sources.deliveries import parse_file_ids, open_deliveries
from tallylake.sources.files import Folder
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.served import ServedTable
from tallylake.workspace import new_folder_path

log = logging.getLogger(__name__)

# Retry limit and delay between attempts for failed tasks.
MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=2)
SHORT_RETRY_DELAY = timedelta(seconds=1)

Result = TypeVar("Result")


class TaskFailedError(RuntimeError):
    """Raised when a task of the daily run exhausts its retries. The last error is chained as the cause."""

    def __init__(self, task: str):
        super().__init__(f"task {task} failed {MAX_RETRIES + 1} times")
        self.task = task


@dataclass(frozen=True)
class DailyRun:
    """The tasks of one daily run. Each depends only on persisted state, so it is safe to retry.

    An ``incremental`` run applies new commits to the served totals instead of recomputing them all.
    If ``batch`` is set, it is first exported to the deliveries location and then ingested as a single
    version. If ``store`` is set, new and changed totals are published to it after the load.
    """

    spark: SparkSession
    deliveries_location: str
    lake_root: str
    served_root: str
    retry_delay: timedelta = RETRY_DELAY
    incremental: bool = False
    batch: DataFrame | None = None
    store: KeyedStore | None = None

    def export(self) -> str:
        return write_export(self.batch, self.deliveries_location)

    def ingest(self) -> IngestReport:
        lake = LakeWriter(self.spark, self.lake_root)
        if self.batch is not None:
            return ingest_export(self.deliveries_location, lake)
        return ingest_files(
            open_deliveries(
                self.spark, self.deliveries_location, parse_file_ids(lake.sources)
            ),
            lake,
        )

    def load(self) -> LoadReport:
        return load_totals(
            open_lake(self.spark, self.lake_root),
            ServedTable(self.spark, self.served_root),
        )

    def refresh(self) -> list[int]:
        return create_or_refresh_totals(
            open_lake(self.spark, self.lake_root), self.served_root
        )

    def publish(self) -> DataFrame:
        return publish_changes(ServedTable(self.spark, self.served_root), self.store)

    def history(self) -> tuple[int, int]:
        return report_history(open_lake(self.spark, self.lake_root))

    def run(self) -> dict[str, Any]:
        """Run the enabled tasks in order and return their results by name; abort if one exhausts its retries."""
        enabled = {
            self.export: self.batch is not None,
            self.ingest: True,
            self.load: not self.incremental,
            self.refresh: self.incremental,
            self.publish: self.store is not None,
            self.history: True,
        }
        return {
            task.__name__: run_task(task.__name__, task, self.retry_delay)
            for task in enabled
            if enabled[task]
        }


def run_task(
    name: str, task: Callable[[], Result], retry_delay: timedelta = RETRY_DELAY
) -> Result:
    """Run a task, retrying up to ``MAX_RETRIES`` times on failure."""
    for _ in range(MAX_RETRIES):
        try:
            return task()
        except Exception:
            log.warning(
                "task %s failed and is retried in %s", name, retry_delay, exc_info=True
            )
            time.sleep(retry_delay.total_seconds())
    try:
        return task()
    except Exception as error:
        raise TaskFailedError(name) from error


def create_working_run(spark: SparkSession, data_dir: str) -> DailyRun:
    """Create a run that loads the deliveries in ``data_dir`` into working copies of its lake and served table."""
    lake = LakeWriter.continuing(
        open_lake(spark, data_dir).with_row_counts(), new_folder_path(spark, "lake")
    )
    return DailyRun(
        spark,
        data_dir,
        lake.root,
        create_working_served_table(spark, data_dir).root,
        SHORT_RETRY_DELAY,
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from delivered CSV files to served totals and return the full served table."""
    run = create_working_run(spark, data_dir)
    run.run()
    return ServedTable(spark, run.served_root).read()


def daily_run_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline without and then with deliveries, and return what each run publishes to the keyed store.

    A copy of the served totals in ``data_dir`` acts as the store. Only keys that are missing from it or
    have a different value are published.
    """
    store = TableStore(spark, create_working_served_table(spark, data_dir).root)
    run = replace(
        create_working_run(spark, data_dir),
        served_root=new_folder_path(spark, "served"),
        store=store,
    )
    empty_inbox = Folder(spark, new_folder_path(spark, "inbox"))
    empty_inbox.create()
    first_run_df, second_run_df = (
        replace(run, deliveries_location=inbox)
        .run()["publish"]
        .select(F.lit(run_number).alias("run_no"), "*")
        for run_number, inbox in enumerate([empty_inbox.location, data_dir], 1)
    )
    return first_run_df.union(second_run_df)


def export_ingest_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the current rows through CSV files into a new lake and served table over two daily runs.

    The first run loads all but the latest version, and the second loads the latest. ``lake_rows`` is the
    new lake's row count for each served key before cleaning.
    """
    source_lake = open_lake(spark, data_dir)
    run = DailyRun(
        spark,
        *(new_folder_path(spark, name) for name in ("inbox", "lake", "served")),
        SHORT_RETRY_DELAY,
    )
    for commits in (
        source_lake.visible_commits()[:-1],
        source_lake.visible_commits()[-1:],
    ):
        replace(run, batch=source_lake.rows_written(commits)).run()
    by_key = (
        open_lake(spark, run.lake_root)
        .rows()
        .groupBy("customer_id", transaction_date())
    )
    return (
        ServedTable(spark, run.served_root)
        .read()
        .join(by_key.agg(F.count("*").alias("lake_rows")), list(TOTAL_KEY))
    )
