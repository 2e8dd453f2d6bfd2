"""Route late rows, which are older than the source's five-day window, to a table for backfill.

Spark's built-in watermark advances per micro-batch and drops late data. This cutoff advances per
lake version instead, so it is independent of batch boundaries, and late rows are retained.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from tallylake.quality.batches import SOURCE_WINDOW
from tallylake.schemas import FIELDS, TRANSACTION_SCHEMA, extend_schema
from tallylake.sources.files import StateLog
from tallylake.sources.lake import Lake, open_lake
from tallylake.sources.lake_stream import stream_written_rows
from tallylake.sources.lake_writer import LakeWriter
from tallylake.streaming.runner import append_once, run_available_batches
from tallylake.workspace import collect_metadata, create_metadata_df, new_folder_path

ROUTED_SCHEMA = extend_schema(
    TRANSACTION_SCHEMA, source_version=LongType(), cutoff_ts=TimestampNTZType()
)
CUTOFF_SCHEMA = extend_schema(
    StructType(), batch_version=LongType(), cutoff_ts=TimestampNTZType()
)


class LateRowRouter:
    """Route a stream of lake rows to the ``late`` and ``on_time`` tables under ``root``.

    Across runs, rows must arrive in version order; one version may span many runs. The maximum
    valid event time of each version is persisted between micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.late = LakeWriter(spark, f"{root}/late", ROUTED_SCHEMA)
        self.on_time = LakeWriter(spark, f"{root}/on_time", ROUTED_SCHEMA)
        self._notes = StateLog(spark, f"{root}/_newest_times")

    def follow(self, lake_location: str) -> None:
        """Route the committed rows that have arrived since the last run."""
        lake = open_lake(self.spark, lake_location).ignoring_compactions(after=None)
        # Spark batches files by modification time, which may differ from version order, so record the
        # event times of all pending files before routing any of them.
        last_version = max(self._newest_times(), default=None)
        pending_commits = [
            commit
            for commit in lake.commits
            if last_version is None or commit.batch_version >= last_version
        ]
        self._note_times(lake, lake.rows_held(pending_commits))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._note_times(lake, batch_df)
            joined_df = batch_df.join(F.broadcast(self._cutoffs(lake)), "batch_version")
            joined_df = joined_df.select(
                *FIELDS, F.col("batch_version").alias("source_version"), "cutoff_ts"
            )
            is_late = F.coalesce(F.col("txn_ts") < F.col("cutoff_ts"), F.lit(False))
            append_once(self.late, joined_df.filter(is_late), batch_id)
            append_once(self.on_time, joined_df.filter(~is_late), batch_id)

        run_available_batches(
            stream_written_rows(lake, self.root), self.root, process_batch
        )

    def _newest_times(self) -> dict[int, datetime]:
        return {
            int(version): datetime.fromisoformat(ts)
            for version, ts in (self._notes.state or {}).items()
        }

    def _note_times(self, lake: Lake, df: DataFrame) -> None:
        """Update each version's maximum event time from ``df``. This operation is idempotent.

        An event time later than its commit time indicates a clock error and must not advance the cutoff.
        """
        valid_df = lake.with_commit(df, "committed_at").filter(
            F.col("txn_ts") <= F.col("committed_at")
        )
        max_ts_by_version = self._newest_times()
        for version, ts in collect_metadata(
            valid_df.groupBy("batch_version").agg(F.max("txn_ts")), "commits"
        ):
            max_ts_by_version[version] = max(ts, max_ts_by_version.get(version, ts))
        if max_ts_by_version != self._newest_times():
            self._notes.publish(
                {version: ts.isoformat() for version, ts in max_ts_by_version.items()}
            )

    def _cutoffs(self, lake: Lake) -> DataFrame:
        """Return each commit's cutoff: the maximum event time of earlier versions minus ``SOURCE_WINDOW``."""
        max_ts_by_version = self._newest_times()
        running_max_ts = None
        cutoffs = []
        for version in lake.versions:
            cutoffs.append({"batch_version": version, "cutoff_ts": running_max_ts})
            running_max_ts = max(
                filter(None, (running_max_ts, max_ts_by_version.get(version))),
                default=None,
            )
        cutoffs_df = create_metadata_df(self.spark, cutoffs, CUTOFF_SCHEMA)
        return cutoffs_df.withColumn("cutoff_ts", F.col("cutoff_ts") - SOURCE_WINDOW)


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed rows older than the source's window to the late table, and return its rows."""
    router = LateRowRouter(spark, new_folder_path(spark, "routed"))
    router.follow(data_dir)
    return router.late.rows().select(
        *FIELDS, F.col("source_version").alias("batch_version"), "cutoff_ts"
    )
