"""A runner for ``availableNow`` streaming queries, and shared streaming helpers.

Spark replays an interrupted micro-batch with the same batch ID and the same rows.
Every sink table records the batches it has committed, which makes replays idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.skew import find_hot_keys
from tallylake.session import step_defaults
from tallylake.sources.files import Folder, StateLog
from tallylake.sources.lake_writer import LakeWriter
from tallylake.workspace import create_metadata_df

CHECKPOINT_FOLDER = "_checkpoint"
ROUTE_FOLDER = "_route"

# These streams have no watermark, so their state is unbounded and is kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_batches(
    stream_df: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on every available micro-batch, resuming from the last checkpoint.

    The checkpoint is stored under ``root``, alongside the tables that depend on its batch IDs.
    """
    # A stateful stream runs in a cloned session with adaptive query execution disabled. The union
    # rebinds each batch to the caller's session, where a sink can still split skewed partitions.
    bind_to_session = create_metadata_df(
        stream_df.sparkSession, [], stream_df.schema
    ).union
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                bind_to_session(batch_df), batch_id
            )
        )
        .option("checkpointLocation", f"{root}/{CHECKPOINT_FOLDER}")
        .trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with step_defaults(stream_df.sparkSession, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def format_batch_source(batch_id: int) -> str:
    """Return the source name that identifies a micro-batch in a commit record."""
    return f"batch:{batch_id}"


def consume_without_writing(batch_df: DataFrame) -> None:
    """Send a replayed micro-batch to the no-op sink. Spark only saves its state if the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def append_once(table: LakeWriter, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch as one version, unless it has already been committed."""
    if format_batch_source(batch_id) in table.sources:
        consume_without_writing(batch_df)
    else:
        table.append(batch_df, sources=[format_batch_source(batch_id)])


def needs_skew_handling(
    spark: SparkSession, root: str, known_rows: DataFrame | None, keys: Sequence[str]
) -> bool:
    """Return whether the stream under ``root`` needs skew handling: true unless it is known to have no hot keys.

    Stateful operators cannot change across restarts, so a resumed stream reuses the decision from its first run.
    """
    state_log = StateLog(spark, f"{root}/{ROUTE_FOLDER}")
    if known_rows is not None and not Folder(spark, root).exists(CHECKPOINT_FOLDER):
        state_log.publish({"spread": bool(find_hot_keys(known_rows, keys))})
    return state_log.state is None or state_log.state["spread"]


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], handle_skew: bool = True
) -> DataFrame:
    """Deduplicate a stream by ``keys``, emitting one row in the micro-batch where each key first appears.

    On its own, ``dropDuplicates`` would shuffle every row of a hot key to one task. Deduplicating by key and
    input partition first distributes that load and leaves at most one row per key from each input partition.
    That step costs an extra shuffle and extra state; pass ``handle_skew=False`` to skip it.
    """
    if handle_skew:
        stream_df = (
            stream_df.withColumn("_reader", F.spark_partition_id())
            .dropDuplicates([*keys, "_reader"])
            .drop("_reader")
        )
    return stream_df.dropDuplicates(list(keys))
