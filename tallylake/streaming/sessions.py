"""Sessionize each customer's purchases, starting a new session after more than 30 minutes of inactivity.

Spark's ``session_window`` must either drop late rows or emit all sessions in every micro-batch. Here,
sessions are stored in a table, so an arbitrarily late row can extend a session or merge two.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallylake.functions.money import amount_cents, from_cents
from tallylake.operators.cleaning import keep_valid_amounts
from tallylake.schemas import extend_schema
from tallylake.sources.dated_table import DatePartitionedTable
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_stream import stream_current_rows
from tallylake.streaming.runner import (
    deduplicate_stream,
    needs_skew_handling,
    run_available_batches,
    consume_without_writing,
)
from tallylake.workspace import materialize, new_folder_path

SESSION_GAP = timedelta(minutes=30)
PURCHASE_COLUMNS = ("transaction_id", "customer_id", "amount", "txn_ts")

# Sessions are partitioned by start date, except for the few long ones, which share a sentinel partition.
# A new purchase only needs that partition and those near its own date, however much history the table holds.
LONG_SESSION_THRESHOLD = timedelta(hours=12)
LONG_SESSION_PARTITION_DATE = date.max

SESSION_SCHEMA = extend_schema(
    StructType(),
    customer_id=StringType(),
    first_ts=TimestampNTZType(),
    last_ts=TimestampNTZType(),
    txn_count=LongType(),
    total_cents=LongType(),
    filed_under=DateType(),
)


def open_session_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, root, SESSION_SCHEMA, ["customer_id", "first_ts"], "filed_under"
    )


def track_sessions(
    rows: DataFrame, table: DatePartitionedTable, known_rows: DataFrame | None = None
) -> None:
    """Incrementally update a session table from a stream of raw rows, deduplicating purchases.

    If the stream's entire input is already stored, pass it as ``known_rows``. This does not affect the result, but
    avoids a shuffle of all purchases unless one of them has too many duplicates for a single task.
    """
    valid_df = keep_valid_amounts(rows).filter(
        F.col("customer_id").isNotNull() & F.col("txn_ts").isNotNull()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            consume_without_writing(batch_df)
            return
        partial_sessions_df = materialize(_build_partial_sessions(batch_df))
        affected_dates = table.dates_of(
            partial_sessions_df.select(_candidate_partition_dates())
        )
        sessions_df = (
            table.read(affected_dates)
            .drop("filed_under")
            .unionByName(partial_sessions_df)
        )
        table.replace_dates(
            _merge_sessions(sessions_df).select("*", _partition_date()),
            affected_dates,
            progress=batch_id,
        )

    # Duplicates also match on these columns, so hot keys can be detected without reading the wide transaction IDs.
    handle_skew = needs_skew_handling(
        table.spark, table.root, known_rows, ["customer_id", "amount", "txn_ts"]
    )
    run_available_batches(
        deduplicate_stream(
            valid_df.select(*PURCHASE_COLUMNS), PURCHASE_COLUMNS, handle_skew
        ),
        table.root,
        process_batch,
    )


def _partition_date() -> Column:
    is_long = F.col("last_ts") - F.col("first_ts") > LONG_SESSION_THRESHOLD
    return (
        F.when(is_long, LONG_SESSION_PARTITION_DATE)
        .otherwise(F.col("first_ts").cast("date"))
        .alias("filed_under")
    )


def _candidate_partition_dates() -> Column:
    """Return the partition dates of sessions a partial session could merge with. The search range is under a day."""
    earliest_ts = F.col("first_ts") - (SESSION_GAP + LONG_SESSION_THRESHOLD)
    latest_ts = F.col("last_ts") + SESSION_GAP
    dates = F.array(
        earliest_ts.cast("date"),
        latest_ts.cast("date"),
        F.lit(LONG_SESSION_PARTITION_DATE),
    )
    return F.explode(dates).alias("filed_under")


def _build_partial_sessions(purchases_df: DataFrame) -> DataFrame:
    """Pre-aggregate purchases by customer and 30-minute tumbling window, which cannot span two sessions.

    This leaves at most 48 rows per customer per day to sort, regardless of purchase volume.
    """
    time_window = F.window(
        "txn_ts", f"{SESSION_GAP.total_seconds():.0f} seconds"
    ).alias("slot")
    return (
        purchases_df.groupBy("customer_id", time_window)
        .agg(
            F.min("txn_ts").alias("first_ts"),
            F.max("txn_ts").alias("last_ts"),
            F.count("*").alias("txn_count"),
            F.sum(amount_cents()).alias("total_cents"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each customer's partial and stored sessions that overlap or are at most ``SESSION_GAP`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_ts")
    timeout_ts = (
        F.max("last_ts").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + SESSION_GAP
    )
    return (
        sessions_df.withColumn("after_pause", F.col("first_ts") > timeout_ts)
        .withColumn("session", F.count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_cents").alias("total_cents"),
        )
        .drop("session")
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's streamed purchases into sessions."""
    table = open_session_table(spark, new_folder_path(spark, "sessions"))
    track_sessions(
        stream_current_rows(spark, data_dir, table.root),
        table,
        open_lake(spark, data_dir).rows(),
    )
    return (
        table.read()
        .withColumn("total_amount", from_cents("total_cents"))
        .drop("total_cents", "filed_under")
    )
