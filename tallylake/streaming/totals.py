"""Streaming aggregations: the served daily totals, and hourly metrics per merchant on the raw feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallylake.functions.money import (
    amount_cents,
    from_cents,
    is_valid_amount,
    sum_valid_cents,
)
from tallylake.functions.times import transaction_date
from tallylake.operators.cleaning import (
    TOTALS_PAYLOAD_COLUMNS,
    keep_valid_amounts,
    match_ids,
)
from tallylake.operators.joins import join_null_safe
from tallylake.operators.totals import has_non_null_key
from tallylake.plans.refresh import RunningTotals
from tallylake.schemas import (
    SERVED_SCHEMA,
    TOTAL_KEY,
    TRANSACTION_SCHEMA,
    extend_schema,
)
from tallylake.sources.dated_table import DatePartitionedTable
from tallylake.sources.lake import APPEND
from tallylake.sources.lake_stream import stream_current_rows
from tallylake.sources.lake_writer import LakeWriter
from tallylake.streaming.runner import (
    append_once,
    format_batch_source,
    run_available_batches,
    consume_without_writing,
)
from tallylake.workspace import materialize, new_folder_path

# Sign 1 records the row that deduplication keeps for an id; sign -1 retracts an earlier entry.
JOURNAL_SCHEMA = extend_schema(
    TRANSACTION_SCHEMA[:-1], sign=IntegerType(), filed_under=DateType()
)
NULL_KEY_CHANGES_SCHEMA = extend_schema(SERVED_SCHEMA[:-1], change_cents=LongType())

HOURLY_SCHEMA = extend_schema(
    StructType(),
    merchant=StringType(),
    hour_start=TimestampNTZType(),
    row_count=LongType(),
    invalid_rows=LongType(),
    gross_amount=DoubleType(),
    hour_date=DateType(),
)


class StreamedTotals:
    """Served daily totals under ``root``, updated incrementally from a stream of raw rows.

    Deduplication keeps the smallest payload per id, so a later duplicate with a smaller payload must
    retract the earlier row. Each micro-batch is therefore written to a journal first, and the journal
    entries are then applied to the totals. A restart replays exactly the entries already written.

    The streaming state holds each id's retained row, row count and dates. That resolves new ids, re-sent
    rows and duplicates with larger payloads without reading history. Only ids whose retained row may
    have changed are looked up in the journal, and only for the dates on which they occur.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.served = RunningTotals(spark, root)
        self._journal = LakeWriter(spark, f"{root}/journal", JOURNAL_SCHEMA)
        self._set_aside = LakeWriter(
            spark, f"{root}/set_aside", NULL_KEY_CHANGES_SCHEMA
        )

    def follow(self, rows: DataFrame) -> None:
        """Apply all available micro-batches of the stream to the totals."""
        state_struct = F.struct(
            F.count("*").alias("copies"),
            F.min(_payload_struct()).alias("least"),
            F.max(_payload_struct()).alias("greatest"),
            F.collect_set(_partition_date()).alias("dates"),
        )
        state_df = rows.groupBy("transaction_id").agg(state_struct.alias("seen"))
        payloads_df = rows.select("transaction_id", _payload_struct().alias("copy"))
        run_available_batches(
            state_df.unionByName(payloads_df, allowMissingColumns=True),
            self.served.root,
            self._apply,
        )

    def unservable_totals(self) -> DataFrame:
        """Return the totals that were quarantined because their customer or date is null."""
        totals_df = (
            self._set_aside.rows()
            .groupBy(*TOTAL_KEY)
            .agg(F.sum("change_cents").alias("total_cents"))
        )
        return totals_df.filter(F.col("total_cents") != 0)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if (source := format_batch_source(batch_id)) in self._journal.sources:
            consume_without_writing(batch)
        else:
            staged = self._journal.stage(self._entries(batch), sort_by=["filed_under"])
            self._journal.commit(staged, APPEND, sources=[source])
        if self.served.has_applied(batch_id):
            return
        changes_df = materialize(
            keep_valid_amounts(self._journal.rows_written(self._journal.commits[-1:]))
            .groupBy("customer_id", transaction_date())
            .agg(F.sum(F.col("sign") * amount_cents()).alias("change_cents"))
            .filter(F.col("change_cents") != 0)
        )
        append_once(self._set_aside, changes_df.filter(~has_non_null_key()), batch_id)
        valid_changes_df = changes_df.filter(has_non_null_key())
        self.served.add(
            valid_changes_df, self.served.dates_of(valid_changes_df), batch_id
        )

    def _entries(self, batch: DataFrame) -> DataFrame:
        """Build journal entries that add each id's new minimum row and retract the row it replaces, if any."""
        candidates_df = materialize(
            batch.groupBy("transaction_id")
            .agg(
                F.min("copy").alias("offered"),
                F.count("copy").alias("copies"),
                F.max("seen").alias("seen"),
            )
            .withColumn("is_new", F.col("copies") == F.col("seen.copies"))
            .filter("is_new OR (offered = seen.least AND seen.least < seen.greatest)")
        )
        entries_df = candidates_df.filter("is_new").select(
            *_journal_entry_columns("offered", 1)
        )
        conflicts_df = candidates_df.filter("NOT is_new")
        if dates := self.served.dates_of(
            conflicts_df.select(F.explode("seen.dates").alias("transaction_date"))
        ):
            journal_df = self._journal.rows().filter(
                F.col("filed_under").isin([*map(date.fromisoformat, dates)])
            )
            current_df = (
                match_ids(journal_df, conflicts_df)
                .groupBy("transaction_id")
                .agg(F.min(_payload_struct()).alias("held"))
            )
            updates_df = materialize(
                join_null_safe(conflicts_df, current_df, ["transaction_id"]).filter(
                    "offered < held"
                )
            )
            entries_df = entries_df.union(
                updates_df.select(*_journal_entry_columns("offered", 1))
            ).union(updates_df.select(*_journal_entry_columns("held", -1)))
        return entries_df.withColumn("filed_under", _partition_date())


def _journal_entry_columns(payload_column: str, sign: int) -> list[Column | str]:
    return ["transaction_id", f"{payload_column}.*", F.lit(sign).alias("sign")]


def _payload_struct() -> Column:
    return F.struct(*TOTALS_PAYLOAD_COLUMNS)


def _partition_date() -> Column:
    return F.coalesce(transaction_date(), F.lit(date.max))


def open_hourly_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, root, HOURLY_SCHEMA, ["merchant", "hour_start"], "hour_date"
    )


def monitor_hours(rows: DataFrame, table: DatePartitionedTable) -> None:
    """Upsert the row count, invalid amount count and gross amount per merchant and hour into ``table``."""
    hourly_df = (
        rows.groupBy(
            "merchant", F.window("txn_ts", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_if(is_valid_amount())).alias("invalid_rows"),
            from_cents(sum_valid_cents()).alias("gross_amount"),
        )
        .withColumn("hour_date", F.col("hour_start").cast("date"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            consume_without_writing(batch_df)
        else:
            table.upsert(materialize(batch_df), progress=batch_id)

    run_available_batches(hourly_df, table.root, upsert_batch)


def stream_daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the served daily totals up to date from the stream of lake rows."""
    totals = StreamedTotals(spark, new_folder_path(spark, "served"))
    totals.follow(stream_current_rows(spark, data_dir, totals.served.root))
    return totals.served.read().select(*SERVED_SCHEMA.names)


def stream_merchant_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw stream into row count, invalid amount count and gross amount per merchant and hour."""
    table = open_hourly_table(spark, new_folder_path(spark, "hourly"))
    monitor_hours(stream_current_rows(spark, data_dir, table.root), table)
    return table.read().drop(table.date_column)
