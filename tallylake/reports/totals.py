"""Daily customer totals: current values, time zone and period rollups, and values at earlier versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import from_cents
from tallylake.functions.times import week_start
from tallylake.operators.cleaning import clean
from tallylake.operators.skew import find_hot_keys
from tallylake.operators.totals import (
    to_served_schema,
    compare_totals,
    compute_daily_totals,
    has_non_null_key,
    to_currency_units,
    compute_total_changes,
    build_total_history,
)
from tallylake.preview import PREVIEW_ROWS
from tallylake.schemas import TOTAL_KEY
from tallylake.sources.lake import Lake, open_lake, commit_version_filter
from tallylake.workspace import new_folder_path, store

BUSINESS_ZONES = ("Europe/Berlin", "Asia/Kolkata")


def compute_local_day_totals(
    transactions_df: DataFrame, zones: Sequence[str]
) -> DataFrame:
    """Compute totals per customer and local date in each time zone, accounting for daylight saving time."""
    local_dates = (
        F.struct(
            F.lit(zone).alias("zone_name"),
            F.convert_timezone(F.lit("UTC"), F.lit(zone), "txn_ts")
            .cast("date")
            .alias("local_date"),
        )
        for zone in dict.fromkeys(zones)
    )
    return (
        transactions_df.filter(has_non_null_key())
        .select("customer_id", "cents", F.inline(F.array(*local_dates)))
        .groupBy("zone_name", "customer_id", "local_date")
        .agg(
            F.count("*").alias("txn_count"),
            from_cents(F.sum("cents")).alias("daily_total"),
        )
    )


def compute_period_totals(transactions_df: DataFrame) -> DataFrame:
    """Compute weekly, monthly and all-time totals per customer, plus grand totals with a null ``customer_id``."""
    date_col = F.col("transaction_date")
    daily_df = (
        transactions_df.filter(has_non_null_key())
        .groupingSets([TOTAL_KEY, ["transaction_date"]], *TOTAL_KEY)
        .agg(F.sum("cents").alias("cents"), F.count("*").alias("txn_count"))
    )
    starts = {
        "week": week_start(date_col),
        "month": F.trunc(date_col, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily_df.select(
            "customer_id", "cents", "txn_count", F.inline(F.array(*periods))
        )
        .groupBy("grain", "period_start", "customer_id")
        .agg(
            from_cents(F.sum("cents")).alias("total_amount"),
            F.sum("txn_count").alias("txn_count"),
            F.count("*").alias("active_days"),
        )
    )


def find_restatements(lake: Lake, close_time: datetime) -> DataFrame:
    """Return totals dated before ``close_time`` that differ between the snapshot at that time and the current one."""
    old_commits = lake.at_time(close_time).visible_commits()
    new_commits = lake.visible_commits()
    commits_by_version = {
        commit.batch_version: commit for commit in [*old_commits, *new_commits]
    }
    totals_df = compare_totals(
        lake.rows_written(list(commits_by_version.values())),
        commit_version_filter(old_commits),
        commit_version_filter(new_commits),
    )
    old_cents = F.col("old_cents")
    new_cents = F.col("new_cents")
    change_cents = F.zeroifnull(new_cents) - F.zeroifnull(old_cents)
    change_kind = (
        F.when(old_cents.isNull(), "added")
        .when(new_cents.isNull(), "removed")
        .otherwise("changed")
    )
    return totals_df.filter(
        (F.col("transaction_date") < close_time.date()) & (change_cents != 0)
    ).select(
        *TOTAL_KEY,
        from_cents("old_cents").alias("old_total"),
        from_cents("new_cents").alias("new_total"),
        change_cents.alias("change_cents"),
        change_kind.alias("change_kind"),
    )


def total_history(lake: Lake) -> DataFrame:
    """Return every historical value of each daily total, with the version range in which it was valid."""
    df = lake.rows_written()
    return build_total_history(
        compute_total_changes(
            lake.with_commit(df, "replaced_at"), find_hot_keys(df, ["transaction_id"])
        )
    )


def replay_upserts(lake: Lake) -> DataFrame:
    """Compute the state an initially empty serving table would have after an upsert for every commit."""
    latest_totals_df = (
        total_history(lake)
        .groupBy(*TOTAL_KEY)
        .agg(
            F.min("from_version").alias("first_version"),
            F.max_by("to_version", "from_version").alias("batch_version"),
            F.max_by("total_cents", "from_version").alias("total_cents"),
        )
    )
    final_state_df = lake.with_commit(
        latest_totals_df, "previous_version", how="left"
    ).withColumns(
        {
            "last_version": F.coalesce("previous_version", F.lit(lake.latest_version)),
            "is_stale": F.col("previous_version").isNotNull(),
        }
    )
    return to_served_schema(final_state_df, "first_version", "last_version", "is_stale")


def daily_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate IDs and invalid amounts from the current snapshot and sum per customer and day."""
    return compute_daily_totals(open_lake(spark, data_dir).rows())


def daily_totals_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the first daily totals that a load would serve, ordered by customer and date."""
    return (
        daily_customer_totals(spark, data_dir)
        .filter(has_non_null_key())
        .orderBy(*TOTAL_KEY)
        .limit(rows)
    )


def totals_as_of_time(
    spark: SparkSession, data_dir: str, as_of_time: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Compute point-in-time daily totals from the snapshot at ``as_of_time``."""
    lake = open_lake(spark, data_dir).at_time(as_of_time)
    return compute_daily_totals(lake.rows()).withColumn(
        "as_of_version", F.lit(lake.latest_version).cast("long")
    )


def totals_restatement(
    spark: SparkSession, data_dir: str, close_time: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Report the daily totals of a closed period that have changed since ``close_time``."""
    return find_restatements(open_lake(spark, data_dir), close_time)


def totals_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of every daily total, with the version range in which each value was valid."""
    history_df = to_currency_units(total_history(open_lake(spark, data_dir)))
    return store(history_df, new_folder_path(spark, "total-history"))


def served_state_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving table as if it had been loaded after every commit, flagging stale keys."""
    return store(
        replay_upserts(open_lake(spark, data_dir)), new_folder_path(spark, "replayed")
    )


def totals_by_time_zone(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = BUSINESS_ZONES
) -> DataFrame:
    """Report daily customer totals by local date rather than by UTC date."""
    return compute_local_day_totals(
        clean(open_lake(spark, data_dir).rows(), merchant=False), zones
    )


def totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll daily totals up to weeks, months and all time, per customer and over all customers."""
    return compute_period_totals(
        clean(open_lake(spark, data_dir).rows(), merchant=False)
    )
