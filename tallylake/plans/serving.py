"""Load daily totals into the served table and look them up by key."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.ordered import top_per_group
from tallylake.operators.totals import (
    to_served_schema,
    compute_daily_cents,
    has_non_null_key,
    to_currency_units,
    compute_keyed_daily_cents,
)
from tallylake.plans.working_copies import create_working_served_table
from tallylake.preview import log_preview
from tallylake.schemas import TOTAL_KEY
from tallylake.sources.files import NewFolder
from tallylake.sources.lake import Lake, open_lake
from tallylake.sources.served import ServedTable, read_served
from tallylake.workspace import materialize, new_folder_path

log = logging.getLogger(__name__)

NULL_KEY_FOLDER = "set_aside"


@dataclass(frozen=True)
class LoadReport:
    """The lake version read by a load, its row count, and the path of the quarantined null-key totals."""

    lake_version: int | None
    lake_rows: int
    set_aside_path: str


def load_totals(lake: Lake, served: ServedTable) -> LoadReport:
    """Upsert the totals of the lake's latest version. Other served rows are preserved; nothing is deleted.

    Totals with a null customer or date cannot be served and are quarantined, in exact cents, next to the table.
    If an interrupted load already wrote its partitions and neither table has changed, its draft is published as is.
    """
    lake_row_count = lake.row_count()
    log.info(
        "version %s of the lake shows %d rows", lake.latest_version, lake_row_count
    )

    rows = lake.rows()
    fingerprint = lake.fingerprint()
    if (draft := served.draft()) and draft.notes.get("lake") == fingerprint:
        log.info("publishing the totals that a stopped load has written")
        served.publish(draft.manifest)
        return LoadReport(lake.latest_version, lake_row_count, draft.notes["set_aside"])

    totals = materialize(compute_daily_cents(rows))
    valid_totals = totals.filter(has_non_null_key())
    log_preview(
        log, "daily totals", to_currency_units(valid_totals).orderBy(*TOTAL_KEY)
    )

    quarantine_folder = NewFolder(
        lake.spark,
        f"{served.root}/{NULL_KEY_FOLDER}",
        f"version-{lake.latest_version}-",
    )
    totals.filter(~has_non_null_key()).hint("rebalance").write.parquet(
        quarantine_folder.location
    )
    metadata = {"lake": fingerprint, "set_aside": quarantine_folder.location}
    served.upsert(
        to_served_schema(valid_totals), progress=lake.latest_version, notes=metadata
    )
    return LoadReport(lake.latest_version, lake_row_count, quarantine_folder.location)


def backfill(
    lake: Lake, served: ServedTable, first_date: date, last_date: date
) -> None:
    """Overwrite a date range with the lake's totals, which also removes stale keys in that range."""
    if first_date > last_date:
        raise ValueError(
            f"the range starts on {first_date}, after its end on {last_date}"
        )
    # Duplicates of an id may have different dates, so the date filter must be applied after deduplication.
    totals = compute_keyed_daily_cents(lake.rows()).filter(
        F.col("transaction_date").between(first_date, last_date)
    )
    dates = [
        (first_date + timedelta(days=n)).isoformat()
        for n in range((last_date - first_date).days + 1)
    ]
    served.replace_dates(to_served_schema(totals), dates)


def get_latest_totals(
    served_rows: DataFrame, customers: DataFrame, days: int = 7
) -> DataFrame:
    """Return each customer's latest ``days`` served rows ranked by ``recency``, or one row of nulls if none exist."""
    customer_ids = customers.select("customer_id").dropna().distinct()
    customer_totals = served_rows.join(customer_ids, "customer_id", "left_semi")
    latest_totals = top_per_group(
        customer_totals, ["customer_id"], [F.desc("transaction_date")], days, "recency"
    )
    return customer_ids.join(latest_totals, "customer_id", "left")


def daily_totals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake's current daily totals into the served table and return the whole table."""
    served = create_working_served_table(spark, data_dir)
    load_totals(open_lake(spark, data_dir), served)
    return served.read()


def daily_totals_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load: create the served table, populate it with the current totals and return it."""
    served = ServedTable(spark, new_folder_path(spark, "served"))
    load_totals(open_lake(spark, data_dir), served)
    return served.read()


def served_backfill_range(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 3, 10),
    last_date: date = date(2025, 3, 23),
) -> DataFrame:
    """Recompute a date range, overwrite exactly that range in the served table and return the table."""
    served = create_working_served_table(spark, data_dir)
    backfill(open_lake(spark, data_dir), served, first_date, last_date)
    return served.read()


def served_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole served table with its fixed schema, as its consumers do."""
    return read_served(spark, data_dir)


def served_customer_lookup(
    spark: SparkSession, data_dir: str, served_dir: str | None = None
) -> DataFrame:
    """Return the seven latest served totals for each customer in the lake's latest batch."""
    lake = open_lake(spark, data_dir)
    return get_latest_totals(
        read_served(spark, served_dir or data_dir), lake.rows_written(lake.commits[-1:])
    )
