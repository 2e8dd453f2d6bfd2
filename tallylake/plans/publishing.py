"""Publish served totals to an external keyed store, sending only new and changed rows."""

import hashlib
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.schemas import SERVED_SCHEMA, TOTAL_KEY
from tallylake.sources.files import StateLog
from tallylake.sources.served import ServedTable
from tallylake.workspace import create_metadata_df, write_temp_table

log = logging.getLogger(__name__)

BOOKMARK_FOLDER = "_published"
MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


class KeyedStore(Protocol):
    """A table of daily totals whose primary key is the customer and the date."""

    @property
    def identity(self) -> str:
        """A string that uniquely identifies this store."""

    def read(self, dates: Collection[str] | None) -> DataFrame:
        """Read the rows for ``dates``, or all rows if ``None``. The result is empty if the table is missing."""

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows by primary key, creating the table if it is missing."""


@dataclass(frozen=True)
class TableStore:
    """A store backed by another served table, such as one in a consumer's own storage."""

    spark: SparkSession
    root: str

    @property
    def identity(self) -> str:
        return str(self.root)

    def read(self, dates: Collection[str] | None) -> DataFrame:
        return ServedTable(self.spark, self.root).read(dates)

    def upsert(self, rows: DataFrame) -> None:
        ServedTable(self.spark, self.root).upsert(rows)


@dataclass(frozen=True)
class ConnectorStore:
    """A store accessed through a Spark connector whose append mode upserts by key. Executors write in parallel."""

    spark: SparkSession
    connector: str
    options: Mapping[str, str] = field(repr=False)

    @property
    def identity(self) -> str:
        return repr([self.connector, *sorted(self.options.items())])

    def read(self, dates: Collection[str] | None) -> DataFrame:
        try:
            rows = (
                self.spark.read.format(self.connector)
                .options(**self.options)
                .load()
                .to(SERVED_SCHEMA)
            )
        except AnalysisException as error:
            if error.getCondition() not in MISSING_TABLE_ERRORS:
                raise
            return create_metadata_df(self.spark, [], SERVED_SCHEMA)
        return (
            rows
            if dates is None
            else rows.filter(
                F.col("transaction_date").isin([*map(date.fromisoformat, dates)])
            )
        )

    def upsert(self, rows: DataFrame) -> None:
        rows.write.format(self.connector).options(**self.options).mode("append").save()


def publish_changes(
    served: ServedTable, store: KeyedStore, compare_all: bool = False
) -> DataFrame:
    """Upsert new and changed served totals into the store and return them with their ``change_kind``.

    Nothing is deleted. Only dates written since the last successful publish are compared, unless ``compare_all``
    is set. Changes are computed against the store itself, so a restart sends only the remaining rows.
    """
    if not served.exists:
        raise FileNotFoundError(f"no served table at {served.root}")
    store_hash = hashlib.sha256(store.identity.encode()).hexdigest()[:16]
    bookmark = StateLog(served.spark, f"{served.root}/{BOOKMARK_FOLDER}/{store_hash}")
    folders = served.manifest.folders
    dates = None
    if bookmark.state is not None and not compare_all:
        dates = [
            day for day, folder in folders.items() if bookmark.state.get(day) != folder
        ]

    target_rows = (
        store.read(dates)
        .withColumnRenamed("daily_total", "held")
        .withColumn("change_kind", F.lit("update"))
    )
    changes = (
        served.read(dates)
        .join(target_rows, list(TOTAL_KEY), "left")
        .filter(
            F.col("change_kind").isNull()
            | ~F.col("held").eqNullSafe(F.col("daily_total"))
        )
        .fillna("insert", ["change_kind"])
    )
    staged_changes = write_temp_table(changes.drop("held"), "sent")
    store.upsert(staged_changes.drop("change_kind"))
    bookmark.publish(folders)
    log.info("sent %d totals to the keyed store", staged_changes.count())
    return staged_changes
