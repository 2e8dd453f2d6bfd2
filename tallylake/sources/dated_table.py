"""A keyed, date-partitioned Parquet table that is updated by replacing whole partitions.

Each update writes the affected partitions to a new folder and then publishes a manifest that maps
each date to its folder. Updates are atomic for readers, and their cost scales with the affected
partitions rather than the size of the table. Only one job may write to a
table at a time.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.schemas import SchemaMismatchError, conform_to_schema
from tallylake.session import SMALL_PARTITION_SETTINGS, step_defaults
from tallylake.sources.files import Folder, NewFolder, StateLog
from tallylake.workspace import collect_metadata, create_metadata_df

MANIFEST_FOLDER = "_manifests"
DRAFT_FOLDER = "_drafts"


class InvalidKeyError(ValueError):
    """The input has a duplicate key or a null in a required key column. The table is unchanged."""


@dataclass(frozen=True)
class Manifest:
    """The metadata that defines a table snapshot.

    ``folders`` maps each written date to its write folder, or to ``None`` once the partition is
    cleared. All other dates are read from ``base_path``, the table this one was initialized from.
    ``progress`` is the writer's checkpoint, such as the last version it applied. ``offers`` holds
    a checksum of the input rows for each date that was last modified by an upsert.
    """

    columns: Sequence[str] = ()
    base_path: str | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    progress: int | None = None
    offers: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Draft:
    """A staged upsert: its data is written but its ``manifest`` is unpublished. ``notes`` is writer metadata."""

    manifest: Manifest
    notes: dict[str, str]


class DatePartitionedTable:
    """A date-partitioned table at ``root``, empty until the first write creates it. Dates are ISO strings."""

    # Columns that consumers use for lookups. They must not be null, and each file is sorted by them.
    lookup_columns: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        date_column: str,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.schema = schema
        self.key = list(dict.fromkeys([date_column, *key]))
        self.date_column = date_column
        self._data = f"{self.root}/data"
        self._manifests = StateLog(spark, f"{self.root}/{MANIFEST_FOLDER}")

    @property
    def exists(self) -> bool:
        return self._manifests.state is not None

    @property
    def manifest(self) -> Manifest:
        return (
            Manifest(**self._manifests.state)
            if self.exists
            else Manifest(self.schema.names)
        )

    @property
    def progress(self) -> int | None:
        return self.manifest.progress

    def has_applied(self, step: int) -> bool:
        """Return whether the writer's checkpoint has reached ``step``."""
        return self.progress is not None and step <= self.progress

    def take_over(self, base_path: str) -> None:
        """Initialize the table, if it does not exist, from a flat Parquet table, which is left unchanged."""
        if not self.exists:
            self.publish(
                replace(
                    self.manifest, base_path=Folder(self.spark, base_path).absolute()
                )
            )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, only those partitions are listed and scanned."""
        folders_by_date = self.manifest.folders
        paths = [
            f"{self._data}/{folders_by_date[day]}/{self.date_column}={day}"
            for day in (folders_by_date if dates is None else dates)
            if folders_by_date.get(day)
        ]
        if paths:
            reader = self.spark.read.schema(self.schema).option("basePath", self._data)
            rows = reader.parquet(*paths).select(*self.schema.names)
        else:
            rows = create_metadata_df(self.spark, [], self.schema)
        if self.manifest.base_path is None:
            return rows
        base_filter = (
            ~self._on(folders_by_date)
            if dates is None
            else self._on(set(dates) - set(folders_by_date))
        )
        base_df = self.spark.read.schema(self.schema).parquet(self.manifest.base_path)
        return rows.unionByName(base_df.filter(base_filter))

    def _on(self, dates: Collection[str]) -> Column:
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
        return (
            F.expr(f"{self.date_column} IN ({date_literals})")
            if dates
            else F.lit(False)
        )

    def dates_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct non-null dates in ``rows``."""
        dates_df = (
            rows.select(self.date_column)
            .dropna()
            .distinct()
            .select(F.col(self.date_column).cast("string"))
        )
        return [row[0] for row in collect_metadata(dates_df, "dates")]

    def upsert(
        self,
        rows: DataFrame,
        progress: int | None = None,
        notes: dict[str, str] | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, replacing existing rows with the same key.

        A partition whose input is the same as in its last upsert is neither read nor written. The input is
        evaluated twice, so materialize it first if it is expensive. If source metadata is passed in ``notes``,
        an upsert that is interrupted after writing its data leaves a recoverable ``draft``.
        """
        rows = conform_to_schema(rows, self.schema)
        checksums = self._digests(rows)
        unchanged_dates = {
            day for day, _ in checksums.items() & self.manifest.offers.items()
        }
        updates_df = rows.filter(
            ~self._on(unchanged_dates).eqNullSafe(True)
        ).withColumn("_is_new", F.lit(True))
        existing_df = self.read(checksums.keys() - unchanged_dates).withColumn(
            "_is_new", F.lit(False)
        )
        latest_values = (
            F.max_by(name, "_is_new").alias(name)
            for name in self.schema.names
            if name not in self.key
        )
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy(*self.key)
            .agg(*latest_values, F.count_if("_is_new").alias("_offers"))
        )
        unique_key_check = F.when(
            F.col("_offers") > 1, F.raise_error("a key comes twice")
        ).otherwise(True)
        manifest = self._with_dates(
            merged_df.filter(unique_key_check).drop("_offers"), (), progress
        )
        manifest = replace(manifest, offers=manifest.offers | checksums)
        if notes:
            self._drafts().publish(
                {
                    "follows": asdict(self.manifest),
                    "manifest": asdict(manifest),
                    "notes": notes,
                }
            )
        self.publish(manifest)

    def draft(self) -> Draft | None:
        """Return an interrupted upsert's draft, unless the table has since changed or a staged partition is missing."""
        record = self._drafts().state
        if record is None or record["follows"] != asdict(self.manifest):
            return None
        manifest = Manifest(**record["manifest"])
        staged_folders = self._folders_of(manifest) - self._folders_of(self.manifest)
        is_complete = staged_folders and all(
            map(Folder(self.spark, self._data).exists, staged_folders)
        )
        return Draft(manifest, record["notes"]) if is_complete else None

    def _drafts(self) -> StateLog:
        return StateLog(self.spark, f"{self.root}/{DRAFT_FOLDER}")

    def _folders_of(self, manifest: Manifest) -> set[str]:
        return {
            f"{write_folder}/{self.date_column}={day}"
            for day, write_folder in manifest.folders.items()
        }

    def _digests(self, rows: DataFrame) -> dict[str, str]:
        """Compute an order-independent checksum per date from the row count and the sum of row hashes."""
        row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
            "decimal(20, 0)"
        )
        grouped_by_date = rows.dropna(subset=[self.date_column]).groupBy(
            F.col(self.date_column).cast("string")
        )
        return dict(
            collect_metadata(
                grouped_by_date.agg(F.concat_ws("/", F.count("*"), F.sum(row_hash))),
                "dates",
            )
        )

    def replace_dates(
        self, rows: DataFrame, dates: Collection[str] = (), progress: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``dates``."""
        self.publish(self._with_dates(rows, dates, progress))

    def _with_dates(
        self, rows: DataFrame, dates: Collection[str], progress: int | None
    ) -> Manifest:
        """Stage a partition overwrite (see ``replace_dates``) and return its unpublished manifest."""
        if self.manifest.columns != self.schema.names:
            raise SchemaMismatchError(
                f"{self.root} is kept by another job, with the columns {self.manifest.columns}"
            )
        folder = self._write(conform_to_schema(rows, self.schema))
        written_partitions = {
            name.split("=")[1]: folder.name
            for name in folder.names(f"{self.date_column}=*")
        }
        changed_partitions = {**dict.fromkeys(dates), **written_partitions}
        return replace(
            self.manifest,
            folders=self.manifest.folders | changed_partitions,
            progress=self.progress if progress is None else progress,
            offers={
                day: checksum
                for day, checksum in self.manifest.offers.items()
                if day not in changed_partitions
            },
        )

    def _write(self, rows: DataFrame) -> NewFolder:
        required_columns = (self.date_column, *self.lookup_columns)
        validated_df = rows.withColumns(
            {
                name: F.coalesce(name, F.raise_error(f"{name} is null"))
                for name in required_columns
            }
        )
        # Rebalance to produce few files per date while still splitting dates that are too large for one task.
        sorted_df = validated_df.hint(
            "rebalance", self.date_column
        ).sortWithinPartitions(*required_columns)
        folder = NewFolder(self.spark, self._data, "write=w")
        try:
            with step_defaults(self.spark, SMALL_PARTITION_SETTINGS):
                sorted_df.write.partitionBy(self.date_column).parquet(folder.location)
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise InvalidKeyError(
                f"{self.root}: {error.getMessageParameters()['errorMessage']}"
            ) from error
        return folder

    def publish(self, manifest: Manifest) -> None:
        """Atomically make ``manifest`` the current snapshot."""
        self._manifests.publish(asdict(manifest))

    def superseded_folders(self) -> list[str]:
        """List folders superseded by later writes or orphaned by interrupted ones. Only older snapshots need them.

        The folders of a ``draft`` are excluded as long as it can still be published.
        """
        referenced_folders = self._folders_of(self.manifest)
        if draft := self.draft():
            referenced_folders |= self._folders_of(draft.manifest)
        existing_folders = (
            f"{write_folder}/{partition}"
            for write_folder in Folder(self.spark, self._data).names()
            for partition in Folder(self.spark, f"{self._data}/{write_folder}").names(
                f"{self.date_column}=*"
            )
        )
        return [
            f"{self._data}/{folder}"
            for folder in existing_folders
            if folder not in referenced_folders
        ]
