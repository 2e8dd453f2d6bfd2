"""Read CSV deliveries line by line, resolving columns by the names in each file's header.

Deliveries are read from CSV files or from the ``landing_files`` and ``landing_lines`` tables.
In both cases the lines of a large file are distributed across many tasks.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.csv_cells import (
    cell_text,
    is_blank,
    parse_decimal,
    split_cells,
)
from tallylake.functions.evaluation import with_pushdown_barrier
from tallylake.functions.times import parse_iso_time
from tallylake.operators.joins import fits_broadcast
from tallylake.operators.skew import HotKeys, find_hot_keys, lookup_join
from tallylake.schemas import HEADER_NAMES
from tallylake.sources.csv_files import land_csv_files
from tallylake.sources.tables import has_table, read_table, stream_table
from tallylake.workspace import collect_metadata

STORED = "stored"
FILE_SOURCE_PREFIX = "file:"


def to_file_sources(file_ids: Iterable[int]) -> list[str]:
    """Return the source names that a commit records when it ingests these files."""
    return [f"{FILE_SOURCE_PREFIX}{file_id}" for file_id in sorted(file_ids)]


def parse_file_ids(sources: Collection[str]) -> set[int]:
    """Extract the file IDs from a lake's ingested source names."""
    return {
        int(name.removeprefix(FILE_SOURCE_PREFIX))
        for name in sources
        if name.startswith(FILE_SOURCE_PREFIX)
    }


def in_files(file_ids: Collection[int]) -> Column:
    return F.col("file_id").isin(list(file_ids))


def parse_header_names() -> Column:
    """Split ``header_line`` into raw column names; null if the file has no header."""
    return F.when(~is_blank(F.col("header_line")), F.split("header_line", ","))


def names_are_distinct() -> Column:
    return F.size(F.array_distinct("column_names")) == F.size("column_names")


def unknown_names() -> Column:
    return F.array_except("column_names", F.lit(list(HEADER_NAMES)))


def is_valid_header() -> Column:
    """Check that a header has no duplicate or unknown names, ignoring order, case and missing columns."""
    return names_are_distinct() & (F.size(unknown_names()) == 0)


@dataclass(frozen=True)
class Deliveries:
    """Delivered ``files`` and their data ``lines``, which may be a streaming DataFrame.

    ``hot_files`` holds the skewed join keys (very long files), or ``None`` if ``files`` is small enough to broadcast.
    """

    files: DataFrame
    lines: DataFrame
    hot_files: HotKeys | None

    def only(self, file_ids: Collection[int]) -> "Deliveries":
        return self._where(in_files(file_ids))

    def without(self, file_ids: Collection[int]) -> "Deliveries":
        return self._where(~in_files(file_ids)) if file_ids else self

    def _where(self, condition: Column) -> "Deliveries":
        return Deliveries(
            self.files.filter(condition), self.lines.filter(condition), self.hot_files
        )

    def headers(self) -> DataFrame:
        """Return the files with their lowercase ``column_names``, which is null if there is no header."""
        lowercase_names = F.when(
            parse_header_names().isNotNull(), F.split(F.lower("header_line"), ",")
        )
        return self.files.withColumn("column_names", lowercase_names)

    def fitting_files(self) -> list[int]:
        """Return the IDs of the files with a valid header, which are the source of ``good_rows``."""
        return [
            row.file_id
            for row in collect_metadata(
                self.headers().filter(is_valid_header()).select("file_id"), "files"
            )
        ]

    def cells(self, **file_columns: Column) -> DataFrame:
        """Join non-blank lines to their files. ``cells`` is null unless the field count matches the header.

        ``file_columns`` are extra columns derived from ``headers()`` and computed once per file. A batch
        job leaves lines with no matching file for a later run; a stream reads each line only once, so it
        keeps them.
        """
        files_df = (
            self.headers()
            .withColumns({"width": F.array_size("column_names"), **file_columns})
            .drop("column_names")
        )
        lines_df = self.lines.filter(~is_blank(F.col("raw_line")))
        hot_keys = self.hot_files
        how = "left" if lines_df.isStreaming else "inner"
        joined_df = (
            lines_df.join(F.broadcast(files_df), "file_id", how)
            if hot_keys is None
            else lookup_join(lines_df, files_df, hot_keys, how)
        )
        split_df = joined_df.withColumn("cells", split_cells(F.col("raw_line")))
        return split_df.withColumn(
            "cells", F.when(F.array_size("cells") == F.col("width"), F.col("cells"))
        )

    def parse(
        self, header_condition: Column, extra_names: Sequence[str] = ()
    ) -> DataFrame:
        """Parse each non-blank line into a ``status`` and the five transaction fields.

        The status is ``stored`` for a valid line whose header meets ``header_condition``, otherwise the first error:
        ``unlisted_file``, ``bad_header``, ``bad_shape``, ``bad_amount``, ``bad_timestamp``.
        Values of the columns in ``extra_names`` are returned in the ``further_cells`` array.
        """
        extra_columns = {
            f"further_{index}": name for index, name in enumerate(extra_names)
        }
        column_mapping = {**{name: name for name in HEADER_NAMES}, **extra_columns}
        # Each mapped column first holds its header index, then the raw cell, then the cell's text.
        positions = {
            column: F.array_position("column_names", name).cast("int") - 1
            for column, name in column_mapping.items()
        }
        is_usable = F.coalesce(header_condition, F.lit(False))
        typed_df = (
            self.cells(is_usable=is_usable, **positions)
            .withColumns({column: F.get("cells", column) for column in column_mapping})
            .withColumns(
                {column: cell_text(F.col(column)) for column in column_mapping}
            )
            .withColumns(
                {
                    "number": parse_decimal(F.col("amount")),
                    "txn_ts": parse_iso_time(F.col("timestamp")),
                }
            )
        )
        status = (
            F.when(F.col("is_usable").isNull(), "unlisted_file")
            .when(~F.col("is_usable"), "bad_header")
            .when(F.col("cells").isNull(), "bad_shape")
            .when(F.col("amount").isNotNull() & F.col("number").isNull(), "bad_amount")
            .when(
                F.col("timestamp").isNotNull() & F.col("txn_ts").isNull(),
                "bad_timestamp",
            )
            .otherwise(STORED)
        )
        parsed_columns = with_pushdown_barrier(
            status.alias("status"),
            "transaction_id",
            "customer_id",
            F.col("number").alias("amount"),
            "txn_ts",
            "merchant",
            F.array(*extra_columns).cast("array<string>").alias("further_cells"),
        )
        return typed_df.select(
            "line_id", "file_id", "arrived_at", "raw_line", parsed_columns
        )

    @cached_property
    def parsed(self) -> DataFrame:
        """The parsed lines, with headers validated against the lake's schema."""
        return self.parse(is_valid_header())

    def good_rows(self, file_ids: Collection[int] | None = None) -> DataFrame:
        """Return the valid rows of files with a valid header, optionally restricted to ``file_ids``."""
        valid_df = self.parsed.filter(F.col("status") == STORED)
        return valid_df if file_ids is None else valid_df.filter(in_files(file_ids))


def open_deliveries(
    spark: SparkSession, location: str, excluded_ids: Collection[int] = ()
) -> Deliveries:
    """Open a CSV file, a CSV folder, an export or a folder of landing tables, skipping files in ``excluded_ids``."""
    if has_table(spark, location, "landing_files"):
        files_df, lines_df = (
            read_table(spark, location, name)
            for name in ("landing_files", "landing_lines")
        )
    else:
        files_df, lines_df = land_csv_files(spark, location, excluded_ids)
    hot_keys = (
        None if fits_broadcast(files_df) else find_hot_keys(lines_df, ["file_id"])
    )
    return Deliveries(files_df, lines_df, hot_keys).without(excluded_ids)


def stream_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Stream the landed lines. Lines that arrive before their file is listed are treated as invalid."""
    return replace(
        open_deliveries(spark, data_dir),
        lines=stream_table(spark, data_dir, "landing_lines"),
    )
