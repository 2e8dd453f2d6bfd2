"""Helpers for building small data directories and DataFrames in tests."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.tables import TABLE_SCHEMAS, table_path

BASE_TIMESTAMP = datetime(2025, 3, 10, 12)
BASE_DATE = BASE_TIMESTAMP.date()
TRANSACTION_SCHEMA = TABLE_SCHEMAS["lake_txns"].removesuffix(", batch_version bigint")

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "float": pa.float32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema_ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str = TRANSACTION_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl), schema_ddl)


def add_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Add one Parquet file to a table in a data directory."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to a data directory, leaving unspecified tables empty."""
    for table_name in TABLE_SCHEMAS:
        add_parquet_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def txn(
    transaction_id, amount=10.0, customer="C1", time=BASE_TIMESTAMP, merchant="STORE_1"
) -> tuple:
    return (transaction_id, customer, amount, time, merchant)


def commit(version: int, mode: str = "Append", time: datetime | None = None) -> tuple:
    """Build a ``lake_commits`` row; ``time`` defaults to ``version`` days after ``BASE_TIMESTAMP``."""
    time = time or BASE_TIMESTAMP + timedelta(days=version)
    return (
        version,
        time,
        "WRITE",
        mode,
        [],
        version - 1 if version else None,
        mode == "Append",
    )


def write_lake(data_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write a data directory containing a single-version lake with the given rows."""
    return write_tables(
        data_dir, lake_txns=[(*row, 0) for row in rows], lake_commits=[commit(0)]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
