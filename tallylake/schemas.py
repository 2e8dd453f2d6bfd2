"""Shared schemas and schema enforcement. All timestamps are UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_SCHEMA = (
    StructType()
    .add("transaction_id", StringType())
    .add("customer_id", StringType())
    .add("amount", DoubleType())
    .add("txn_ts", TimestampNTZType())
    .add("merchant", StringType())
)
FIELDS = tuple(TRANSACTION_SCHEMA.names)

# The same five fields, as named in a delivery's CSV header.
HEADER_NAMES = ("transaction_id", "customer_id", "amount", "timestamp", "merchant")

SERVED_SCHEMA = (
    StructType()
    .add("customer_id", StringType())
    .add("transaction_date", DateType())
    .add("daily_total", FloatType())
)
TOTAL_KEY = ("customer_id", "transaction_date")


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema is incompatible with the target table."""


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, including any dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with additional nullable columns."""
    return StructType(
        [
            *schema,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, filling missing columns with null.

    Unknown columns and type mismatches raise ``SchemaMismatchError``: nothing is silently dropped or cast.
    """
    expected_types = {field.name: field.dataType for field in schema}
    errors = [
        (
            f"unknown column {field.name}"
            if field.name not in expected_types
            else f"{field.name} is {field.dataType.simpleString()}, not {expected_types[field.name].simpleString()}"
        )
        for field in df.schema
        if expected_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                F.col(quoted(name))
                if name in existing_columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in expected_types.items()
        )
    )
