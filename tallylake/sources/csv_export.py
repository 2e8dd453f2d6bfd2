"""Read and write CSV exports in the delivery format.

An export location contains numbered folders, and readers use the latest complete one. A new export
therefore replaces the previous one atomically, and a failed export leaves it in place.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylake.schemas import FIELDS, HEADER_NAMES, TRANSACTION_SCHEMA
from tallylake.sources.files import Folder

EXPORT_PREFIX = "export-"

CSV_SCHEMA = StructType(
    [
        StructField(name, field.dataType)
        for name, field in zip(HEADER_NAMES, TRANSACTION_SCHEMA)
    ]
)
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is NUL, which would corrupt strings containing both a NUL and a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def write_export(df: DataFrame, location: str) -> str:
    """Write transactions as a new export at ``location`` and return the path of its CSV folder."""
    existing_exports = _list_export_names(Folder(df.sparkSession, location))
    export_number = (
        int(existing_exports[-1].removeprefix(EXPORT_PREFIX)) + 1
        if existing_exports
        else 0
    )
    export_path = f"{location}/{EXPORT_PREFIX}{export_number:08d}"
    export_df = (
        df.select(*FIELDS).withColumn("amount", _format_amount()).toDF(*HEADER_NAMES)
    )
    export_df.write.options(**CSV_OPTIONS).csv(export_path)
    return export_path


def has_exports(spark: SparkSession, location: str) -> bool:
    return bool(_list_export_names(Folder(spark, location)))


def get_current_export(spark: SparkSession, location: str) -> str:
    """Return the path of the latest complete export."""
    folder = Folder(spark, location)
    for name in reversed(_list_export_names(folder)):
        if folder.exists(f"{name}/_SUCCESS"):
            return f"{folder.location}/{name}"
    raise FileNotFoundError(f"no complete export at {location}")


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the current export's transactions. Empty strings become null, and timestamps have second precision."""
    reader = spark.read.schema(CSV_SCHEMA).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )
    return reader.csv(get_current_export(spark, location)).toDF(*FIELDS)


def _list_export_names(folder: Folder) -> list[str]:
    return folder.names(EXPORT_PREFIX + "[0-9]" * 8)


def _format_amount() -> Column:
    """Format whole-cent amounts as plain decimals, avoiding Spark's scientific notation for large doubles."""
    amount = F.col("amount")
    decimal = amount.try_cast("decimal(11,2)")
    return F.when(
        (F.abs(amount) >= 1e7) & (decimal == amount), decimal.cast("string")
    ).otherwise(amount.cast("string"))
