"""Read the flat Parquet tables of a data folder with explicit schemas.

Each table is a single file or a folder of files, optionally partitioned by any of its columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.sources.files import Folder

BATCH_BYTES_SETTING = "spark.tallylake.microBatchBytes"
DEFAULT_BATCH_BYTES = str(256 * 2**30)

# By default, the streaming file source ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"

TABLE_SCHEMAS = {
    "lake_txns": (
        "transaction_id string, customer_id string, amount double, txn_ts timestamp_ntz, "
        "merchant string, batch_version bigint"
    ),
    "lake_commits": (
        "batch_version bigint, committed_at timestamp_ntz, operation_name string, write_mode string, "
        "partition_by array<string>, read_version bigint, is_blind_append boolean"
    ),
    "landing_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, header_line string",
    "landing_lines": "line_id bigint, file_id bigint, raw_line string",
    "served_totals": "customer_id string, transaction_date date, daily_total float",
    "served_dump_lines": "line_id bigint, raw_line string",
    "commit_log_lines": "table_id bigint, log_version bigint, line_no int, action_json string",
    "import_log_lines": "line_id bigint, table_id bigint, log_version bigint, action_json string",
    "import_file_rows": (
        "row_id bigint, table_id bigint, file_path string, transaction_id string, customer_id string, amount double, "
        "txn_ts timestamp_ntz, merchant string"
    ),
    "txn_reviews": "review_id bigint, transaction_id string, is_faulty boolean",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def has_table(spark: SparkSession, location: str, table_name: str) -> bool:
    """Return whether ``location`` is a data folder containing the given table."""
    return Folder(spark, table_path(location, table_name)).exists()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_parquet(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Stream the Parquet files at ``path`` in micro-batches of roughly ``spark.tallylake.microBatchBytes``."""
    source = Folder(spark, path)
    if not source.exists() or source.is_file():
        # The file source treats a plain path as a directory. A glob also allows a single file or a missing path.
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE, **options
    )
    return reader.parquet(path).select(*StructType.fromDDL(schema).names)
