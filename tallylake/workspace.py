"""Helpers for storing intermediate results and moving metadata between the driver and DataFrames.

Intermediate data always goes to the shared folder named by ``spark.checkpoint.dir``, so that it
survives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_temp_table(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed and its scans can be pruned.
    """
    path = new_folder_path(df.sparkSession, prefix)
    if partition_by is None:
        return store(df, path)
    df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_temp_table_with_count(
    df: DataFrame, prefix: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Call ``write_temp_table`` and, in the same pass, count all rows or those matching ``condition``."""
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if condition is None else condition)
    return (
        write_temp_table(df.observe(observation, count_expr.alias("rows")), prefix),
        observation.get["rows"],
    )


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect metadata (one row per commit, file or date), raising if it exceeds ``MAX_METADATA_ROWS``."""
    rows = df.take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(f"more than {MAX_METADATA_ROWS} {description}")
    return rows


def create_metadata_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from metadata records, with exact size statistics for join planning."""
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
