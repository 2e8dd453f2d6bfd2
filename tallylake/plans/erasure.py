"""Erasure of dormant customers from every version of a lake and from a served table.

Stored files are immutable, so the job writes new copies of both tables that never contain the erased
rows. Once consumers have migrated to the copies, the owner deletes the originals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import transaction_date
from tallylake.operators.joins import join_null_safe
from tallylake.operators.skew import broadcast_or_lookup_join
from tallylake.sources.files import StateLog
from tallylake.sources.lake import open_lake, read_stored_rows
from tallylake.sources.lake_writer import LakeWriter, StagedWrite
from tallylake.sources.served import ServedTable, read_served
from tallylake.workspace import create_metadata_df, new_folder_path, write_temp_table

RECEIPT_KEY = ("store_name", "batch_version", "transaction_date")


def erase_dormant_customers(
    spark: SparkSession,
    lake_location: str,
    served_location: str,
    output_dir: str,
    cutoff: date,
) -> DataFrame:
    """Write ``output_dir/lake`` and ``output_dir/served``, excluding customers with no rows on or after ``cutoff``.

    Only served rows and rows of committed versions count as activity; rows with a null customer are kept. Version
    numbers are preserved. After an interruption, a rerun resumes at the first incomplete step. Returns a receipt
    with the counts of erased and remaining rows (read back from the output) per table, version and date.
    """
    source_lake = open_lake(spark, lake_location)
    source_served_df = read_served(spark, served_location)
    target_lake = LakeWriter(spark, f"{output_dir}/lake")
    target_served = ServedTable(spark, f"{output_dir}/served")
    checkpoint = StateLog(spark, f"{output_dir}/_progress")
    params = [cutoff.isoformat(), source_lake.latest_version]
    if checkpoint.state and checkpoint.state["order"] != params:
        raise ValueError(
            f"{output_dir} holds an erasure with another cutoff, or of another version"
        )

    lake_df = read_stored_rows(source_lake)
    before_df = _entries(lake_df, source_served_df)
    is_committed = F.col("batch_version").isNull() | F.col("batch_version").isin(
        source_lake.versions
    )
    activity_df = before_df.groupBy("customer_id").agg(
        F.count_if(is_committed & (F.col("transaction_date") >= cutoff)).alias("n")
    )
    dormant_df = write_temp_table(
        activity_df.filter("n = 0").select("customer_id").dropna(), "dormant"
    )

    def exclude_dormant(df: DataFrame) -> DataFrame:
        return broadcast_or_lookup_join(df, dormant_df, ["customer_id"], "left_anti")

    if not checkpoint.state:
        staged = target_lake.stage_versions(
            exclude_dormant(lake_df), source_lake.added_fields()
        )
        checkpoint.publish(
            {
                "order": params,
                "staged": {version: vars(write) for version, write in staged.items()},
            }
        )
    staged = {
        int(version): StagedWrite(**write)
        for version, write in checkpoint.state["staged"].items()
    }
    if not target_lake.commits:
        target_lake.mirror(source_lake, staged)
    if not target_served.exists:
        target_served.replace_dates(exclude_dormant(source_served_df))

    paths = [f"{target_lake.root}/{write.data_folder}" for write in staged.values()]
    reader = spark.read.schema(lake_df.schema)
    remaining_df = (
        reader.parquet(*paths)
        if paths
        else create_metadata_df(spark, [], lake_df.schema)
    )
    return _build_erasure_receipt(
        before_df, _entries(remaining_df, target_served.read()), dormant_df
    )


def _entries(lake_df: DataFrame, served_df: DataFrame) -> DataFrame:
    """Union both tables, keeping only the receipt key and customer id of each row."""
    lake_keys_df = lake_df.select(
        F.lit("lake").alias("store_name"),
        "batch_version",
        transaction_date(),
        "customer_id",
    )
    served_keys_df = served_df.select(
        F.lit("served").alias("store_name"), "transaction_date", "customer_id"
    )
    return lake_keys_df.unionByName(served_keys_df, allowMissingColumns=True)


def _build_erasure_receipt(
    before_df: DataFrame, after_df: DataFrame, dormant_df: DataFrame
) -> DataFrame:
    flagged_df = broadcast_or_lookup_join(
        before_df,
        dormant_df.withColumn("erased", F.col("customer_id")),
        ["customer_id"],
        "left",
    )
    erased_counts_df = flagged_df.groupBy(*RECEIPT_KEY).agg(
        F.count("erased").alias("rows_erased"),
        F.count_distinct("erased").alias("customers_erased"),
    )
    remaining_counts_df = after_df.groupBy(*RECEIPT_KEY).agg(
        F.count("*").alias("rows_left")
    )
    return join_null_safe(
        erased_counts_df, remaining_counts_df, RECEIPT_KEY, "left"
    ).fillna(0, ["rows_left"])


def dormant_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 3, 31),
    served_dir: str | None = None,
) -> DataFrame:
    """Erase customers with no activity since ``cutoff`` from copies of both tables and return the receipt.

    ``batch_version`` is null for the served table. Erased and remaining rows sum to the original row count.
    """
    return erase_dormant_customers(
        spark,
        data_dir,
        served_dir or data_dir,
        new_folder_path(spark, "erased"),
        cutoff,
    )
