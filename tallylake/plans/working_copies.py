"""Writable shallow clones of a data folder's tables. The source folder is never modified.

Clones are stored in the shared folder and reference the original data, so creating one copies no rows.
"""

from pyspark.sql import SparkSession

from tallylake.sources.lake import open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.served import ServedTable
from tallylake.workspace import new_folder_path


def create_working_lake(spark: SparkSession, data_dir: str) -> LakeWriter:
    return LakeWriter.continuing(
        open_lake(spark, data_dir), new_folder_path(spark, "lake")
    )


def create_working_served_table(spark: SparkSession, data_dir: str) -> ServedTable:
    return ServedTable.continuing(spark, data_dir, new_folder_path(spark, "served"))
