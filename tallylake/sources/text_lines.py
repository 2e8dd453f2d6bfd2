"""Read text files as numbered lines, without forcing each file into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.joins import broadcast_if_small
from tallylake.workspace import materialize, new_folder_path, store


def read_numbered_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return each ``raw_line`` with its file's ``path`` and a ``line_id`` that starts at 0 in each file.

    IDs are consecutive for a file read by one task. For a file with multiple splits, they increase with gaps.
    """
    raw_df = spark.read.text(list(patterns)).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("raw_line"),
    )
    # Persist the generated IDs: they depend on how Spark splits the files, which may differ between scans.
    lines_df = store(raw_df, new_folder_path(spark, "lines"))
    block_keys = ["file_path", "file_block_start"]
    block_starts_df = lines_df.groupBy(*block_keys).agg(
        F.min("serial").alias("first_serial")
    )
    blocks_df = materialize(
        block_starts_df.withColumn("path", decode_path(F.col("file_path")))
    )
    # A block of n bytes has at most n + 1 lines, so doubling its offset prevents overlapping ID ranges.
    line_id = 2 * F.col("file_block_start") + F.col("serial") - F.col("first_serial")
    return lines_df.join(broadcast_if_small(blocks_df), block_keys).select(
        "path", line_id.alias("line_id"), "raw_line"
    )


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path. Unlike query string decoding, this preserves plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
