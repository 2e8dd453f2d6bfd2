"""Pre-ingest validation and column type inference for delivered files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.csv_cells import PLAIN_DECIMAL_PATTERN, cell_text
from tallylake.functions.times import parse_iso_time
from tallylake.schemas import HEADER_NAMES
from tallylake.sources.deliveries import (
    STORED,
    Deliveries,
    is_valid_header,
    parse_header_names,
    names_are_distinct,
    open_deliveries,
    unknown_names,
)

ACCEPTED = "accepted"

# Cell types are bit flags, so a single bit_or aggregate finds all the types in a column.
WHOLE_NUMBER, FRACTION, TIME, TEXT = 1, 2, 4, 8


def validate_files(
    deliveries: Deliveries, parsed_lines: DataFrame | None = None
) -> DataFrame:
    """Return a ``verdict`` for each file, with its unknown columns, missing columns and invalid line count.

    ``parsed_lines`` is an optional materialized copy of the parsed lines.
    """
    lines = deliveries.parsed if parsed_lines is None else parsed_lines
    is_invalid = F.col("status") != STORED
    per_file = lines.groupBy("file_id").agg(
        F.count("*").alias("data_lines"),
        F.count_if(is_invalid).alias("bad_lines"),
        F.min(F.when(is_invalid, F.col("line_id"))).alias("first_bad_line_id"),
    )
    verdict = (
        F.when(F.col("column_names").isNull(), "no_header")
        .when(~names_are_distinct(), "repeated_column")
        .when(~is_valid_header(), "unknown_column")
        .when(F.col("bad_lines") > 0, "bad_lines")
        .otherwise(ACCEPTED)
    )
    missing_names = F.array_except(F.lit(list(HEADER_NAMES)), "column_names")
    return (
        deliveries.headers()
        .join(per_file, "file_id", "left")
        .fillna(0, ["data_lines", "bad_lines"])
        .select(
            "file_id",
            "file_name",
            "arrived_at",
            verdict.alias("verdict"),
            F.array_join(F.sort_array(unknown_names()), ",").alias("unknown_columns"),
            F.array_join(F.sort_array(missing_names), ",").alias("missing_columns"),
            "data_lines",
            F.when(is_valid_header(), F.col("bad_lines")).alias("bad_lines"),
            F.when(is_valid_header(), F.col("first_bad_line_id")).alias(
                "first_bad_line_id"
            ),
        )
    )


def profile_column_types(
    deliveries: Deliveries, parse_time: Callable[[Column], Column] = parse_iso_time
) -> DataFrame:
    """Count total and non-null cells and infer the narrowest ``type`` for each ``file_id`` and ``position``.

    The type is null if every cell is null. Lines that don't match their header's shape are counted under a null position.
    """
    text = F.col("text")
    type_mask = F.bit_or(
        F.when(text.isNull(), 0)
        .when(
            text.rlike(PLAIN_DECIMAL_PATTERN),
            F.when(text.contains("."), FRACTION).otherwise(WHOLE_NUMBER),
        )
        .when(parse_time(text).isNotNull(), TIME)
        .otherwise(TEXT)
    )
    inferred_type = (
        F.when(type_mask == WHOLE_NUMBER, "int")
        .when(type_mask.isin(FRACTION, FRACTION | WHOLE_NUMBER), "double")
        .when(type_mask == TIME, "timestamp")
        .when(type_mask != 0, "string")
    )
    return (
        deliveries.cells()
        .select("file_id", F.posexplode_outer("cells").alias("position", "cell"))
        .withColumn("text", cell_text(F.col("cell")))
        .groupBy("file_id", "position")
        .agg(
            F.count("*").alias("all_cells"),
            F.count(text).alias("filled_cells"),
            inferred_type.alias("type"),
        )
    )


def infer_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type that fits all non-null cells, for each column of each file."""
    columns = deliveries.files.select(
        "file_id", F.posexplode(parse_header_names()).alias("position", "column_name")
    )
    return (
        columns.join(profile_column_types(deliveries), ["file_id", "position"], "left")
        .fillna(0, ["filled_cells", "all_cells"])
        .select(
            "file_id",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.coalesce("type", F.lit("string")).alias("inferred_type"),
            "filled_cells",
            (F.col("all_cells") - F.col("filled_cells")).alias("null_cells"),
        )
    )


def delivery_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the lake would accept each delivered file, with the reason for any rejection."""
    return validate_files(open_deliveries(spark, data_dir)).drop(
        "file_name", "arrived_at"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its lines."""
    return infer_types(open_deliveries(spark, data_dir))
