"""Read and parse database shell dumps of served totals, which are comma-separated and space-padded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.csv_cells import parse_decimal
from tallylake.functions.evaluation import with_pushdown_barrier
from tallylake.functions.times import parse_date
from tallylake.schemas import SERVED_SCHEMA
from tallylake.sources.files import escape_glob
from tallylake.sources.tables import has_table, read_table
from tallylake.sources.text_lines import read_numbered_lines

PADDING = " \r"
NULL_TEXT = "null"


def open_listing(spark: SparkSession, location: str) -> DataFrame:
    """Read ``raw_line`` and ``line_id`` from a data folder's ``served_dump_lines`` or from a single text file."""
    if has_table(spark, location, "served_dump_lines"):
        return read_table(spark, location, "served_dump_lines")
    return read_numbered_lines(spark, [escape_glob(str(location))]).drop("path")


def parse_listing(lines: DataFrame) -> DataFrame:
    """Parse lines into key columns and ``listed_total``, skipping blanks and headers. Malformed lines yield nulls."""
    columns = SERVED_SCHEMA.names
    trimmed_cols = (
        F.btrim(F.get("cells", index), F.lit(PADDING)).alias(name)
        for index, name in enumerate(columns)
    )
    customer_id, raw_date, raw_total, num_cells = map(F.col, [*columns, "width"])
    is_blank = (num_cells == 1) & (customer_id == "")
    is_header = (num_cells == len(columns)) & (F.array(*columns) == F.lit(columns))
    is_valid = (
        (num_cells == len(columns))
        & (customer_id != "")
        & F.col("day").isNotNull()
        & (F.col("number").isNotNull() | (raw_total == NULL_TEXT))
    )
    output_cols = {
        "customer_id": customer_id,
        "transaction_date": F.col("day"),
        "listed_total": F.col("number"),
    }
    return (
        lines.withColumn("cells", F.split("raw_line", ","))
        .select(
            "line_id",
            with_pushdown_barrier(*trimmed_cols, F.size("cells").alias("width")),
        )
        .filter(~is_blank & ~is_header)
        .withColumns({"day": parse_date(raw_date), "number": parse_decimal(raw_total)})
        .select(
            "line_id",
            with_pushdown_barrier(
                *(
                    F.when(is_valid, col).alias(name)
                    for name, col in output_cols.items()
                )
            ),
        )
    )
