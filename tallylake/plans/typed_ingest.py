"""Ingest with schema inference: each delivered file's column types are inferred from all of its lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallylake.functions.csv_cells import cell_text
from tallylake.functions.times import parse_iso_or_plain_time
from tallylake.plans.ingest import (
    IngestReport,
    append_by_file,
    resolve_column_names,
    collect_in_arrival_order,
    build_ingest_report,
)
from tallylake.quality.deliveries import profile_column_types
from tallylake.schemas import FIELDS, HEADER_NAMES
from tallylake.sources.deliveries import Deliveries, parse_file_ids, open_deliveries
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.workspace import new_folder_path

STORED_TYPES = {
    "int": IntegerType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def ingest_inferring_types(deliveries: Deliveries, lake: LakeWriter) -> IngestReport:
    """Append each schema-compatible file to the lake as one version, in arrival order.

    New columns keep their inferred types. Integers are compatible with double columns, and any type is
    compatible with string columns. All-null columns are ignored. A rejected file changes neither the data
    nor the schema, and previously ingested files are skipped.
    """
    pending = deliveries.without(parse_file_ids(lake.sources))
    files = collect_in_arrival_order(_profile_files(pending))
    unknown_headers = sorted(
        {name for file in files for name in file.column_names or ()} - set(HEADER_NAMES)
    )
    header_to_column = dict(
        zip(
            [*HEADER_NAMES, *unknown_headers],
            [*FIELDS, *resolve_column_names(unknown_headers)],
        )
    )

    lake_types, accepted, rejected = (
        {field.name: field.dataType for field in lake.schema()},
        {},
        {},
    )
    for file in files:
        file_types = {
            header_to_column[file.column_names[pos]]: STORED_TYPES[dtype]
            for pos, dtype in sorted(file.types or ())
        }
        if reason := _get_rejection_reason(file, file_types, lake_types):
            rejected[file.file_id] = reason
        else:
            accepted[file.file_id] = [
                StructField(name, dtype)
                for name, dtype in file_types.items()
                if name not in lake_types
            ]
            lake_types = file_types | lake_types

    fields = {
        name: StructField(column, lake_types[column])
        for name, column in header_to_column.items()
        if column in lake_types
    }
    commits = append_by_file(
        _parse_typed_rows(pending.only(accepted), fields), accepted, lake
    )
    return build_ingest_report(commits, files, rejected)


def _profile_files(deliveries: Deliveries) -> DataFrame:
    """Return each file's header, line count, malformed-line flag and the inferred types of its non-empty columns."""
    position = F.col("position")
    per_file = profile_column_types(deliveries, parse_iso_or_plain_time).groupBy(
        "file_id"
    )
    file_stats = per_file.agg(
        F.sum(F.when(F.zeroifnull(position) == 0, F.col("all_cells"))).alias(
            "data_lines"
        ),
        F.bool_or(position.isNull()).alias("is_misshapen"),
        F.collect_list(
            F.when(F.col("type").isNotNull(), F.struct(position, "type"))
        ).alias("types"),
    )
    return (
        deliveries.headers()
        .join(file_stats, "file_id", "left")
        .fillna(0, ["data_lines"])
    )


def _get_rejection_reason(
    file: Row, file_types: Mapping[str, DataType], lake_types: Mapping[str, DataType]
) -> str | None:
    if file.column_names is None:
        return "no_header"
    if len(set(file.column_names)) < len(file.column_names):
        return "repeated_column"
    if file.is_misshapen:
        return "bad_lines"
    for name, file_type in file_types.items():
        lake_type = lake_types.get(name, file_type)
        if lake_type not in (file_type, StringType()) and (file_type, lake_type) != (
            IntegerType(),
            DoubleType(),
        ):
            return f"type_clash: {name} is {file_type.simpleString()}, not {lake_type.simpleString()}"
    return None


def _parse_typed_rows(
    deliveries: Deliveries, fields: Mapping[str, StructField]
) -> DataFrame:
    """Parse lines into typed rows, using ``fields`` to map each header name to its target field."""
    positions = {
        f"place_{i}": F.array_position("column_names", name).cast("int") - 1
        for i, name in enumerate(fields)
    }
    typed_columns = []
    for position_col, field in zip(positions, fields.values()):
        text = cell_text(F.get("cells", position_col))
        is_timestamp = field.dataType == TimestampNTZType()
        typed_columns.append(
            (
                parse_iso_or_plain_time(text)
                if is_timestamp
                else text.cast(field.dataType)
            ).alias(field.name)
        )
    return deliveries.cells(**positions).select("file_id", *typed_columns)


def csv_ingest_inferred_types(
    spark: SparkSession,
    data_dir: str,
    new_columns: str = "terminal_no int, channel string",
) -> DataFrame:
    """Ingest the deliveries into a new lake using inferred types, and return its rows including ``new_columns``.

    A column in ``new_columns`` is all null unless the lake stores it with the requested type.
    """
    root = new_folder_path(spark, "lake")
    ingest_inferring_types(open_deliveries(spark, data_dir), LakeWriter(spark, root))
    lake = open_lake(spark, root)
    extra_schema = StructType.fromDDL(new_columns)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in extra_schema
        if field not in lake.schema().fields
    }
    return (
        lake.rows(["file_id"])
        .withColumns(missing_columns)
        .select("file_id", *FIELDS, *extra_schema.names)
    )
