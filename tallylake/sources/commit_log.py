"""Read and parse the raw JSON commit logs of lake tables, which contain one action per line.

Every value is read as a string and cast afterwards, so a malformed value becomes null without
invalidating the rest of its action.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.evaluation import with_pushdown_barrier
from tallylake.sources.tables import has_table, read_table
from tallylake.sources.text_lines import read_numbered_lines

LINE_KEY = ("table_id", "log_version", "line_no")

# A log folder contains one file per commit, named by its version zero-padded to 20 digits.
LOG_FILE_PATTERN = "[0-9]" * 20 + ".json"

# The subset of the log format's fields that is parsed.
ACTION_SCHEMAS = {
    "commitInfo": (
        "timestamp: string, operation: string, operationParameters: struct<mode: string>, readVersion: string, "
        "isBlindAppend: string, "
        "operationMetrics: struct<numFiles: string, numOutputRows: string, numOutputBytes: string>"
    ),
    "add": "path: string, size: string, stats: string",
    "remove": "path: string",
}
BOUNDS_SCHEMA = "struct<amount: string, timestamp: string>"
STATS_SCHEMA = f"numRecords: string, minValues: {BOUNDS_SCHEMA}, maxValues: {BOUNDS_SCHEMA}, nullCount: map<string, string>"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARKER = "end_of_framed_line"


def open_commit_logs(spark: SparkSession, location: str) -> DataFrame:
    """Read log lines from a data folder's ``commit_log_lines`` table, or from log folders matching a glob.

    The ``table_id`` of a log folder is its path.
    """
    if has_table(spark, location, "commit_log_lines"):
        return read_table(spark, location, "commit_log_lines")
    folder, version = (
        F.regexp_extract("path", r"(.*)/([0-9]+)\.json\z", group) for group in (1, 2)
    )
    return read_numbered_lines(spark, [f"{location}/{LOG_FILE_PATTERN}"]).select(
        folder.alias("table_id"),
        version.cast("long").alias("log_version"),
        (F.col("line_id") + 1).alias("line_no"),
        F.col("raw_line").alias("action_json"),
    )


def parse_json(json_col: Column, fields_ddl: str) -> Column:
    """Return a struct of the parsed ``value`` and ``is_valid``, which is true only for complete, valid JSON.

    Spark returns partial results for truncated JSON and ignores trailing content. To detect both, the input
    is wrapped in a two-element array with an end marker as the second element. The parser only finds the
    marker there after consuming exactly one object. Valid non-object JSON is rare and is checked separately.
    """
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        json_col,
        F.lit(f',{{"{END_MARKER}":true}}],"is_closed":true}}'),
    )
    schema = (
        f"pair array<struct<{fields_ddl}, {END_MARKER}: boolean>>, is_closed boolean"
    )

    def unwrap(wrapper: Column) -> Column:
        is_object = (F.array_size(wrapper["pair"]) == 2) & F.get(wrapper["pair"], 1)[
            END_MARKER
        ]
        is_single_value = (
            F.json_array_length(F.concat(F.lit("["), json_col, F.lit(",0]"))) == 2
        )
        is_valid = wrapper["is_closed"] & F.when(
            json_col.rlike(r"\A\s*\{"), is_object
        ).otherwise(is_single_value)
        return F.struct(
            F.get(wrapper["pair"], 0).alias("value"),
            F.coalesce(is_valid, F.lit(False)).alias("is_valid"),
        )

    return F.transform(F.array(F.from_json(wrapped_json, schema, STRICT_JSON)), unwrap)[
        0
    ]


def get_valid_value(column_name: str) -> Column:
    """Return the value of a column produced by ``parse_json``, or null if the JSON was invalid."""
    return F.when(F.col(f"{column_name}.is_valid"), F.col(f"{column_name}.value"))


def parse_actions(
    lines_df: DataFrame, *actions: str, check_all: bool = True
) -> DataFrame:
    """Parse each line into ``is_valid`` and one struct per requested action, null if the action is absent.

    If ``check_all`` is false, lines that cannot contain any of the actions are not parsed and count as invalid.
    """
    json_col = F.col("action_json")
    if not check_all:
        # A JSON key can appear in the line either literally or with Unicode escapes.
        json_col = F.when(
            reduce(
                or_,
                (json_col.contains(f'"{action}"') for action in actions),
                json_col.contains("\\u"),
            ),
            json_col,
        )
    fields_ddl = ", ".join(
        f"{action}: struct<{ACTION_SCHEMAS[action]}>" for action in actions
    )
    parsed_df = lines_df.select(
        *LINE_KEY, with_pushdown_barrier(parse_json(json_col, fields_ddl).alias("line"))
    )
    return parsed_df.select(
        *LINE_KEY,
        "line.is_valid",
        *(get_valid_value("line")[action].alias(action) for action in actions),
    )


def get_added_files(lines_df: DataFrame) -> DataFrame:
    """Return the file path, size and raw statistics JSON of each add action."""
    adds_df = parse_actions(lines_df, "add", check_all=False).filter(
        F.col("add").isNotNull()
    )
    size = F.col("add.size").try_cast("long")
    return adds_df.select(
        *LINE_KEY,
        F.col("add.path").alias("file_path"),
        size.alias("size_bytes"),
        "add.stats",
    )
