"""Reports built from the raw commit logs of multiple lake tables, without reading any data files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.times import from_epoch_millis, parse_fractional_iso_time
from tallylake.operators.ordered import with_previous, with_running_sums
from tallylake.operators.skew import find_hot_keys, with_group_aggregates
from tallylake.sources.commit_log import (
    LINE_KEY,
    STATS_SCHEMA,
    get_added_files,
    open_commit_logs,
    parse_actions,
    parse_json,
    get_valid_value,
)
from tallylake.workspace import materialize

COMMIT_KEY = ("table_id", "log_version")
SIZE_COLUMNS = ("live_files", "live_bytes", "live_rows", "files_without_count")


def build_commit_history(lines: DataFrame) -> DataFrame:
    """Build one typed row per commit from its first ``commitInfo`` and its add, remove and invalid line counts."""
    commits = (
        parse_actions(lines, "commitInfo", "add", "remove")
        .select(
            *LINE_KEY,
            "commitInfo",
            "is_valid",
            *(F.col(action).isNotNull().alias(action) for action in ("add", "remove")),
        )
        .groupBy(*COMMIT_KEY)
        .agg(
            F.min_by(
                "commitInfo", F.when(F.col("commitInfo").isNotNull(), F.col("line_no"))
            ).alias("info"),
            F.count_if("add").alias("files_added"),
            F.count_if("remove").alias("files_removed"),
            F.count_if(~F.col("is_valid")).alias("bad_lines"),
        )
    )
    info = F.col("info")
    metrics = info["operationMetrics"]
    return commits.select(
        *COMMIT_KEY,
        from_epoch_millis(info["timestamp"].try_cast("long")).alias("committed_at"),
        info["operation"].alias("operation_name"),
        info["operationParameters"]["mode"].alias("write_mode"),
        info["readVersion"].try_cast("long").alias("read_version"),
        F.when(
            info["isBlindAppend"].isin("true", "false"), info["isBlindAppend"] == "true"
        ).alias("is_blind_append"),
        metrics["numFiles"].try_cast("long").alias("num_files"),
        metrics["numOutputRows"].try_cast("long").alias("num_output_rows"),
        metrics["numOutputBytes"].try_cast("long").alias("num_output_bytes"),
        "files_added",
        "files_removed",
        "bad_lines",
    )


def build_file_catalogue(lines: DataFrame) -> DataFrame:
    """Build one typed row of statistics for every file ever added."""
    stats = get_valid_value("parsed")
    null_counts = F.map_values(stats["nullCount"])
    return (
        get_added_files(lines)
        .withColumn("parsed", parse_json(F.col("stats"), STATS_SCHEMA))
        .select(
            *LINE_KEY,
            "file_path",
            "size_bytes",
            stats["numRecords"].try_cast("long").alias("num_records"),
            stats["minValues"]["amount"].try_cast("double").alias("amount_min"),
            stats["maxValues"]["amount"].try_cast("double").alias("amount_max"),
            parse_fractional_iso_time(stats["minValues"]["timestamp"]).alias("ts_min"),
            parse_fractional_iso_time(stats["maxValues"]["timestamp"]).alias("ts_max"),
            F.aggregate(null_counts, F.lit(0).cast("long"), _add_count).alias(
                "null_cells"
            ),
        )
    )


def _add_count(total: Column, text: Column) -> Column:
    return F.try_add(total, text.try_cast("long"))


def compute_version_sizes(lines: DataFrame) -> DataFrame:
    """Compute the live file, byte and row counts at every version of every table.

    Each action's delta is its path's new contribution minus its previous contribution. Running sums
    of the deltas give the totals for all versions without listing the files in each snapshot.
    """
    actions = materialize(_compute_size_contributions(lines))
    hot_keys = find_hot_keys(lines, ["table_id"])
    has_path = F.col("path").isNotNull()
    file_actions = with_previous(
        actions.filter(has_path),
        ["table_id", "path"],
        ["log_version", "line_no"],
        SIZE_COLUMNS,
        hot_keys,
    )
    delta_columns = {metric: f"{metric}_change" for metric in SIZE_COLUMNS}
    per_commit = (
        file_actions.unionByName(actions.filter(~has_path), allowMissingColumns=True)
        .groupBy(*COMMIT_KEY)
        .agg(
            *(
                F.sum(F.col(metric) - F.zeroifnull(f"previous.{metric}")).alias(delta)
                for metric, delta in delta_columns.items()
            )
        )
    )

    def sum_with_window(df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy("table_id").orderBy("log_version")
        return df.withColumns(
            {
                metric: F.sum(delta).over(running_window)
                for metric, delta in delta_columns.items()
            }
        )

    def sum_hot_keys(df: DataFrame) -> DataFrame:
        return with_running_sums(df, ["table_id"], ["log_version"], **delta_columns)

    return hot_keys.route(
        hot_keys.ready(per_commit), sum_with_window, sum_hot_keys
    ).select(*COMMIT_KEY, *SIZE_COLUMNS)


def _compute_size_contributions(lines: DataFrame) -> DataFrame:
    """Return each log line's ``path``, if any, and that path's contribution to each size metric after the action."""
    is_add = F.col("add.path").isNotNull()
    num_records = get_valid_value("parsed")["numRecords"].try_cast("long")
    values = (
        F.lit(1),
        F.col("add.size").try_cast("long"),
        num_records,
        num_records.isNull().cast("long"),
    )
    return (
        parse_actions(lines, "add", "remove", check_all=False)
        .withColumn("parsed", parse_json(F.col("add.stats"), "numRecords: string"))
        .select(
            *LINE_KEY,
            F.coalesce("add.path", "remove.path").alias("path"),
            *(
                F.zeroifnull(F.when(is_add, value)).alias(metric)
                for metric, value in zip(SIZE_COLUMNS, values)
            ),
        )
    )


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Find added files whose size and statistics match those of a file from an earlier commit."""

    def get_files_with_stats(log_lines: DataFrame) -> DataFrame:
        return get_added_files(log_lines).dropna(subset=["size_bytes", "stats"])

    hot_keys = find_hot_keys(
        lines, ["table_id", "size_bytes", "stats"], derive=get_files_with_stats
    )
    first_upload = F.min(F.struct("log_version", "line_no", "file_path"))
    return (
        with_group_aggregates(
            hot_keys.ready(get_files_with_stats(lines)), hot_keys, first=first_upload
        )
        .filter(F.col("log_version") > F.col("first.log_version"))
        .select(
            *LINE_KEY,
            "file_path",
            "size_bytes",
            F.col("first.log_version").alias("first_version"),
            F.col("first.file_path").alias("first_path"),
        )
    )


def log_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commit history of multiple lake tables from their raw logs, with typed write metrics."""
    return build_commit_history(open_commit_logs(spark, data_dir))


def log_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested per-file statistics in the raw logs into a typed catalogue of data files."""
    return build_file_catalogue(open_commit_logs(spark, data_dir))


def log_version_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the growth of lake tables by their live file, byte and row counts at every version."""
    return compute_version_sizes(open_commit_logs(spark, data_dir))


def log_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate batch uploads from the logs alone by matching file sizes and statistics."""
    return find_duplicate_uploads(open_commit_logs(spark, data_dir))
