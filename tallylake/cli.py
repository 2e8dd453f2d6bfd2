"""Command-line interface: ``python -m tallylake COMMAND``. Exits with a non-zero status on any error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from tallylake.catalog import find_queries
from tallylake.functions.times import utc_now
from tallylake.plans import (
    erasure,
    export,
    ingest,
    log_import,
    maintenance,
    merge,
    migration,
    refresh,
    serving,
)
from tallylake.plans.daily_run import RETRY_DELAY, DailyRun
from tallylake.plans.publishing import (
    ConnectorStore,
    KeyedStore,
    TableStore,
    publish_changes,
)
from tallylake.plans.typed_ingest import ingest_inferring_types
from tallylake.reports.history import report_history
from tallylake.schemas import TOTAL_KEY
from tallylake.session import build_session, build_local_settings
from tallylake.sources import synthetic
from tallylake.sources.csv_export import write_export
from tallylake.sources.deliveries import (
    parse_file_ids,
    open_deliveries,
    stream_deliveries,
)
from tallylake.sources.files import NewFolder
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_stream import stream_current_rows
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.served import ServedTable, read_served
from tallylake.streaming.ingest import append_new_ids, ingest_line_stream
from tallylake.streaming.late_rows import LateRowRouter
from tallylake.streaming.sessions import open_session_table, track_sessions
from tallylake.streaming.totals import StreamedTotals, monitor_hours, open_hourly_table

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

INGEST_MODES = (
    "strict",
    "lenient",
    "widen",
    "infer",
    "export",
    "reload",
    "insert-new",
    "upsert",
)
STREAM_JOBS = ("lines", "dedup", "totals", "hourly", "sessions", "late-rows")
STORE_OPTIONS = ("--connector", "--option", "--store")


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


KEY_VALUE_OPTION_KWARGS = {
    "type": assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
OPTIONS = {
    "--data": {"required": True, "help": "a data folder of flat tables, or a lake"},
    "--deliveries": {
        "required": True,
        "help": "a CSV file, an export, or a folder of CSV files or landing tables",
    },
    "--lake": {"required": True, "help": "the lake's location"},
    "--served": {"required": True, "help": "the served table's location"},
    "--output": {"required": True, "help": "where to write"},
    "--mode": {"choices": INGEST_MODES, "default": "strict"},
    "--rows": {"type": int, "default": synthetic.DEFAULT_ROWS},
    "--seed": {"type": int, "default": synthetic.DEFAULT_SEED},
    "--duplicates": {"type": int, "default": synthetic.DEFAULT_DUPLICATES},
    "--end-time": {
        "type": utc_time,
        "help": "the latest transaction time; by default now",
    },
    "--generate": {
        "type": int,
        "metavar": "ROWS",
        "help": "first deliver this many made-up transactions",
    },
    "--retry-delay": {"type": seconds, "default": RETRY_DELAY, "metavar": "SECONDS"},
    "--incremental": {
        "action": "store_true",
        "help": "refresh the totals instead of recomputing them all",
    },
    "--first-date": {"type": date.fromisoformat, "required": True},
    "--last-date": {"type": date.fromisoformat, "required": True},
    "--version": {"type": int, "help": "a committed version; by default the latest"},
    "--to-version": {"type": int, "required": True},
    "--retention": {
        "type": days,
        "default": maintenance.DEFAULT_RETENTION,
        "metavar": "DAYS",
    },
    "--customer": {"help": "show only this customer"},
    "--save-to": {
        "help": "write the whole result here as Parquet, instead of showing its first rows"
    },
    "--set": {**KEY_VALUE_OPTION_KWARGS, "help": "a parameter of the query"},
    "--log": {"required": True, "help": "the folder of the table's JSON commit log"},
    "--connector": {
        "help": "the Spark data source that reads and writes the keyed store"
    },
    "--store": {
        "help": "the location of a served table that is the keyed store, instead of a connector"
    },
    "--compare-all": {
        "action": "store_true",
        "help": "also compare the dates that were handed over already",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first date whose rows show activity",
    },
    "--option": {**KEY_VALUE_OPTION_KWARGS, "help": "an option of the connector"},
    "job": {"choices": STREAM_JOBS},
    "name": {"help": "a name that the command 'queries' lists"},
}

# Parsers for query parameter values, keyed by the parameter's type annotation.
PARAMETER_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: utc_time,
    timedelta: days,
    Sequence[str]: lambda text: text.split(","),
    list[int] | None: lambda text: [int(number) for number in text.split(",")],
}

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("generate", "--output", "--rows", "--seed", "--end-time", "--duplicates")
def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write a synthetic CSV batch and print its output directory."""
    df = synthetic.generate_transactions(
        spark, args.end_time or utc_now(), args.rows, args.seed, args.duplicates
    )
    print(write_export(df, args.output))


@command("adopt", "--data", "--lake", "--served")
def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a lake and a served table from those in a data directory, without copying rows."""
    LakeWriter.continuing(open_lake(spark, args.data).with_row_counts(), args.lake)
    ServedTable.continuing(spark, args.data, args.served)


@command("import", "--log", "--lake")
def _import(spark: SparkSession, args: Arguments) -> None:
    """Import all versions of a Parquet table with a JSON commit log into a new lake."""
    migration.import_logged_table(spark, args.log, args.lake)


@command("import-tables", "--data", "--output")
def _import_tables(spark: SparkSession, args: Arguments) -> None:
    """Import each table in a data directory into its own lake, as recorded in its commit log, and show the findings."""
    log_import.import_tables(spark, args.data, args.output).findings.show(
        truncate=False
    )


@command("ingest", "--deliveries", "--lake", "--mode")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV deliveries into the lake, creating it if it does not exist."""
    lake = LakeWriter(spark, args.lake)
    if args.mode == "export":
        export.ingest_export(args.deliveries, lake)
        return
    append_jobs = {
        "strict": ingest.ingest_files,
        "lenient": lambda *tables: ingest.ingest_lines(*tables, _open_quarantine(lake)),
        "widen": ingest.ingest_with_new_columns,
        "infer": ingest_inferring_types,
    }
    jobs = {
        "reload": ingest.reload_lake,
        "insert-new": merge.insert_new_ids,
        "upsert": merge.upsert_by_id,
    }
    ingested_file_ids = parse_file_ids(lake.sources) if args.mode in append_jobs else ()
    (append_jobs | jobs)[args.mode](
        open_deliveries(spark, args.deliveries, ingested_file_ids), lake
    )


def _open_quarantine(lake: LakeWriter) -> LakeWriter:
    return ingest.open_quarantine(lake.spark, f"{lake.root}/quarantine")


@command("load", "--lake", "--served")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Upsert the lake's current daily totals into the served table."""
    serving.load_totals(open_lake(spark, args.lake), ServedTable(spark, args.served))


@command("publish", "--served", *STORE_OPTIONS, "--compare-all")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the served totals that are missing or different in a keyed store."""
    if (store := _open_keyed_store(spark, args)) is None:
        raise SystemExit("name the keyed store by --connector or --store")
    publish_changes(ServedTable(spark, args.served), store, args.compare_all)


def _open_keyed_store(spark: SparkSession, args: Arguments) -> KeyedStore | None:
    if args.connector and args.store:
        raise SystemExit("--connector and --store exclude each other")
    if args.connector:
        return ConnectorStore(spark, args.connector, dict(args.option))
    return TableStore(spark, args.store) if args.store else None


@command("history", "--lake")
def _history(spark: SparkSession, args: Arguments) -> None:
    """Report the latest commits and the row counts of the first and current versions."""
    report_history(open_lake(spark, args.lake))


@command(
    "daily-run",
    "--deliveries",
    "--lake",
    "--served",
    "--generate",
    "--retry-delay",
    "--incremental",
    *STORE_OPTIONS,
)
def _daily_run(spark: SparkSession, args: Arguments) -> None:
    """Ingest, load, publish if a keyed store is configured, and report the history, retrying a failed task twice."""
    batch = None
    store = _open_keyed_store(spark, args)
    if args.generate is not None:
        now = utc_now()
        batch = synthetic.generate_transactions(
            spark, now, args.generate, seed=int(f"{now:%Y%m%d%H%M%S}")
        )
    DailyRun(
        spark,
        args.deliveries,
        args.lake,
        args.served,
        args.retry_delay,
        args.incremental,
        batch,
        store,
    ).run()


@command("backfill", "--lake", "--served", "--first-date", "--last-date")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute a date range and overwrite it in the served table."""
    serving.backfill(
        open_lake(spark, args.lake),
        ServedTable(spark, args.served),
        args.first_date,
        args.last_date,
    )


@command("refresh", "--lake", "--served")
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh a served table from new commits, running an initial load if it does not exist."""
    refresh.create_or_refresh_totals(open_lake(spark, args.lake), args.served)


@command("show-lake", "--lake", "--version")
def _show_lake(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of a lake version."""
    lake = open_lake(spark, args.lake)
    (lake if args.version is None else lake.as_of(args.version)).rows().show(
        truncate=False
    )


@command("show-served", "--served", "--customer")
def _show_served(spark: SparkSession, args: Arguments) -> None:
    """Show the first served totals, ordered by key."""
    totals_df = read_served(spark, args.served)
    filtered_df = (
        totals_df
        if args.customer is None
        else totals_df.filter(totals_df.customer_id == args.customer)
    )
    filtered_df.orderBy(*TOTAL_KEY).show(truncate=False)


@command("export", "--lake", "--output", "--version")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a lake version as CSV in the delivery format and print the output directory."""
    lake = open_lake(spark, args.lake)
    print(
        write_export(
            (lake if args.version is None else lake.as_of(args.version)).rows(),
            args.output,
        )
    )


@command("copy", "--lake", "--output")
def _copy(spark: SparkSession, args: Arguments) -> None:
    """Copy the lake with its full history."""
    maintenance.copy_lake(open_lake(spark, args.lake), args.output)


@command("compact", "--lake")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the current snapshot into a small number of files, clustered by date."""
    maintenance.compact(LakeWriter(spark, args.lake))


@command("restore", "--lake", "--to-version")
def _restore(spark: SparkSession, args: Arguments) -> None:
    """Roll the lake back to an earlier version, as a new commit."""
    LakeWriter(spark, args.lake).restore(args.to_version)


@command("erase", "--lake", "--served", "--cutoff", "--output")
def _erase(spark: SparkSession, args: Arguments) -> None:
    """Write a new lake and served table without dormant customers, and print the erasure receipt's path."""
    receipt_df = erasure.erase_dormant_customers(
        spark, args.lake, args.served, args.output, args.cutoff
    )
    receipt_path = NewFolder(spark, args.output, "receipt-").location
    receipt_df.write.parquet(receipt_path)
    print(receipt_path)


@command("removable", "--lake", "--retention")
def _removable(spark: SparkSession, args: Arguments) -> None:
    """List the data directories that no retained version references. Nothing is deleted."""
    lake = LakeWriter(spark, args.lake)
    for folder in maintenance.find_removable_folders(lake, args.retention):
        print(f"{lake.root}/{folder}")


@command("superseded", "--served")
def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the served table's directories that later loads have superseded. Nothing is deleted."""
    for folder in ServedTable(spark, args.served).superseded_folders():
        print(folder)


@command("stream", "job", "--data", "--output")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    if args.job == "lines":
        lake = LakeWriter(spark, args.output)
        ingest_line_stream(
            stream_deliveries(spark, args.data), lake, _open_quarantine(lake)
        )
    elif args.job == "late-rows":
        LateRowRouter(spark, args.output).follow(args.data)
    elif args.job == "totals":
        StreamedTotals(spark, args.output).follow(
            stream_current_rows(spark, args.data, args.output)
        )
    else:
        job, open_table = {
            "dedup": (append_new_ids, LakeWriter),
            "hourly": (monitor_hours, open_hourly_table),
            "sessions": (track_sessions, open_session_table),
        }[args.job]
        job(
            stream_current_rows(spark, args.data, args.output),
            open_table(spark, args.output),
        )


@command("query", "name", "--data", "--set", "--save-to")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query by name."""
    query = find_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name}")
    parameters = inspect.signature(query).parameters
    query_kwargs = {}
    for name, text in args.set:
        if name not in parameters:
            raise SystemExit(f"{args.name} has no parameter {name}")
        query_kwargs[name] = PARAMETER_PARSERS.get(parameters[name].annotation, str)(
            text
        )
    result = query(spark, args.data, **query_kwargs)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallylake", description="Jobs for a lake of customer transactions."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings to suit it",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in find_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    handler, _ = COMMANDS[args.command]
    handler(
        build_session(
            f"tallylake {args.command}",
            build_local_settings(args.local) if args.local else None,
        ),
        args,
    )
