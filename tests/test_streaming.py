"""Tests that streaming results match batch results regardless of row order, micro-batching and crashes."""

import os
import random
import threading
from collections.abc import Callable, Iterator
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.cleaning import match_ids
from tallylake.operators.skew import HOT_ROWS_SETTING
from tallylake.plans.ingest import LINE_POSITION_COLUMNS, open_quarantine
from tallylake.plans.maintenance import compact
from tallylake.schemas import FIELDS
from tallylake.sources.deliveries import stream_deliveries
from tallylake.sources.files import Folder
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_stream import LakeOverwrittenError, stream_current_rows
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.tables import BATCH_BYTES_SETTING, TABLE_SCHEMAS, table_path
from tallylake.sql_specs import sql_spec
from tallylake.streaming import ingest, late_rows, sessions, totals
from tallylake.streaming.runner import (
    deduplicate_stream,
    run_available_batches,
    consume_without_writing,
)
from tests.awkward import COMMITS
from tests.compare import assert_rows_equal, connect, collect_rows, fetch_sql_rows
from tests.tables import (
    BASE_DATE,
    BASE_TIMESTAMP,
    add_parquet_file,
    commit,
    create_df,
    settings,
    txn,
    write_lake,
    write_tables,
)


@pytest.fixture
def run_in_pieces(spark, awkward_data, tmp_path, monkeypatch) -> Callable:
    """Return a helper that runs a job while one table of the edge-case dataset arrives in three files.

    The last two files are processed as two micro-batches of a single run. That run crashes right after a
    batch's first write is published, before Spark commits the micro-batch, and is then restarted.
    """

    def run(
        job: Callable[[str, Path], None], table: str, by_version: bool = False
    ) -> Path:
        rows = fetch_sql_rows(
            awkward_data, f"FROM {table}" + " ORDER BY batch_version" * by_version
        )
        if not by_version:
            random.Random(3).shuffle(rows)
        base_tables = {
            name: fetch_sql_rows(awkward_data, f"FROM {name}")
            for name in ("lake_txns", "landing_files")
        }
        chunk_size = len(rows) // 3
        data_dir = write_tables(
            tmp_path / "data",
            **{**base_tables, "lake_commits": COMMITS, table: rows[:chunk_size]},
        )
        output = tmp_path / "output"
        job(data_dir, output)

        add_parquet_file(data_dir, table, rows[chunk_size : 2 * chunk_size])
        add_parquet_file(data_dir, table, rows[2 * chunk_size :])
        original_publish = Folder.publish_text

        def publish_and_crash(*args) -> None:
            original_publish(*args)
            if threading.current_thread() is not threading.main_thread():
                raise RuntimeError("made-up crash")

        with settings(spark, {BATCH_BYTES_SETTING: "1"}):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(Folder, "publish_text", publish_and_crash)
                job(data_dir, output)
            job(data_dir, output)
        return output

    return run


def get_batch_result(data_dir: str, query: Callable) -> list[tuple]:
    return connect(data_dir).sql(sql_spec(query)).fetchall()


def assert_one_streamed_row_per_id(rows: list[tuple], data_dir: str) -> None:
    source_rows = fetch_sql_rows(
        data_dir, "SELECT * EXCLUDE (batch_version) FROM current_rows"
    )
    assert_rows_equal([row[:1] for row in rows], {row[:1] for row in source_rows})
    assert set(map(repr, rows)) <= set(map(repr, source_rows))


def test_lines_are_ingested_exactly_once(spark, awkward_data, run_in_pieces):
    def job(data_dir, output):
        tables = LakeWriter(spark, output), open_quarantine(
            spark, output / "quarantine"
        )
        ingest.ingest_line_stream(stream_deliveries(spark, data_dir), *tables)

    output = run_in_pieces(job, "landing_lines")
    ingested_df = (
        open_lake(spark, output)
        .rows(LINE_POSITION_COLUMNS)
        .select(*LINE_POSITION_COLUMNS, *FIELDS)
    )
    assert_rows_equal(
        ingested_df, get_batch_result(awkward_data, ingest.stream_csv_ingest)
    )
    rejected_lines_sql = "SELECT line_id FROM landing_lines ANTI JOIN delivered_rows USING (line_id) WHERE trim(raw_line, ' ') <> ''"
    quarantined_df = open_quarantine(spark, output / "quarantine").rows(["line_id"])
    assert_rows_equal(
        quarantined_df.select("line_id"),
        fetch_sql_rows(awkward_data, rejected_lines_sql),
    )
    assert_rows_equal(
        quarantined_df.filter("status = 'unlisted_file'").select("raw_line"),
        [("unlisted",)],
    )


def test_deduplicates_ids_across_micro_batches(spark, awkward_data, run_in_pieces):
    def job(data_dir, output):
        ingest.append_new_ids(
            stream_current_rows(spark, data_dir, output), LakeWriter(spark, output)
        )

    deduplicated_df = (
        open_lake(spark, run_in_pieces(job, "lake_txns")).rows().select(*FIELDS)
    )
    assert_one_streamed_row_per_id(collect_rows(deduplicated_df), awkward_data)


def test_deduplicates_ids_in_sample_data(spark, sample_data):
    assert_one_streamed_row_per_id(
        collect_rows(ingest.stream_dedup(spark, sample_data)), sample_data
    )


def test_journal_lookup_is_limited_to_ids_whose_surviving_row_may_change(
    spark, tmp_path, monkeypatch
):
    def run_stream() -> list[tuple]:
        streamed_totals = totals.StreamedTotals(spark, tmp_path / "output")
        streamed_totals.follow(
            stream_current_rows(spark, data_dir, streamed_totals.served.root)
        )
        return collect_rows(
            streamed_totals.served.read().select("transaction_date", "daily_total")
        )

    def spy_on_match_ids(journal_df, ids_df):
        lookups.append(
            [
                sorted(collect_rows(df.select("transaction_id")))
                for df in (ids_df, journal_df)
            ]
        )
        return match_ids(journal_df, ids_df)

    lookups = []
    earlier_timestamp = BASE_TIMESTAMP - timedelta(days=9)
    monkeypatch.setattr(totals, "match_ids", spy_on_match_ids)
    data_dir = write_lake(
        tmp_path / "data",
        [txn("resent"), txn("loses"), txn("wins", time=earlier_timestamp)],
    )
    run_stream()
    new_rows = [
        txn("resent"),
        txn("loses", 20.0),
        txn("wins", 1.0, time=earlier_timestamp),
        txn("new", 2.0),
        txn("new", 3.0),
    ]
    add_parquet_file(data_dir, "lake_txns", [(*row, 0) for row in new_rows])
    assert_rows_equal(
        run_stream(), [(BASE_DATE, 22.0), (earlier_timestamp.date(), 1.0)]
    )
    assert lookups == [[[("wins",)], [("wins",)]]]


def test_deduplicate_stream_does_not_use_current_timestamp(
    spark, awkward_data, tmp_path, capsys
):
    deduplicate_stream(
        stream_current_rows(spark, awkward_data, tmp_path), ["transaction_id"]
    ).explain(extended=True)
    assert "current_timestamp" not in capsys.readouterr().out


def test_hourly_totals_include_arbitrarily_late_rows(
    spark, awkward_data, run_in_pieces
):
    def job(data_dir, output):
        totals.monitor_hours(
            stream_current_rows(spark, data_dir, output),
            totals.open_hourly_table(spark, output),
        )

    hourly_df = (
        totals.open_hourly_table(spark, run_in_pieces(job, "lake_txns"))
        .read()
        .drop("hour_date")
    )
    assert_rows_equal(
        hourly_df, get_batch_result(awkward_data, totals.stream_merchant_hourly)
    )


def test_late_rows_extend_and_merge_sessions(spark, awkward_data, run_in_pieces):
    def job(data_dir, output):
        table = sessions.open_session_table(spark, output)
        sessions.track_sessions(stream_current_rows(spark, data_dir, output), table)

    sessions_df = (
        sessions.open_session_table(spark, run_in_pieces(job, "lake_txns"))
        .read()
        .drop("filed_under")
    )
    currency_units_df = sessions_df.withColumn(
        "total_cents", F.col("total_cents") / 100
    )
    assert_rows_equal(
        currency_units_df,
        get_batch_result(awkward_data, sessions.stream_customer_sessions),
    )


def test_purchase_merges_sessions_of_any_length_and_rewrites_only_nearby_partitions(
    spark, tmp_path
):
    def build_purchases(customer: str, half_hour_offsets) -> list[tuple]:
        return [
            txn(
                f"{customer}{n}",
                1.0,
                customer,
                BASE_TIMESTAMP + n * sessions.SESSION_GAP,
            )
            for n in half_hour_offsets
        ]

    def run_stream():
        table = sessions.open_session_table(spark, tmp_path / "sessions")
        sessions.track_sessions(stream_current_rows(spark, data_dir, table.root), table)
        return table

    # The gap at half-hour offset 241 follows a five-day session, or one just short of counting as a long session.
    gap_offset = 241
    start_offsets = {"all week": 0, "half a day": 216, "overnight": 215}
    rows = [
        row
        for customer, start in start_offsets.items()
        for row in build_purchases(
            customer, [*range(start, gap_offset), gap_offset + 1]
        )
    ]
    data_dir = write_lake(tmp_path / "data", rows + build_purchases("long ago", [0]))
    folders_before = run_stream().manifest.folders
    add_parquet_file(
        data_dir,
        "lake_txns",
        [
            (*row, 0)
            for customer in start_offsets
            for row in build_purchases(customer, [gap_offset])
        ],
    )
    table = run_stream()

    expected = [
        (customer, gap_offset + 2 - start) for customer, start in start_offsets.items()
    ] + [("long ago", 1)]
    assert_rows_equal(table.read().select("customer_id", "txn_count"), expected)
    assert (
        table.manifest.folders[BASE_DATE.isoformat()]
        == folders_before[BASE_DATE.isoformat()]
    )


@pytest.fixture
def stateful_steps(spark, monkeypatch) -> Iterator[list[int]]:
    """Count each query's stateful operators (each requires a shuffle), with the hot-key threshold set to 10 rows."""

    def record_and_stop(query: StreamingQuery) -> None:
        operator_counts.append(len(query.lastProgress.stateOperators))
        original_stop(query)

    operator_counts = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    with settings(spark, {HOT_ROWS_SETTING: "10"}):
        yield operator_counts


@pytest.mark.parametrize(("copies", "steps"), [(2, 1), (40, 2)])
def test_purchases_use_two_stage_deduplication_only_with_hot_keys(
    spark, tmp_path, stateful_steps, copies, steps
):
    rows = [txn("resent", 100.0)] * copies + [
        txn(None, float(amount)) for amount in range(1, 21)
    ]
    assert_rows_equal(
        sessions.stream_customer_sessions(spark, write_lake(tmp_path, rows)),
        [("C1", BASE_TIMESTAMP, BASE_TIMESTAMP, 21, 310.0)],
    )
    assert stateful_steps == [steps]


@pytest.mark.parametrize(("known_at_first", "steps"), [(True, 1), (False, 2)])
def test_resumed_session_stream_keeps_stateful_operators_and_does_not_double_count(
    spark, tmp_path, stateful_steps, known_at_first, steps
):
    def run_stream(use_known_rows: bool) -> list[tuple]:
        table = sessions.open_session_table(spark, tmp_path / "sessions")
        known_df = open_lake(spark, data_dir).rows() if use_known_rows else None
        sessions.track_sessions(
            stream_current_rows(spark, data_dir, table.root), table, known_df
        )
        return collect_rows(
            table.read().select("customer_id", "txn_count", "total_cents")
        )

    invalid_rows = [
        txn("w", customer=None),
        txn("x", time=None),
        txn("y", None),
        txn("z", float("nan")),
    ]
    rows = [
        txn(None),
        txn(None),
        txn(None, 1.0),
        txn("a"),
        txn("A"),
        txn("a", customer=""),
        *invalid_rows,
    ]
    data_dir = write_lake(tmp_path / "data", rows)
    assert_rows_equal(run_stream(known_at_first), [("C1", 4, 3100), ("", 1, 1000)])
    add_parquet_file(data_dir, "lake_txns", [(*row, 0) for row in [*rows, txn("b")]])
    assert_rows_equal(run_stream(not known_at_first), [("C1", 5, 4100), ("", 1, 1000)])
    assert stateful_steps == [steps, steps]


def test_aqe_is_enabled_in_stateful_stream_sink(spark, awkward_data, tmp_path):
    aqe_settings = []

    def process_batch(batch_df, batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        consume_without_writing(batch_df)

    run_available_batches(
        stream_current_rows(spark, awkward_data, tmp_path).groupBy("merchant").count(),
        tmp_path,
        process_batch,
    )
    assert aqe_settings == ["true"]


@pytest.mark.parametrize("arriving", ["lake_txns", "lake_commits"])
def test_committed_rows_are_routed_exactly_once(
    spark, awkward_data, run_in_pieces, arriving
):
    """When `lake_txns` arrives incrementally, versions 25 and 26 are each split across two files."""

    def job(data_dir, output):
        late_rows.LateRowRouter(spark, output).follow(data_dir)

    router = late_rows.LateRowRouter(
        spark, run_in_pieces(job, arriving, by_version=True)
    )
    late_df, on_time_df = (
        table.rows().drop("batch_version") for table in (router.late, router.on_time)
    )
    assert_rows_equal(
        late_df, get_batch_result(awkward_data, late_rows.stream_late_row_routing)
    )
    committed_rows = fetch_sql_rows(
        awkward_data, "SELECT * EXCLUDE (committed_at) FROM committed_rows"
    )
    assert_rows_equal(late_df.union(on_time_df).drop("cutoff_ts"), committed_rows)


def run_stream_and_collect_ids(stream_df, consumer_root: Path) -> str:
    """Process all new rows in the stream and return their transaction IDs, sorted and concatenated."""
    ids = []
    run_available_batches(
        stream_df,
        consumer_root,
        lambda batch_df, _: ids.extend(
            row.transaction_id for row in batch_df.collect()
        ),
    )
    return "".join(sorted(ids))


def test_stored_lake_streams_only_committed_rows(spark, tmp_path):
    lake = LakeWriter.continuing(
        open_lake(spark, write_lake(tmp_path / "data", [txn("a")])), tmp_path / "lake"
    )
    output = tmp_path / "output"

    def run_stream() -> str:
        return run_stream_and_collect_ids(
            stream_current_rows(spark, lake.root, output), output
        )

    assert run_stream() == "a"
    lake.stage(create_df(spark, [txn("x")]))
    lake.append(create_df(spark, [txn("b")]))
    lake.stage(create_df(spark, [txn("y")]))
    staged_write = lake.stage(create_df(spark, [txn("c")]))
    assert run_stream() == "b"
    lake.commit(staged_write, "Append")
    assert [run_stream(), run_stream()] == ["c", ""]

    stale_stream_df = stream_current_rows(spark, lake.root, output)
    lake.append(create_df(spark, [txn("d")]))
    with pytest.raises(StreamingQueryException, match="unfinished write"):
        run_stream_and_collect_ids(stale_stream_df, output)
    assert run_stream() == "d"

    lake.append(create_df(spark, [txn("e")]))
    compact(lake)
    lake.append(create_df(spark, [txn("f")]))
    assert run_stream() == "ef"

    lake.overwrite(create_df(spark, [txn("g")]))
    with pytest.raises(LakeOverwrittenError):
        run_stream()


def test_uncommitted_rows_in_data_folder_are_streamed_exactly_once_after_commit(
    spark, tmp_path
):
    data_dir = write_lake(tmp_path / "data", [txn("a")])
    output = tmp_path / "output"

    def run_stream() -> str:
        return run_stream_and_collect_ids(
            stream_current_rows(spark, data_dir, output), output
        )

    add_parquet_file(data_dir, "lake_txns", [(*txn("b"), 1)])
    assert run_stream() == "a"
    add_parquet_file(data_dir, "lake_txns", [(*txn("c"), 1), (*txn("d"), 2)])
    add_parquet_file(data_dir, "lake_commits", [commit(1), commit(2)])
    assert [run_stream(), run_stream()] == ["bcd", ""]


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_lake(tmp_path / "data", [txn("a")])
    output = tmp_path / "output"
    assert (
        run_stream_and_collect_ids(stream_current_rows(spark, data_dir, output), output)
        == "a"
    )
    add_parquet_file(data_dir, "lake_txns", [(*txn("b"), 0)])
    for file in Path(table_path(data_dir, "lake_txns")).iterdir():
        os.utime(file, (1_000_000, 1_000_000))
    assert (
        run_stream_and_collect_ids(stream_current_rows(spark, data_dir, output), output)
        == "b"
    )


def test_reads_data_folder_partitioned_by_version(spark, tmp_path):
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    df = create_df(
        spark,
        [(*txn(txn_id), version) for version, txn_id in enumerate("abcd")],
        TABLE_SCHEMAS["lake_txns"],
    )
    df.write.partitionBy("batch_version").parquet(table_path(data_dir, "lake_txns"))
    add_parquet_file(
        data_dir, "lake_commits", [commit(0), commit(1, "Overwrite"), commit(2)]
    )
    assert_rows_equal(
        open_lake(spark, data_dir).rows(), [(*txn("b"), 1), (*txn("c"), 2)]
    )
    assert (
        run_stream_and_collect_ids(stream_current_rows(spark, data_dir, output), output)
        == "bc"
    )
