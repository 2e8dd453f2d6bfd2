"""Tests for WARC archives using round trips, Python's gzip reader and deliberately corrupted input."""

import gzip
import hashlib
import io
import random
from collections.abc import Callable

import pytest
from pyspark.errors import PythonException

from tallylake.llm.warc import read_archives, resolve_revisits, write_archives
from tallylake.llm.warc_records import (
    WarcError,
    format_record,
    labelled_digest,
    read_records,
)
from tallylake.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_rows_equal
from tests.llm.samples import pages
from tests.tables import settings

PAYLOAD = b"first\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b last"
GZIP_MEMBER = format_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(PAYLOAD)},
    PAYLOAD,
    6,
)


class ShortReadStream(io.BytesIO):
    """A stream that returns at most three bytes per read."""

    def read(self, size: int = -1) -> bytes:
        return super().read(3)


def mutate_gzip_member(transform: Callable[[bytes], bytes]) -> bytes:
    return gzip.compress(transform(gzip.decompress(GZIP_MEMBER)), mtime=0)


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_records_are_framed_by_content_length_only(stream):
    payloads = [PAYLOAD, b"", bytes(100_000), random.Random(1).randbytes(40_000)]
    members = [
        format_record({"WARC-Type": "resource"}, payload, 6) for payload in payloads
    ]
    records = list(read_records(stream(b"".join(members))))
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


def test_reader_consumes_stream_lazily():
    stream = io.BytesIO(GZIP_MEMBER * 10_000)
    next(read_records(stream))
    assert stream.tell() < 100_000


def test_reads_record_from_third_party_writer():
    digest = hashlib.sha256(b"body").hexdigest()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest:\r\n SHA-256:{digest}\r\ncontent-length:4"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nbody\r\n\r\n".encode()))
    )
    assert (record.payload, record.payload_digest.hex()) == (b"body", digest)


CORRUPT_INPUT_BY_ERROR = {
    "inside a gzip member": GZIP_MEMBER[:-5],
    "incorrect data check": GZIP_MEMBER[:-8] + bytes(4) + GZIP_MEMBER[-4:],
    "incorrect header check": b"not gzip",
    "warc-block-digest": mutate_gzip_member(
        lambda record: record.replace(b"first", b"First")
    ),
    "warc-payload-digest": mutate_gzip_member(
        lambda record: record.replace(b"first", b"First").replace(b"Block", b"Other")
    ),
    "Content-Length says": mutate_gzip_member(
        lambda record: record.replace(b"first", b"firs")
    ),
    "member does not end": mutate_gzip_member(lambda record: record * 2),
    "lacks its version": mutate_gzip_member(lambda record: record[1:]),
    "header does not end": mutate_gzip_member(lambda record: record[:20]),
}


@pytest.mark.parametrize("message", CORRUPT_INPUT_BY_ERROR)
def test_corruption_is_reported_with_byte_offset(message):
    with pytest.raises(WarcError, match=f"byte {len(GZIP_MEMBER)}: .*{message}"):
        list(read_records(io.BytesIO(GZIP_MEMBER + CORRUPT_INPUT_BY_ERROR[message])))


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_edge_case_pages_round_trip(spark, tmp_path, hot_keys, broadcast_bytes):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = random.Random(2).randbytes(1_500_000).hex()
    rows = [(n, f"http://a.example/{n}", large_html) for n in range(10, 40)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "http://é.example/", small_html),
        (4, "u", small_html),
        (4, "u", small_html),
    ]
    rows += [
        (-5, "u", huge_html),
        (6, "u", "\r\n\r\nWARC/1.1\r\n\x00"),
        (7, "a b\r\nPage-ID: 9", "injected"),
    ]
    archive_dir = tmp_path / "crawl #1 100%"
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert write_archives(pages(spark, rows), str(archive_dir)) == len(rows)
        records_df = resolve_revisits(read_archives(spark, str(archive_dir)))

    def build_expected_row(page_id: int, url: str | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 39) if 10 <= page_id < 39 else ("response", None)
        )
        url = "a%20b%0D%0APage-ID:%209" if page_id == 7 else url
        return (
            page_id,
            url,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    columns = (
        "page_id url payload payload_bytes payload_digest record_type refers_to".split()
    )
    assert_rows_equal(
        records_df.select(*columns), [build_expected_row(*row) for row in rows]
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 1


def test_handles_empty_input_and_rejects_existing_output_and_truncated_file(
    spark, tmp_path
):
    assert write_archives(pages(spark, []), str(tmp_path)) == 0
    assert_rows_equal(resolve_revisits(read_archives(spark, str(tmp_path))), [])
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))
    (tmp_path / "cut.warc.gz").write_bytes(GZIP_MEMBER[:-5])
    with pytest.raises(PythonException, match="cut.warc.gz: record at byte 0"):
        read_archives(spark, str(tmp_path)).collect()
