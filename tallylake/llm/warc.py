"""Write pages to WARC archives with payload deduplication, and read them back.

Each task writes one archive, and each archive is streamed by a single task when read. Tasks access the
files through Arrow file systems: local or mounted directories, HDFS, S3 and GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.batches import BATCH_BYTES, Columns, map_partitions
from tallylake.llm.corpus import select_page_sources
from tallylake.llm.warc_records import (
    Record,
    WarcError,
    format_record,
    labelled_digest,
    read_records,
)
from tallylake.operators.joins import broadcast_if_small
from tallylake.operators.skew import skew_aware_lookup_join
from tallylake.sources.files import Folder
from tallylake.workspace import write_temp_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
MISSING_URL = "about:invalid"
INVALID_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
BUFFER_BYTES = 2**20
BYTES_PER_ROW = 500

RECORD_SCHEMA = (
    "archive string, archive_offset bigint, record_id string, record_type string, captured_at string, url string, "
    "page_id bigint, refers_to_record string, payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> int:
    """Write one WARC record per page to a new directory and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as a response and the rest as
    revisits that refer to it. All other pages, including duplicate rows of a response, are written as
    responses. Spaces and control characters in URLs are percent-encoded, and a null URL is read back as null.

    Each archive is published only once fully written and is named by partition id, so a retried task
    overwrites its own file. A ``_SUCCESS`` marker indicates that the directory is complete.
    """
    folder = Folder(pages.sparkSession, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    folder.create()
    destination = folder.absolute()
    crawl_id = uuid.uuid4()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        members = (
            format_record(*_build_page_record(crawl_id, date, **row), compression_level)
            for row in rows
        )
        yield [[_write_archive(destination, members)]]

    sources = select_page_sources(pages).select(
        "page_id", "url", F.col("html").cast("binary").alias("payload")
    )
    with_originals = sources.join(
        broadcast_if_small(_find_revisits(sources, min_revisit_bytes)),
        "page_id",
        "left",
    )
    record_count = (
        map_partitions(with_originals, write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    folder.publish_text("_SUCCESS", "")
    return record_count or 0


def read_archives(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``location`` into one row per record, with schema ``RECORD_SCHEMA``.

    Framing and all digests are verified regardless of ``with_payloads``; corruption raises an error with
    the file name and byte offset. ``payload_digest`` is hex-encoded. A revisit record declares the digest
    of the full payload but has no payload of its own; see ``resolve_revisits``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for record in _read_archive(archive):
                rows.append(_record_to_row(archive, record, with_payloads))
                buffered_bytes += BYTES_PER_ROW + with_payloads * len(record.payload)
                if buffered_bytes >= BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    return map_partitions(files.select("path"), read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload``, ``payload_bytes`` and ``refers_to`` (page id) from its original response.

    All three are null if no response matches the record id and digest that the revisit references.
    """
    records = write_temp_table(records.drop("refers_to"), "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        records.filter(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            *(F.first(name).alias(name) for name in ("payload_bytes", "payload")),
        )
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload")
    resolved = skew_aware_lookup_join(
        revisits, responses, ["refers_to_record", "payload_digest"], "left"
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(sources: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` and ``original`` page id of each revisit.

    Payloads are compared by SHA-256, since SHA-1 is vulnerable to collision attacks.
    """
    large_pages = sources.filter(F.length("payload") >= min_bytes)
    digests = write_temp_table(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "digests",
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")
    )
    duplicates = skew_aware_lookup_join(
        digests, originals.filter(F.col("copies") > 1), ["digest"]
    )
    return write_temp_table(
        duplicates.filter("page_id != original")
        .select("page_id", "original")
        .distinct(),
        "revisits",
    )


def _build_page_record(
    crawl_id: uuid.UUID,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page."""
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(crawl_id, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            MISSING_URL
            if url is None
            else INVALID_URL_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original is None:
        return fields, HTTP_HEADER % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(crawl_id, original),
    }
    return fields | revisit_fields, HTTP_HEADER % len(payload)


def _record_id(crawl_id: uuid.UUID, page_id: int) -> str:
    return f"<{uuid.uuid5(crawl_id, str(page_id)).urn}>"


def _record_to_row(archive: str, record: Record, with_payload: bool) -> tuple:
    get_field = record.fields.get
    return (
        archive,
        record.offset,
        get_field("warc-record-id"),
        get_field("warc-type"),
        get_field("warc-date"),
        (
            None
            if get_field("warc-target-uri") == MISSING_URL
            else get_field("warc-target-uri")
        ),
        int(get_field("page-id")) if get_field("page-id") else None,
        get_field("warc-refers-to"),
        record.payload_digest and record.payload_digest.hex(),
        len(record.payload),
        record.payload if with_payload else None,
    )


def _write_archive(destination: str, members: Iterator[bytes]) -> int:
    """Write this task's archive and return its record count. An empty partition produces no file."""
    if (first := next(members, None)) is None:
        return 0
    fs, folder = _resolve_file_system(destination)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for member in chain([first], members):
            stream.write(member)
            record_count += 1
    fs.move(temp_path, f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz")
    return record_count


def _read_archive(archive: str) -> Iterator[Record]:
    fs, path = _resolve_file_system(archive)
    with fs.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        try:
            yield from read_records(stream)
        except WarcError as error:
            raise WarcError(f"{archive}: {error}") from error


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path (a URI without percent-encoding)."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))
