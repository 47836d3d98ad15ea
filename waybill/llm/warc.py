"""Write WARC archives with duplicate payloads as revisits, and read them tolerating corruption."""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.files import SUCCESS_MARKER, Folder, literal_path
from waybill.llm.batches import text_of, use_small_batches
from waybill.llm.warc_records import CorruptRange, Record, gzip_record, scan_archive
from waybill.operators.rows import first_per_key
from waybill.operators.skew import lookup_join
from waybill.session import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"
RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, "
    "page_id long, url string, date string, refers_to_id string, payload binary, reason string"
)

# The WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_BATCH_BYTES = 2**21


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**25,
    gzip_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new folder; return each ``archive`` and its ``records`` count.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response, and
    other ids as revisits of it. A page with a null id is always a response. Spaces and control
    characters in URLs are percent-encoded, and a missing URL defaults to ``about:blank``.

    Files roll over at ``archive_bytes``. Each is renamed to its final name only when complete, and
    a retried task writes the same names, so executor loss neither drops nor duplicates records.
    ``_SUCCESS`` marks the finished folder, which must be on a file system that PyArrow supports.
    """
    target = Folder(pages.sparkSession, folder)
    if target.entries():
        raise FileExistsError(f"{folder} already holds files")
    scheme, _, path = target.qualified_path().partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            gzip_record(*record, gzip_level) for record in _build_records(rows, date)
        )
        for name, record_count in _write_files(members, uri, archive_bytes):
            yield pa.record_batch({"archive": [name], "records": [record_count]})

    use_small_batches(pages.sparkSession)
    sorted_pages = _with_revisit_targets(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    manifest = materialize(
        sorted_pages.mapInArrow(write_partition, "archive string, records long")
    )
    target.create(SUCCESS_MARKER, "")
    return manifest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder recursively, one row per valid record.

    Corrupt byte ranges never fail the job. They are logged and quarantined as rows with
    ``record_type`` ``gap``, with their ``offset``, ``length`` and ``reason`` and the raw bytes as
    the ``payload``. A task holds one archive in memory at a time, which may be up to 2 GB.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            path, content = path.as_py(), content.as_py()
            for item in scan_archive(content):
                rows.append(_record_to_row(item, path, content))
                buffered_bytes += len(rows[-1]["payload"]) + len(path)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    use_small_batches(spark)
    files = spark.read.load(
        literal_path(folder),
        "binaryFile",
        pathGlobFilter="*.warc{,.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path", "content").mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and set ``refers_to`` to that page id.

    These are null if the referenced response is missing. ``records`` is scanned three times.
    """
    is_revisit = F.col("record_type") == REVISIT
    responses = records.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    originals = first_per_key(responses, ["refers_to_id"], ["refers_to"])
    records = records.drop("refers_to")
    revisits = records.where(is_revisit).drop(*columns)
    resolved = lookup_join(revisits, originals, "refers_to_id", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page's ``payload`` and ``digest``, and the ``original`` page it duplicates.

    Duplicates are detected on digests alone, and payloads are partitioned by page, so a heavily
    duplicated payload does not cause skew.
    """
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        text_of("url").alias("url"),
        text_of("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    can_dedupe = (F.length("payload") >= min_bytes) & F.col("page_id").isNotNull()
    digests = materialize_as_parquet(
        payloads.where(can_dedupe).select("page_id", "digest"), "digests"
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = (
        lookup_join(digests, originals, "digest")
        .where("page_id != original")
        .distinct()
    )
    return payloads.join(revisits, ["page_id", "digest"], "left")


def _build_records(pages: Iterable[dict], date: str) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block for each page.

    Duplicate rows must be adjacent; they are numbered to keep record ids unique.
    """

    def make_record_id(page_id: int | None, digest: str, occurrence: int = 0) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}/{occurrence}').urn}>"

    previous_key, occurrence = None, 0
    for page in pages:
        key = (page["page_id"], page["digest"])
        is_revisit = page["original"] is not None
        previous_key, occurrence = key, occurrence + 1 if key == previous_key else 0
        url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
        fields = {
            "WARC-Type": REVISIT if is_revisit else RESPONSE,
            "WARC-Record-ID": make_record_id(*key, occurrence),
            "WARC-Date": date,
            "WARC-Target-URI": url or _DEFAULT_URL,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": (
                make_record_id(page["original"], page["digest"]) if is_revisit else None
            ),
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        yield fields, _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
            b"" if is_revisit else page["payload"]
        )


def _write_files(
    members: Iterator[bytes], uri: str, target_bytes: int
) -> Iterator[tuple[str, int]]:
    """Write this task's archive files, yielding each file name and its record count."""
    file_system, folder = FileSystem.from_uri(uri)
    for file_index, first_member in enumerate(members):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        record_count = 1
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            bytes_written = file.write(first_member)
            while bytes_written < target_bytes and (member := next(members, None)):
                bytes_written, record_count = (
                    bytes_written + file.write(member),
                    record_count + 1,
                )
        file_system.move(temp_path, f"{folder}/{name}")
        yield name, record_count


def _record_to_row(item: Record | CorruptRange, path: str, archive: bytes) -> dict:
    location = {"archive": path, "offset": item.offset, "length": item.length}
    if isinstance(item, CorruptRange):
        log.warning(
            "Skipped %d bytes at %d of %s: %s",
            item.length,
            item.offset,
            path,
            item.reason,
        )
        skipped = archive[item.offset : item.offset + item.length]
        return location | {
            "record_type": GAP,
            "payload": skipped,
            "reason": item.reason,
        }
    page_id = item.fields.get("page-id", "")
    is_valid_id = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return location | {
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "page_id": int(page_id) if is_valid_id else None,
        "url": item.fields.get("warc-target-uri"),
        "date": item.fields["warc-date"],
        "refers_to_id": item.fields.get("warc-refers-to"),
        "payload": item.payload,
    }
