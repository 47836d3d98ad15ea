"""Tests for reading and writing WARC archives, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql_definition, as_multiset
from tests.llm.made_up import EDGE_CASE_TEXTS, prose, table
from waybill.llm.queries import archived_pages
from waybill.llm.warc import read_archives, resolve_revisits, write_archives
from waybill.llm.warc_records import CorruptRange, Record, gzip_record, scan_archive

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
PAYLOADS = [prose(20, seed).encode() for seed in range(3)]
GZIP_MEMBERS = [gzip_record(WARC_HEADERS, payload, 6) for payload in PAYLOADS]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]


def read_verified_payloads(archive: bytes) -> list[bytes]:
    """Assert that records and corrupt ranges cover every byte, then return the record payloads."""
    items = list(scan_archive(archive))
    byte_ranges = sorted({(item.offset, item.offset + item.length) for item in items})
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(archive),
    ]
    return [item.payload for item in items if isinstance(item, Record)]


@pytest.mark.parametrize(
    "records", [GZIP_MEMBERS, UNCOMPRESSED_RECORDS], ids=["gzip", "plain"]
)
def test_corrupt_record_does_not_affect_adjacent_records(records):
    first, middle, last = records
    for offset in range(len(middle)):
        corrupted = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        assert read_verified_payloads(first + corrupted + last) in (
            PAYLOADS,
            PAYLOADS[::2],
        )
        assert read_verified_payloads(first + middle[:offset] + last) == PAYLOADS[::2]
        assert (
            read_verified_payloads(first + middle[offset + 1 :] + last) == PAYLOADS[::2]
        )
        assert read_verified_payloads(first + middle[:offset]) == PAYLOADS[:1]


def test_false_record_markers_merge_into_one_corrupt_range():
    corrupt_bytes = b"junk \x1f\x8b\x08 more WARC/1.0\r\nnot a field\r\n"
    items = list(
        scan_archive(GZIP_MEMBERS[0] + corrupt_bytes + UNCOMPRESSED_RECORDS[1])
    )
    assert (
        items[1]
        == CorruptRange(len(GZIP_MEMBERS[0]), len(corrupt_bytes), "no version line")
        and len(items) == 3
    )


def test_reads_third_party_archives():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:y>\r\nWARC-Date: 2020\r\n"
        b"Note: folded\r\n\tline\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Length: 4\r\n\r\n"
        b"body\r\n\r\n" % digest
    )
    assert next(scan_archive(record)).fields["note"] == "folded line"
    assert (
        next(scan_archive(record.replace(b"body", b"bode"))).reason
        == "wrong payload digest"
    )
    assert read_verified_payloads(
        gzip.compress(record + b"".join(UNCOMPRESSED_RECORDS))
    ) == [b"body", *PAYLOADS]


def test_pages_round_trip_without_data_loss(spark, many_tasks, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS * 2,
        *["é" * 50, "x" * 99] * 2,
        UNCOMPRESSED_RECORDS[0].decode(),
        prose(500_000, 1),
    ]
    rows = [(2**40 - n, f"http://a.test/{n}", body) for n, body in enumerate(bodies)]
    output_dir = str(tmp_path / "a [b] 100%")
    manifest = write_archives(
        table(spark, rows, PAGE_SCHEMA), output_dir, archive_bytes=1000
    ).collect()
    assert sum(row.records for row in manifest) == len(rows) and len(manifest) > 8

    def build_expected_row(page_id: int, url: str, body: str | None) -> tuple:
        payload = (body or "").encode()
        original_id = min(row[0] for row in rows if row[2] == body)
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id > original_id
            else ("response", None)
        )
        return page_id, url, payload, *type_and_ref

    records = resolve_revisits(read_archives(spark, output_dir), "payload")
    actual = records.select("page_id", "url", "payload", "record_type", "refers_to")
    assert as_multiset(actual) == as_multiset(build_expected_row(*row) for row in rows)


def test_quarantines_corrupt_bytes_and_recovers_later_records(spark, tmp_path):
    (tmp_path / "hurt.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:40] + GZIP_MEMBERS[2]
    )
    rows = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.record_type for row in rows] == ["resource", "gap", "resource"]
    assert [row.payload for row in rows] == [
        PAYLOADS[0],
        GZIP_MEMBERS[1][:40],
        PAYLOADS[2],
    ]
    assert (rows[1].offset, rows[1].length) == (
        len(GZIP_MEMBERS[0]),
        40,
    ) and "gzip" in rows[1].reason


def test_output_is_deterministic_with_nulls_duplicates_and_column_collisions(
    spark, tmp_path
):
    body = prose(40, 1)
    rows = (
        [(1, None, body, "d")] * 2
        + [(2, "a b\r\nc", body, "d")] * 2
        + [(None, "u", body, "d")]
    )
    pages = table(spark, rows, f"{PAGE_SCHEMA}, digest string")
    output_dirs = [tmp_path / "a", tmp_path / "b"]
    for output_dir in output_dirs:
        write_archives(
            pages, str(output_dir), captured_at=datetime(2025, 1, 1, tzinfo=UTC)
        )
    first, second = (
        {f.name: f.read_bytes() for f in output_dir.iterdir()}
        for output_dir in output_dirs
    )
    assert first == second and "_SUCCESS" in first

    records = resolve_revisits(read_archives(spark, str(output_dirs[0])))
    expected = (
        [(1, "about:blank", None)] * 2
        + [(2, "a%20b%0D%0Ac", 1)] * 2
        + [(None, "u", None)]
    )
    assert as_multiset(records.select("page_id", "url", "refers_to")) == as_multiset(
        expected
    )
    assert records.select("record_id").distinct().count() == 5
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dirs[0]))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none")).count()
        == 0
    )
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archived_pages_match_sql_definition(spark, sample_dir, tmp_path):
    sample_html = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    rows = [
        (n, "u", html)
        for n, html in enumerate([*sample_html[:5], *EDGE_CASE_TEXTS] * 3)
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    for input_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql_definition(
            archived_pages(spark, input_dir), "archived_pages", input_dir
        )
