"""Serialize WARC 1.1 records and parse them from possibly corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.DOTALL | re.ASCII)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_INFLATE_CHUNK_BYTES = 2**14


class Record(NamedTuple):
    """A valid record, whose ``offset`` points to its version line or its gzip member.

    Field names are lowercased. For an HTTP message, the payload is the body.
    """

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record; ``reason`` is its first validation error."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(ValueError):
    pass


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields that are None."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, wbits=31)


def scan_archive(
    archive: bytes, in_member: bool = False
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in order.

    After a validation error, scanning resumes at the next gzip member or version line that passes
    all checks. Items found inside a gzip member report the offset and length of that member.
    """
    position, gap = 0, None
    while position < len(archive):
        try:
            if archive.startswith(_GZIP_MAGIC, position) and not in_member:
                content, end = _inflate(archive, position)
                location = {"offset": position, "length": end - position}
                items = (
                    item._replace(**location)
                    for item in scan_archive(content, in_member=True)
                )
            else:
                record = _parse_record(archive, position)
                items, end = [record], position + record.length
        except _CorruptRecordError as error:
            gap = gap or CorruptRange(position, 0, str(error))
            candidate = _RECORD_START_PATTERN.search(archive, position + 1)
            position = candidate.start() if candidate else len(archive)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from items
        position, gap = end, None
    if gap:
        yield gap._replace(length=position - gap.offset)


def _inflate(archive: bytes, start: int) -> tuple[bytes, int]:
    """Decompress a gzip member, verifying checksum and length; return content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    position = start
    while not decompressor.eof:
        chunk = archive[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position += len(chunk)
    content = b"".join(parts)
    if not _VERSION_LINE.search(content):
        raise _CorruptRecordError("gzip member without a record")
    return content, position - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> Record:
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise _CorruptRecordError("no version line")
    fields, block_start = _parse_fields(data, version.end())
    length = fields.get("content-length", "")
    if _REQUIRED_FIELDS - fields.keys() or not re.fullmatch("[0-9]{1,18}", length):
        raise _CorruptRecordError("incomplete header")
    block_end = block_start + int(length)
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong content length")

    payload = block = data[block_start:block_end]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    # These records declare the digest of the full payload but do not contain all of it.
    is_partial = fields["warc-type"] == "revisit" or (
        fields.keys() & {"warc-truncated", "warc-segment-number"}
    )
    if not is_partial and not _matches_digest(
        payload, fields.get("warc-payload-digest", "")
    ):
        raise _CorruptRecordError("wrong payload digest")
    return Record(start, block_end + len(_BLANK_LINE) - start, fields, payload)


def _parse_fields(data: bytes, position: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line; return them and the offset after that line."""
    fields, name = {}, None
    while (end := data.find(b"\r\n", position)) != position:
        # A version line here means that the header was truncated and another record follows.
        if end < 0 or _VERSION_LINE.search(data, position, end + 2):
            raise _CorruptRecordError("truncated header")
        line = data[position:end].decode(errors="replace")
        position = end + 2
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        elif field := _FIELD_PATTERN.fullmatch(line):
            name = field[1].lower()
            fields[name] = field[2].strip(" \t")
        else:
            raise _CorruptRecordError("malformed header")
    return fields, position + 2


def _matches_digest(content: bytes, declared: str) -> bool:
    """Check content against a hex or Base32 digest. A missing or unknown algorithm passes."""
    algorithm, _, value = declared.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
