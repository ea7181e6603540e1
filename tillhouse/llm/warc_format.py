"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt data.

A file is a sequence of records, each either uncompressed or in its own gzip member. When a record
fails validation, the reader resynchronizes at the next gzip member or version line that starts a valid
record, and reports the skipped bytes as a gap.
"""

import hashlib
import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from io import SEEK_END, BytesIO
from typing import BinaryIO, NamedTuple

# A single Spark value cannot be much larger. Gzip members that decompress beyond this size are quarantined.
MAX_RECORD_BYTES = 2**30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_START_MARKER_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):[ \t]*(.*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_LINE_BYTES = 2**24
_CHUNK_BYTES = 2**14


class Record(NamedTuple):
    """A valid record spanning `length` bytes from `offset`. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes
    payload_digest: str | None


class Gap(NamedTuple):
    """An unreadable range of `length` bytes from `offset`. `reason` is the first validation failure in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. `rescued` holds any valid records recovered from the same gzip member."""

    def __init__(self, reason: str, recovered: Sequence[Record] = ()):
        super().__init__(reason)
        self.rescued = recovered


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting `fields` that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [_VERSION_LINES[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def format_digest(sha1: bytes) -> str:
    return f"sha1:{b32encode(sha1).decode()}"


def scan_archive(file: BinaryIO) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file. Together they cover every byte.

    Only one record or gzip member is held in memory at a time. Records in the same member share its offset
    and length. A corrupt member is reported as a gap in full, and records recovered from it have length 0.
    """
    return _scan(file, _read_member_or_record)


def _scan(
    file: BinaryIO, read_records: Callable[[BinaryIO, int], list[Record]]
) -> Iterator[Record | Gap]:
    size = file.seek(0, SEEK_END)
    offset, gap, recovered_ids = 0, None, set()
    while offset < size:
        file.seek(offset)
        try:
            records = read_records(file, size)
        except _CorruptRecordError as error:
            if error.rescued:
                yield from _close_gap(gap, offset)
                yield from (
                    record._replace(offset=offset, length=0) for record in error.rescued
                )
                gap, recovered_ids = None, {
                    record.fields["warc-record-id"] for record in error.rescued
                }
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_start_marker(file, offset + 1, size)
            continue
        # Gzip stores incompressible data verbatim, so resynchronizing can find an already recovered record.
        if new_records := [
            record
            for record in records
            if record.fields["warc-record-id"] not in recovered_ids
        ]:
            yield from _close_gap(gap, offset)
            yield from new_records
            gap = None
        elif records:
            gap = gap or Gap(offset, 0, "rescued already")
        offset = file.tell()
    yield from _close_gap(gap, size)


def _close_gap(gap: Gap | None, end: int) -> list[Gap]:
    return [gap._replace(length=end - gap.offset)] if gap else []


def _read_member_or_record(file: BinaryIO, size: int) -> list[Record]:
    offset = file.tell()
    is_gzip_member = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    return _read_member(file) if is_gzip_member else _read_plain(file, size)


def _read_plain(file: BinaryIO, size: int) -> list[Record]:
    return [_read_record(file, size)]


def _read_member(file: BinaryIO) -> list[Record]:
    """Read the records in a gzip member.

    If decompression fails, a record is recovered only if it has a block digest and more data follows it.
    """
    offset = file.tell()
    content, gzip_error = _inflate_member(file)
    entries = list(_scan(BytesIO(content), _read_plain))
    records = [entry for entry in entries if isinstance(entry, Record)]
    if gzip_error:
        verified = (
            record
            for record in records
            if _parse_digest(record.fields.get("warc-block-digest", ""))[1]
        )
        raise _CorruptRecordError(
            gzip_error,
            [
                record
                for record in verified
                if record.offset + record.length < len(content)
            ],
        )
    if gaps := [entry for entry in entries if isinstance(entry, Gap)]:
        raise _CorruptRecordError(gaps[0].reason, records)
    return [
        record._replace(offset=offset, length=file.tell() - offset)
        for record in records
    ]


def _inflate_member(file: BinaryIO) -> tuple[bytes, str | None]:
    """Decompress as much of a gzip member as possible; return the content and the failure reason, if any."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = BytesIO()
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            return content.getvalue(), "truncated gzip member"
        checkpoint = decompressor.copy()
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error:
            # A failed call returns no output, so retry the chunk byte by byte up to the error.
            with suppress(zlib.error):
                for byte in chunk:
                    content.write(checkpoint.decompress(bytes([byte])))
            return content.getvalue(), "corrupt gzip member"
        if content.tell() > MAX_RECORD_BYTES:
            raise _CorruptRecordError("record too large")
    file.seek(file.tell() - len(decompressor.unused_data))
    return content.getvalue(), None


def _read_record(file: BinaryIO, size: int) -> Record:
    offset = file.tell()
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _read_fields(file)
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("missing required field")
    block = _read_block(file, int(fields["content-length"]), size)

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, payload = block.partition(_BLANK_LINE)
        lines = (
            line.partition(":") for line in headers.decode("latin-1").split("\r\n")[1:]
        )
        http_fields = {name.lower(): value.strip() for name, _, value in lines}
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _verify_digest(fields["warc-payload-digest"], payload)
    payload_digest = _parse_digest(fields.get("warc-payload-digest", ""))[1]
    return Record(
        offset,
        file.tell() - offset,
        fields,
        http_fields,
        payload,
        payload_digest and payload_digest.hex(),
    )


def _read_fields(file: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := file.readline(_MAX_LINE_BYTES).decode(errors="replace")) != "\r\n":
        if not line.endswith("\r\n"):
            raise _CorruptRecordError("malformed header")
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        elif match := _HEADER_FIELD_PATTERN.match(line):
            name = match[1].lower()
            value = match[2].rstrip(" \t\r")
            # A duplicate required field means that a truncated header has run into the next record's header.
            if name in fields and name in _REQUIRED_FIELDS:
                raise _CorruptRecordError("malformed header")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        else:
            raise _CorruptRecordError("malformed header")
    return fields


def _read_block(file: BinaryIO, length: int, size: int) -> bytes:
    """Read a content block, validating its terminator first to avoid allocating memory for a corrupt length."""
    start = file.tell()
    if start + length + len(_BLANK_LINE) > size:
        raise _CorruptRecordError("truncated record")
    if length > MAX_RECORD_BYTES:
        raise _CorruptRecordError("record too large")
    file.seek(start + length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    file.seek(start)
    block = file.read(length)
    file.seek(start + length + len(_BLANK_LINE))
    return block


def _verify_digest(labelled_digest: str, content: bytes) -> None:
    algorithm, digest = _parse_digest(labelled_digest)
    if digest is not None and hashlib.new(algorithm, content).digest() != digest:
        raise _CorruptRecordError("digest mismatch")


def _parse_digest(labelled_digest: str) -> tuple[str, bytes | None]:
    """Parse `algorithm:value` with a hex or Base32 value. The returned digest is None for an unknown algorithm."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return algorithm, None
    try:
        is_hex = len(value) == 2 * hashlib.new(algorithm).digest_size
        return algorithm, (
            bytes.fromhex(value)
            if is_hex
            else b32decode(value + "=" * (-len(value) % 8), casefold=True)
        )
    except ValueError:
        raise _CorruptRecordError("malformed digest") from None


def _find_next_start_marker(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _CHUNK_BYTES):
        file.seek(start)
        if match := _START_MARKER_PATTERN.search(
            file.read(_CHUNK_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size
