"""Write web pages to WARC archives and read them back, tolerating corrupt data.

Tasks stream files through Arrow's file systems, so memory usage does not depend on file size.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.warc_format import format_digest, format_record, scan_archive
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import ScratchSpace, materialize

# Extension fields for the page id and, in revisit records, the id of the page that holds the payload.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"
# The standard WARC profile for a revisit record whose payload is identical to that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 2**22
_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "reason": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


class ArchiveScan(NamedTuple):
    """A scan result with one row in `scanned` per record or gap. Materialize it to read both without rescanning."""

    scanned: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records, with their location, type, `fields`, `http_fields`, `payload` and hex payload digest."""
        header_cols = {
            "record_type": "warc-type",
            "record_id": "warc-record-id",
            "target_uri": "warc-target-uri",
        }
        valid_records = self.scanned.where("reason IS NULL").drop("reason")
        return valid_records.withColumns(
            {name: F.col("fields")[field] for name, field in header_cols.items()}
        )

    @property
    def intact_records(self) -> DataFrame:
        """A fail-fast version of `records`: evaluating it raises an error at the first gap."""
        error = F.raise_error(
            F.format_string("%s at byte %d of %s", "reason", "offset", "path")
        )
        return ArchiveScan(
            self.scanned.withColumn(
                "reason", F.when(F.col("reason").isNotNull(), error)
            )
        ).records

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: the `path`, `offset`, `length` and `reason` of every unreadable byte range."""
        return self.scanned.where("reason IS NOT NULL").select(
            "path", "offset", "length", "reason"
        )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 3,
) -> DataFrame:
    """Write one record per row to a new or empty `output_dir`; return each file's `path`, `records` and `bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records that refer to it. Null HTML is written
    as empty and a null URL as `about:blank`. A null id sorts lowest and is omitted from the record.
    Duplicate rows produce duplicate records. Files are uncompressed if `gzip_level` is None.
    A naive `captured_at` is interpreted as UTC.

    Each task writes a hidden temporary file and then renames it after its partition, so a failed or
    repeated task never exposes a partial or duplicate file to readers.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists() and target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    output_dir = target.qualified()
    date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        fs, directory = _resolve_file_system(output_dir)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
        temp_path = f"{directory}/.{file_name}.{uuid4().hex}"
        record_count = 0
        byte_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for record_count, row in enumerate(chain([first_row], rows), 1):
                byte_count += file.write(_format_page_record(row, date, gzip_level))
        fs.move(temp_path, f"{directory}/{file_name}")
        yield pa.record_batch(
            {
                "path": [f"{output_dir}/{file_name}"],
                "records": [record_count],
                "bytes": [byte_count],
            }
        )

    page = F.struct(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(url_col), F.lit("about:blank")).alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        null_to_empty(F.col(html_col)).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha1("payload"))
    with ScratchSpace(pages.sparkSession) as scratch:
        large_pages = rows.where(F.length("payload") >= min_revisit_bytes)
        digest_groups = large_pages.groupBy("digest").agg(
            F.max("page").alias("original"), F.count("*").alias("copies")
        )
        originals = scratch.lookup(
            digest_groups.where("copies > 1").drop("copies")
        ).rows
        manifest = rows.join(originals, "digest", "left").mapInArrow(
            write_partition, "path string, records long, bytes long"
        )
        return materialize(manifest)


def read_archives(spark: SparkSession, path: str) -> ArchiveScan:
    """Read the uncompressed or gzipped WARC files in a directory or glob, skipping only corrupt records."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, file_path = _resolve_file_system(uri)
            with BufferedReader(fs.open_input_file(file_path), _BUFFER_BYTES) as file:
                rows, buffered_bytes = [], 0
                for entry in scan_archive(file):
                    rows.append({"path": uri, **entry._asdict()})
                    buffered_bytes += entry.length + len(rows[-1].get("payload", b""))
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)

    # Spark lists the files and assigns them to tasks by size, but does not read them as `content` is not selected.
    file_paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )
    return ArchiveScan(
        file_paths.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    )


def _format_page_record(row: dict, date: str, gzip_level: int | None) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = row["digest"]
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"]),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: _escape_header_value(page["id"]),
    }
    if original in (None, page):
        return format_record(fields, headers + payload, gzip_level)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: _escape_header_value(original["id"]),
    }
    return format_record(fields | revisit_fields, headers, gzip_level)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so that a revisit can refer to a response written by another task."""
    return (
        f"<{uuid5(NAMESPACE_URL, f'{page["url"]} {page["id"]} {digest} {date}').urn}>"
    )


def _escape_header_value(value: object) -> str | None:
    """Percent-encode spaces and control characters to prevent field truncation and header injection."""
    return (
        None
        if value is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe="/:@")))
