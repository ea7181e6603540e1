"""Tests for WARC round trips and recovery of intact records from corrupt archives. All test data is synthetic."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import datetime
from io import BytesIO
from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.comparison import to_multiset
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.llm.warc_format import Gap, Record, format_record, scan_archive

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 1, 12)
PAYLOADS = [
    b"first",
    b"",
    b"WARC/1.1\r\nno record \x1f\x8b\x08 nor member\r\n\r\n",
    bytes(range(256)) * 3,
    b"last",
]


def record(record_id, payload, gzip_level=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return format_record(fields, payload, gzip_level)


@given(
    st.sampled_from([None, 6]),
    st.integers(0, 2000),
    st.integers(0, 300),
    st.binary(max_size=20),
)
def test_recovers_intact_records_after_arbitrary_corruption(
    gzip_level, start, num_removed, inserted_bytes
):
    records = [record(i, payload, gzip_level) for i, payload in enumerate(PAYLOADS)]
    archive = b"".join(records)
    start %= len(archive) + 1
    corrupted = archive[:start] + inserted_bytes + archive[start + num_removed :]
    items = list(scan_archive(BytesIO(corrupted)))

    assert [0, *accumulate(item.length for item in items)] == [
        *(item.offset for item in items),
        len(corrupted),
    ]
    spans = zip(PAYLOADS, pairwise(accumulate(map(len, records), initial=0)))
    intact_payloads = {
        payload
        for payload, (span_start, span_end) in spans
        if span_end <= start or span_start >= start + num_removed
    }
    assert (
        intact_payloads
        <= {item.payload for item in items if isinstance(item, Record)}
        <= set(PAYLOADS)
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (record(1, b"payload").replace(b"payload", b"pAyload"), "digest mismatch"),
        (
            record(1, b"payload").replace(b"Length: 7", b"Length: 5"),
            "wrong content length",
        ),
        (
            record(1, b"payload").replace(b"Length: 7", b"Length: 7000000000000"),
            "truncated record",
        ),
        (
            record(1, b"payload").replace(b"WARC-Date", b"WARC-Late"),
            "missing required field",
        ),
        (record(1, b"payload")[:28], "malformed header"),
        (record(1, b"payload", 6)[:-8] + bytes(8), "corrupt gzip member"),
        (bytes(16_380), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_reason(damaged, reason):
    before = record(0, b"before", 6)
    first, gap, last = scan_archive(BytesIO(before + damaged + record(2, b"after")))
    assert (first.payload, gap, last.payload) == (
        b"before",
        Gap(len(before), len(damaged), reason),
        b"after",
    )


def test_reads_third_party_archives():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\nNote: a\r\n\tb\r\n"
    uncompressed = f"{header}WARC-Payload-Digest: SHA-256:{digest}\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n".encode()
    first, second = scan_archive(BytesIO(gzip.compress(uncompressed * 2)))
    assert first == second and (
        first.payload,
        first.payload_digest,
        first.fields["note"],
    ) == (b"abc", digest, "a b")


def read_payloads_and_gaps(archive):
    items = list(scan_archive(BytesIO(archive)))
    gaps = [item for item in items if isinstance(item, Gap)]
    return [item.payload for item in items if isinstance(item, Record)], gaps


@pytest.mark.parametrize("gzip_level", [0, 6])
def test_corrupt_record_does_not_affect_others_in_gzip_member(gzip_level):
    corrupt_record = record(1, b"payload").replace(b"payload", b"pAyload")
    member = gzip.compress(
        record(0, b"before") + corrupt_record + record(2, b"after"), gzip_level
    )
    payloads, gaps = read_payloads_and_gaps(b"noise" + member + record(3, b"next", 6))
    assert payloads == [b"before", b"after", b"next"]
    assert gaps == [
        Gap(0, 5, "no version line"),
        Gap(5, len(member), "digest mismatch"),
    ]


@pytest.mark.parametrize("gzip_level", [0, 6])
def test_truncated_single_member_gzip_yields_each_complete_record_once(gzip_level):
    written_payloads = [Random(seed).randbytes(500) for seed in range(100, 200)]
    archive = gzip.compress(
        b"".join(
            record(*indexed_payload) for indexed_payload in enumerate(written_payloads)
        ),
        gzip_level,
    )
    payloads, gaps = read_payloads_and_gaps(archive[:-200])
    assert payloads == written_payloads[:-1]
    assert gaps == [Gap(0, len(archive) - 200, "truncated gzip member")]


def test_retransmitted_member_yields_only_missing_records():
    uncompressed = b"".join(record(i, b"payload %d" % i) for i in range(3))
    corrupted = gzip.compress(uncompressed.replace(b"payload 1", b"pAyload 1"))
    payloads, gaps = read_payloads_and_gaps(corrupted + gzip.compress(uncompressed))
    assert payloads == [b"payload 0", b"payload 2", b"payload 1"]
    assert gaps == [Gap(0, len(corrupted), "digest mismatch")]


def test_recovers_only_records_with_digest_from_corrupt_member():
    record_without_digest = re.sub(
        rb"WARC-Block-Digest.*\n", b"", record(0, b"payload")
    )
    member = gzip.compress(
        record_without_digest + record(1, b"proven") + record(2, b"last"), 0
    ).replace(b"payload", b"pAyload")
    recovered = [
        item.payload for item in scan_archive(BytesIO(member)) if item.length == 0
    ]
    assert recovered == [b"proven"]


@pytest.mark.parametrize("gzip_level", [3, None])
def test_pages_round_trip_with_revisits(spark, tmp_path, gzip_level):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "http://a/", large_html),
        (7, "http://b/ c\r\nWARC-Type: x", large_html),
        (None, None, large_html),
    ]
    rows += [
        (2, "http://c/", small_html),
        (3, "http://d/", small_html),
        (4, None, None),
        (5, "", ""),
        (5, "", ""),
    ]
    rows += [(6, "http://e/", "long " * 2_000_000)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS page"
    )
    output_dir = str(tmp_path / "new archives 100%")
    files = write_archives(pages_df, output_dir, NOON, gzip_level=gzip_level).collect()
    assert sum(file.records for file in files) == len(rows)

    records = read_archives(spark, output_dir).intact_records.collect()
    records_by_id = {row.record_id: row for row in records}
    payloads = [
        records_by_id[row.fields.get("warc-refers-to", row.record_id)].payload
        for row in records
    ]
    assert Counter(
        zip((row.fields.get("page-id") for row in records), payloads)
    ) == Counter(
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in rows
    )
    assert [row.payload_digest for row in records] == [
        hashlib.sha1(payload).hexdigest() for payload in payloads
    ]
    revisits = {
        row.target_uri: row.fields["refers-to-page-id"]
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == {"http://a/": "7", "about:blank": "7"}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir, NOON)


def test_gaps_are_logged_per_file(spark, tmp_path):
    first = record(1, b"one", 6)
    second = record(2, b"two", 6)
    (tmp_path / "cut.warc.gz").write_bytes(first + second[:-5])
    (tmp_path / "noisy.warc.gz").write_bytes(b"noise" + second)
    result = read_archives(spark, str(tmp_path))
    assert to_multiset(result.records, "payload") == {(b"one",): 1, (b"two",): 1}
    assert set(to_multiset(result.gaps)) == {
        (
            f"file:{tmp_path}/cut.warc.gz",
            len(first),
            len(second) - 5,
            "truncated gzip member",
        ),
        (f"file:{tmp_path}/noisy.warc.gz", 0, 5, "no version line"),
    }
    with pytest.raises(PySparkException, match="at byte"):
        result.intact_records.count()
