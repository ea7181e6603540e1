"""Tests for CSV ingestion. All file contents, valid and malformed, are synthetic."""

import gzip
import random
from collections import Counter

import pytest

from tests.comparison import to_multiset, collect_as_map
from tests.rows import make_archive_table, csv_record, nightly_load_ts, write_csv
from tillhouse.plans.bronze import (
    ingest_new_files,
    get_file_statuses,
    load_bronze,
    get_rejected_files,
)
from tillhouse.plans.screening import fault_log, file_log
from tillhouse.schemas import EFFECTS
from tillhouse.sources.csv_archive import restore_files
from tillhouse.storage import scratch

VALID_RECORD = "1,s1,c1,2025-01-01,type,name,5.00"
# Includes a complete valid record between two newlines, which looks like a separate row when embedded in a field.
FRAGMENTS = [
    '"',
    ",",
    "\n",
    "\r\n",
    " ",
    "\t",
    "\\",
    "#",
    "\x00",
    "\uffff",
    "\ufeff",
    "😀",
    "NULL",
    f"\n{VALID_RECORD}\n",
]


def load(store, path):
    bronze = load_bronze(store, {EFFECTS: str(path)}, nightly_load_ts(0))
    return bronze.read(EFFECTS.raw), bronze.read(file_log(EFFECTS))


def make_random_rows(count: int) -> list[tuple]:
    rng = random.Random(3)

    def make_value() -> str | None:
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(FRAGMENTS, k=rng.randrange(4)))[:64]
        )

    return [tuple(make_value() for _ in EFFECTS.columns) for _ in range(count)]


@pytest.mark.parametrize("block_bytes", [700, 10**8])
def test_values_round_trip_regardless_of_split_boundaries(
    store, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    rows = make_random_rows(300)
    path = write_csv(
        tmp_path / "feed.csv", *map(csv_record, rows), header='an "odd header'
    )
    raw_df, file_log_df = load(store, path)
    assert to_multiset(raw_df, *EFFECTS.columns) == Counter(rows)
    assert to_multiset(file_log_df) == {
        (f"file:{path}", "feed.csv", False, None, 300, 0, None, nightly_load_ts(0)): 1
    }


def test_lookups_over_broadcast_limit_fall_back_to_shuffle_join(
    store, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = make_random_rows(50)
    write_csv(tmp_path / "in" / "bad.csv", VALID_RECORD, "short")
    write_csv(tmp_path / "in" / "good.csv", *map(csv_record, rows))
    raw_df, _ = load(store, tmp_path / "in")
    assert to_multiset(raw_df, *EFFECTS.columns) == Counter(rows)


def test_each_error_type_rejects_only_the_affected_file(store, tmp_path):
    invalid_files = {
        "short": ["1,s1"],
        "long": [VALID_RECORD + ","],
        "blank line": [""],
        "too long": ["x" * 65 + ",,,,,,"],
        "text after quote": ['"1"x,,,,,,'],
        "cut off": [',,,,,,"cut'],
        "never closed": [',,,,,,"', *[VALID_RECORD] * 5000],
        "closed too late": [',,,,,,"', *[""] * 2400, '"'],
    }
    for name, records in invalid_files.items():
        write_csv(tmp_path / "in" / name, VALID_RECORD, *records)
    write_csv(tmp_path / "in" / "windows 100%+", VALID_RECORD + "\r", ',,,,,,""\r')
    write_csv(tmp_path / "in" / "only a header")

    raw_df, file_log_df = load(store, tmp_path / "in")

    assert to_multiset(raw_df, "_file_name", "value") == {
        ("windows 100%+", "5.00"): 1,
        ("windows 100%+", ""): 1,
    }
    assert collect_as_map(
        file_log_df.filter("refused"), "file_name", "first_faulty_line"
    ) == dict.fromkeys(invalid_files, 3)
    assert collect_as_map(
        file_log_df.filter("NOT refused"), "file_name", "data_records"
    ) == {"windows 100%+": 2, "only a header": 0}


def test_reads_fields_containing_only_newlines(store, tmp_path):
    row = tuple("\n" * field.max_length for field in EFFECTS.fields)
    raw_df, _ = load(store, write_csv(tmp_path / "feed.csv", *[csv_record(row)] * 3))
    assert to_multiset(raw_df, *EFFECTS.columns) == {row: 3}


def test_reads_gzip_file_without_trailing_newline(store, tmp_path):
    path = tmp_path / "feed.csv.gz"
    path.write_bytes(gzip.compress(f'header\n{VALID_RECORD}\n2,,,,,"a\nb",'.encode()))
    raw_df, _ = load(store, path)
    assert collect_as_map(raw_df, "effect_id", "name") == {"1": "name", "2": "a\nb"}


def test_restored_part_files_concatenate_to_original_file(spark, tmp_path):
    records = ["header", *map(csv_record, make_random_rows(500))]
    restore_files(
        spark.createDataFrame(make_archive_table({"big.csv": records})).repartition(5),
        str(tmp_path / "out"),
    )
    parts = sorted((tmp_path / "out" / "file_name=big.csv").glob("part-*"))
    assert len(parts) > 1
    assert b"".join(part.read_bytes() for part in parts).decode() == "".join(
        f"{text}\n" for text in records
    )


def test_restoring_archive_without_header_preserves_all_records(spark, store, tmp_path):
    archive_df = spark.createDataFrame(
        make_archive_table({"a.csv": ["header", VALID_RECORD, VALID_RECORD]})
    ).filter("record_no > 1")
    restore_files(archive_df, str(tmp_path / "out"))
    raw_df, _ = load(store, tmp_path / "out")
    assert to_multiset(raw_df, "_file_name", "effect_id") == {("a.csv", "1"): 2}


def test_validates_same_name_files_separately_and_logs_hidden_paths(store, tmp_path):
    files = {
        "d1/effects.csv": [VALID_RECORD],
        "d2/effects.csv": [VALID_RECORD] * 2,
        "d3/effects.csv": [VALID_RECORD, "short"],
    }
    files |= dict.fromkeys(
        ["d1/_late.csv", ".d4/effects.csv", "d2/_SUCCESS"], [VALID_RECORD]
    )
    for name, records in files.items():
        write_csv(tmp_path / "in" / name, *records, header=",".join(EFFECTS.columns))
    raw_df, file_log_df = load(store, tmp_path / "in")
    assert to_multiset(raw_df, "effect_id", "_file_name") == {("1", "effects.csv"): 3}
    assert {
        path.partition("/in/")[2]: reason
        for path, reason in collect_as_map(file_log_df, "file_path", "reason").items()
    } == {
        "d1/effects.csv": None,
        "d2/effects.csv": None,
        "d3/effects.csv": "faulty_record",
        "d1/_late.csv": "hidden_name",
        ".d4": "hidden_name",
    }


def test_logs_invalid_records_and_ingests_repaired_file_once(
    store, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 60)
    multiline_record = f',,,,,"a\n{VALID_RECORD}\nb",'
    oversized_record = ',,,,,,"' + "x\n" * 65 + '"'
    source_dirs = {EFFECTS: str(tmp_path / "in")}
    path = tmp_path / "in" / "day [1] 100%" / "effects.csv"
    write_csv(tmp_path / "in" / "effects.csv", VALID_RECORD)
    write_csv(path, multiline_record, oversized_record, VALID_RECORD, "short")
    assert get_rejected_files(ingest_new_files(store, source_dirs)).count() == 1

    write_csv(path, multiline_record, VALID_RECORD)
    for _ in range(2):
        bronze = ingest_new_files(store, source_dirs)
    assert (
        bronze.read(EFFECTS.raw).count() == 3 and get_rejected_files(bronze).isEmpty()
    )
    assert to_multiset(bronze.read(fault_log(EFFECTS)).drop("_load_ts")) == {
        (f"file:{path}", 3, 5, "too_long", "value", oversized_record): 1,
        (f"file:{path}", 5, 72, "malformed", None, "short"): 1,
    }
    assert to_multiset(get_file_statuses(bronze, EFFECTS).drop("file_path")) == {
        ("repaired", 3, "too_long", "value", 2): 1,
        ("loaded", None, None, None, 1): 1,
    }
