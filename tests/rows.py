"""Builders for small test tables. All IDs, names and amounts in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import EFFECTS, FEEDS, SESSIONS, Feed

_ARCHIVE_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "record_text": pa.string(),
    }
)
_ASSIGNMENTS_SCHEMA = pa.schema(
    {"assignment_id": pa.int64()}
    | dict.fromkeys(["session_fk", "name", "arm"], pa.string())
)


def nightly_load_ts(day_offset: int) -> datetime:
    """Return the timestamp of the nightly load `day_offset` days after 2025-01-01."""
    return datetime(2025, 1, 1, 2) + timedelta(days=day_offset)


def report(session_id: str | None = "s1", load: int = 10, **values) -> dict:
    """Build a raw session row: a closed online order of 100.00 unless overridden by `values`."""
    defaults = {
        "created": "2025-01-10 12:00:00 UTC",
        "state": "closed",
        "total_usd": "100.00",
        "channel": "ecom",
    }
    return {
        "session_id": session_id,
        "_load_ts": nightly_load_ts(load),
        **defaults,
        **values,
    }


def make_effect(session_fk: str | None = "s1", load: int = 10, **values) -> dict:
    """Build a raw effect row: a discount of 5.00 unless overridden by `values`."""
    defaults = {
        "created_ts": "2025-01-10 12:05:00 UTC",
        "effect_type": "setDiscountPerItem",
        "value": "5.00",
    }
    return {
        "effect_id": "1",
        "session_fk": session_fk,
        "_load_ts": nightly_load_ts(load),
        **defaults,
        **values,
    }


def make_raw_table(feed: Feed, rows: list[dict]) -> pa.Table:
    string_fields = dict.fromkeys([*feed.columns, "_file_name"], pa.string())
    return pa.Table.from_pylist(
        list(rows), pa.schema(string_fields | {"_load_ts": pa.timestamp("us")})
    )


def make_raw_sessions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_raw_table(SESSIONS, rows), SESSIONS.raw.ddl)


def make_raw_effects_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_raw_table(EFFECTS, rows), EFFECTS.raw.ddl)


def make_archive_table(files: dict[str, list[str]]) -> pa.Table:
    """Build an archive table from a mapping of CSV file names to their records, header first."""
    records = [
        (name, record_no, text)
        for name, texts in files.items()
        for record_no, text in enumerate(texts, start=1)
    ]
    rows = [
        dict(zip(_ARCHIVE_SCHEMA.names, (record_id, *record)))
        for record_id, record in enumerate(records)
    ]
    return pa.Table.from_pylist(rows, _ARCHIVE_SCHEMA)


def csv_record(values: Iterable[str | None], quote_all: bool = False) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = (
            quote_all or value == "" or any(char in value for char in '",\n\r')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(map(format_field, values))


def write_csv(path: Path, *records: str, header: str = "header") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in (header, *records)).encode())
    return path


def write_feed(path: Path, feed: Feed, rows: list[dict]) -> Path:
    records = (csv_record(map(row.get, feed.columns)) for row in rows)
    return write_csv(path, *records, header=",".join(feed.columns))


def write_dataset(
    folder: Path,
    raw: dict | None = None,
    stage: dict | None = None,
    files: dict | None = None,
    assignments: Iterable = (),
) -> str:
    """Write all seven tables from per-feed rows or files and experiment `assignments`. Omitted inputs give empty tables."""
    assignment_rows = [
        {"assignment_id": i, **assignment} for i, assignment in enumerate(assignments)
    ]
    pq.write_table(
        pa.Table.from_pylist(assignment_rows, _ASSIGNMENTS_SCHEMA),
        folder / "promotion_assignments.parquet",
    )
    for feed in FEEDS:
        staging_table = make_raw_table(feed, (stage or {}).get(feed, [])).select(
            feed.columns
        )
        pq.write_table(
            make_raw_table(feed, (raw or {}).get(feed, [])),
            folder / f"{feed.raw.name}.parquet",
        )
        pq.write_table(staging_table, folder / f"{feed.stage.name}.parquet")
        pq.write_table(
            make_archive_table((files or {}).get(feed, {})),
            folder / f"{feed.name}_csv.parquet",
        )
    return str(folder)
