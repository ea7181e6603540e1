"""Sessionize each customer's promotion activity into visits, regardless of session IDs."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.parsing import parse_time
from tillhouse.functions.retail import CUSTOMER_COL
from tillhouse.functions.times import (
    MILLISECOND,
    interval_literal,
    millis_between,
    week_key_sql,
)
from tillhouse.operators.intervals import build_activity_spans, merge_spans
from tillhouse.schemas import TIME
from tillhouse.storage.merge import MergeMatch, find_slice_folders
from tillhouse.storage.store import Draft, TableStore
from tillhouse.storage.table import Field, Table
from tillhouse.streaming.sink import publish_batches

VISITS = Table(
    "customer_visits",
    (
        Field(CUSTOMER_COL),
        Field("visit_start", TIME),
        Field("visit_end", TIME),
        Field("row_count", "bigint"),
    ),
    key=(CUSTOMER_COL, "visit_start"),
    slice_by=week_key_sql("visit_end"),
)
_MAX_VISIT_DURATION_KEY = "milliseconds of the longest visit"
_VISIT_OVERLAP_CONDITION = f"""
    stored.{CUSTOMER_COL} = probe.{CUSTOMER_COL} AND stored.visit_end >= probe.earliest AND stored.visit_start <= probe.latest
"""


def track_visits(
    store: TableStore, effects: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataStreamWriter:
    """Group each customer's effects into visits that end after more than `gap` of inactivity.

    `session_window` would need a watermark and sort a shared profile's rows in one task. Instead,
    each batch is aggregated into spans and merged with stored visits within `gap` of those spans,
    so a late-arriving row can still merge two visits into one.
    """
    events = effects.filter(F.isnotnull(CUSTOMER_COL)).select(
        CUSTOMER_COL, parse_time("created_ts").alias("fired_at")
    )
    return publish_batches(events, store, VISITS.name, partial(_merge_visits, gap=gap))


def _merge_visits(draft: Draft, batch: DataFrame, gap: timedelta) -> None:
    spans = draft.scratch.materialize(
        build_activity_spans(batch, CUSTOMER_COL, "fired_at", gap)
    )
    time_bounds = spans.groupBy(CUSTOMER_COL).agg(
        (F.min("start") - interval_literal(gap)).alias("earliest"),
        (F.max("end") + interval_literal(gap)).alias("latest"),
    )
    candidate_folders = _find_candidate_folders(draft, spans, gap)
    matched = MergeMatch(
        draft,
        VISITS,
        draft.scratch.merge_keys(time_bounds),
        F.expr(_VISIT_OVERLAP_CONDITION),
        candidate_folders,
    )
    visits = draft.scratch.materialize(
        merge_spans(spans.union(matched.rows), CUSTOMER_COL, gap).toDF(*VISITS.columns)
    )
    matched.replace_with(visits)
    max_duration_ms = visits.agg(
        F.max(millis_between("visit_start", "visit_end"))
    ).first()[0]
    draft.notes[_MAX_VISIT_DURATION_KEY] = max(
        max_duration_ms or 0, draft.notes.get(_MAX_VISIT_DURATION_KEY, 0)
    )


def _find_candidate_folders(
    draft: Draft, spans: DataFrame, gap: timedelta
) -> list[str]:
    """Return the partition folders that may contain visits within `gap` of `spans`.

    Visits are partitioned by end time, and a matching visit ends at most `gap` plus the maximum
    visit duration after the span ends.
    """
    max_duration = draft.notes.get(_MAX_VISIT_DURATION_KEY, 0) * MILLISECOND
    start_date = F.to_date(F.col("start") - interval_literal(gap))
    end_date = F.to_date(F.col("end") + interval_literal(gap + max_duration))
    date_ranges = spans.select(
        start_date.alias("first_day"), end_date.alias("last_day")
    ).distinct()
    return find_slice_folders(
        draft,
        VISITS,
        date_ranges.selectExpr("explode(sequence(first_day, last_day)) AS visit_end"),
    )
