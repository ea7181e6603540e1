"""Compare generic operators with brute-force implementations on random rows with ties, nulls and a hot key."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tests.comparison import to_multiset
from tillhouse.operators.asof import join_next_event
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import ConstraintViolation, verified
from tillhouse.operators.intervals import build_activity_spans, merge_spans
from tillhouse.operators.latest import latest_per_key, latest_per_key_as_of
from tillhouse.operators.quantiles import compute_exact_percentiles
from tillhouse.operators.rolling import (
    compute_rolling_counts,
    with_exclusive_prefix_sum,
)
from tillhouse.storage.table import Field, Table

KEYS = ["hot"] * 4 + list("abcdefgh")
MINUTE = timedelta(minutes=1)


@pytest.fixture
def pick():
    return random.Random(11)


def make_df(spark, rows: list[tuple], *columns: str):
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_timestamped_rows(rng, count: int, max_minutes: int) -> list[tuple]:
    """Generate random keys with whole-minute timestamps around the epoch, where time bucket indices change sign."""
    return [
        (
            rng.choice(KEYS),
            datetime(1970, 1, 1) + rng.randint(-max_minutes, max_minutes) * MINUTE,
        )
        for _ in range(count)
    ]


def compute_expected_latest_rows(rows: list[tuple]) -> list[tuple]:
    ranked = sorted(rows, key=lambda row: (row[2], row[1] is not None, row[1] or ""))
    return list({row[0]: row for row in ranked}.values())


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_per_key_breaks_ties_by_code_point_regardless_of_partitioning(
    spark, pick, partitions
):
    texts = [None, "", "a", "B", "ｚ", "😀"]
    rows = [
        (pick.choice([*range(60), None]), pick.choice(texts), pick.randrange(3))
        for _ in range(400)
    ]
    actual_df = latest_per_key(
        make_df(spark, rows, "key", "text", "version").repartition(partitions),
        ["key"],
        "version",
    )
    assert to_multiset(actual_df) == Counter(compute_expected_latest_rows(rows))


def test_latest_per_key_as_of_uses_only_versions_before_cutoff(spark, pick):
    rows = [
        (pick.randrange(40), pick.choice([None, "a", "b"]), pick.randrange(9))
        for _ in range(120)
    ]
    cutoffs = [0, 3, 7]
    actual_df = latest_per_key_as_of(
        make_df(spark, rows, "key", "text", "version"),
        ["key"],
        "version",
        map(F.lit, cutoffs),
    )
    snapshots = [[row for row in rows if row[2] < cutoff] for cutoff in cutoffs]
    expected = [
        (i, *row)
        for i, snapshot in enumerate(snapshots)
        for row in compute_expected_latest_rows(snapshot)
    ]
    assert to_multiset(actual_df, "cut_off", "key", "text", "version") == Counter(
        expected
    )


def test_exact_percentiles_match_nearest_rank_method(spark, pick):
    values = [
        None,
        0,
        0,
        *range(-5, 5),
        *range(10**6, 10**6 + 40),
        *range(2**62, 2**62 + 20),
        -(2**63),
    ]
    rows = [(pick.choice([*KEYS, None]), pick.choice(values)) for _ in range(900)] + [
        ("one", 3),
        ("none", None),
    ]
    percents = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    actual_df = compute_exact_percentiles(
        make_df(spark, rows, "key", "number"), ["key"], "number", percents
    )

    def compute_expected_percentiles(key: str | None) -> tuple:
        sorted_values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        return key, *(
            sorted_values[math.ceil(Fraction(percent, 100) * len(sorted_values)) - 1]
            for percent in percents.values()
        )

    assert to_multiset(actual_df) == Counter(
        map(compute_expected_percentiles, {*KEYS, None, "one"})
    )


def test_join_next_event_matches_first_strictly_later_event_within_tolerance(
    spark, pick
):
    rows = make_timestamped_rows(pick, 300, 400)
    tolerance = 90 * MINUTE
    events = [
        (*row, pick.randrange(1000))
        for row in make_timestamped_rows(pick, 150, 400) + rows[:30] * 2
    ]
    actual_df = join_next_event(
        make_df(spark, rows, "key", "at"),
        make_df(spark, events, "key", "at", "id"),
        "key",
        "at",
        tolerance,
    )

    def find_next_event(key: str, ts: datetime) -> tuple | None:
        return min(
            (
                event[1:]
                for event in events
                if event[0] == key and ts < event[1] <= ts + tolerance
            ),
            default=None,
        )

    assert to_multiset(actual_df) == Counter(
        (*row, find_next_event(*row)) for row in rows
    )


def test_rolling_counts_include_both_window_bounds_across_buckets(spark, pick):
    rows = make_timestamped_rows(pick, 900, 300)
    lookback = 10 * MINUTE
    actual_df = compute_rolling_counts(
        make_df(spark, [*rows, ("a", None)], "key", "at"), "key", "at", lookback
    )
    expected = [
        (
            key,
            ts,
            count,
            sum(
                other_key == key and ts - lookback <= other_ts <= ts
                for other_key, other_ts in rows
            ),
        )
        for (key, ts), count in Counter(rows).items()
    ]
    assert to_multiset(actual_df) == Counter(expected)


def test_spans_split_only_when_gap_is_exceeded(spark, pick):
    rows = make_timestamped_rows(pick, 400, 300)
    gap = 5 * MINUTE
    actual_df = merge_spans(
        build_activity_spans(
            make_df(spark, [*rows, ("a", None)], "key", "at"), "key", "at", gap
        ),
        "key",
        gap,
    )
    expected = []
    for key, ts in sorted(rows):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            _, start, _, count = expected.pop()
            expected.append((key, start, ts, count + 1))
        else:
            expected.append((key, ts, ts, 1))
    assert to_multiset(actual_df) == Counter(expected)


def test_connected_components_handles_chain_star_cycle_and_self_loop(spark, pick):
    chain = pick.sample(range(100), 100)
    leaves = range(101, 400)
    edges = [
        *pairwise(chain),
        *((leaf, 250) for leaf in leaves),
        (500, 501),
        (501, 502),
        (502, 500),
        (600, 600),
    ]
    components = [chain, leaves, [500, 501, 502], [600]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert to_multiset(
        connected_components(make_df(spark, edges * 2, "a", "b"))
    ) == Counter(expected)


def test_constraint_violations_are_counted_per_rule(spark):
    table = Table(
        "people", (Field("id", required=True), Field("name", max_length=2)), key=("id",)
    )
    rows = [
        ("a", "😀😀"),
        ("a", "abc"),
        ("a", None),
        ("A", ""),
        (None, "x"),
        (None, "y"),
    ]
    with pytest.raises(ConstraintViolation) as exc_info, verified(
        {table: make_df(spark, rows, "id", "name")}
    ) as checked_dfs:
        assert to_multiset(checked_dfs[table]) == Counter(rows)
    expected = {"id_null": 2, "id_repeated": 2, "name_too_long": 1}
    assert exc_info.value.violations == {
        ("people", rule): count for rule, count in expected.items()
    }


def test_exclusive_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(-20, 80, 3).selectExpr("id", "abs(id) % 2 AS key")
    actual = with_exclusive_prefix_sum(
        df, "key", "id", df.id * df.id, "total", cell=10
    ).collect()
    expected = [
        sum(
            other.id**2
            for other in actual
            if other.key == row.key and other.id < row.id
        )
        for row in actual
    ]
    assert [row.total for row in actual] == expected and len(actual) == df.count()
