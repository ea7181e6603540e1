"""Tests that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import collect_as_map, connect_duckdb
from tests.rows import make_raw_sessions_df, report
from tillhouse.plans import expected_sql as sql
from tillhouse.plans.silver import customer_sessions
from tillhouse.reports import estimates, queries


@pytest.fixture(params=["large_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_distinct_sessions(spark, folder):
    exact = connect_duckdb(folder).sql(
        """
        SELECT grouping(kind) = 1, kind, count(*), count(DISTINCT session_fk)
        FROM (SELECT trim(effect_type, ' ') AS kind, session_fk FROM effects_raw) GROUP BY ROLLUP (kind)"""
    )
    actual = queries.approx_distinct_sessions(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: (row[2], approx_count(row[3])) for row in exact.fetchall()
    }


def test_customer_reach(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT full_date, d.channel, count(DISTINCT customer_profile_fk) FILTER (created_at::DATE = full_date),
               count(DISTINCT customer_profile_fk)
        FROM (SELECT full_date, unnest(['Online', 'Offline']) AS channel FROM ({sql.DATE_DIMENSION})) d
        LEFT JOIN ({sql.SESSIONS_WITH_CUSTOMER}) s
            ON s.channel = d.channel AND full_date - created_at::DATE BETWEEN 0 AND 27
        GROUP BY ALL""")
    actual = queries.approx_customer_reach(spark, folder).collect()
    assert len(actual) == 180
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: (approx_count(row[2]), approx_count(row[3]))
        for row in exact.fetchall()
    }


def test_order_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""
        SELECT {sql.STORE_KEY}, list(total_usd ORDER BY total_usd) FROM ({sql.CLEAN_SESSIONS})
        WHERE state = 'closed' AND total_usd IS NOT NULL AND {sql.IN_PERIOD_FILTER} GROUP BY 1"""
    )
    totals_by_store = dict(exact.fetchall())
    actual = queries.approx_order_quantiles(spark, folder).collect()
    assert len(actual) == len(totals_by_store)
    for store, count, *quantiles in actual:
        totals = totals_by_store[store]
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            assert bisect_left(totals, value) <= (probability + 0.005) * count
            assert bisect_right(totals, value) >= (probability - 0.005) * count


def test_quantiles_preserve_decimal_precision(spark):
    sessions_df = customer_sessions(
        make_raw_sessions_df(spark, report(total_usd="9999999999999999.99"))
    )
    assert (
        str(estimates.estimate_order_quantiles(sessions_df).first().p50_usd)
        == "9999999999999999.99"
    )


@pytest.mark.parametrize("column", ["session_fk", "customer_profile_fk"])
def test_hot_keys(spark, folder, column):
    counts = dict(
        connect_duckdb(folder)
        .sql(f"SELECT {column}, count(*) FROM effects_raw GROUP BY 1")
        .fetchall()
    )
    total_rows = sum(counts.values())
    counts.pop(None, None)
    hot_keys_df = queries.approx_hot_keys(spark, folder).filter(
        f"key_column = '{column}'"
    )
    actual = collect_as_map(hot_keys_df, "key_value", "row_estimate")
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.001 * total_rows
    }
    for key, estimate in actual.items():
        assert (
            counts[key] >= 0.0005 * total_rows
            and abs(estimate - counts[key]) <= 0.0005 * total_rows
        )


def test_detects_hot_key_at_threshold_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 1000 = 0 THEN 'hot' WHEN id % 2010 = 1 THEN 'warm' ELSE string(id) END AS key"
    hot_keys_df = estimates.find_hot_keys(
        spark.range(1_000_000, numPartitions=100).selectExpr(key_expr), ("key",)
    )
    assert collect_as_map(hot_keys_df, "key_value", "row_estimate") == {
        "hot": pytest.approx(1000, abs=250)
    }
