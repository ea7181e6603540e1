"""Evaluate models against simple baselines on holdout data and check for data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_multiset, collect_as_map, connect_duckdb
from tests.rows import make_effect, make_raw_effects_df, make_raw_sessions_df, report
from tillhouse.models import (
    conversion,
    forecast,
    imputation,
    queries,
    recommendations,
    response,
    segments,
    uplift,
)
from tillhouse.plans import expected_sql as sql
from tillhouse.plans import gold, silver
from tillhouse.plans.layers import Layers

FORECAST_START = date(2025, 3, 18)

CUSTOMER_COL = "customer_profile_fk"
MARCH = pd.Timestamp("2025-03-01")


@pytest.fixture(
    params=["large_folder", "sample_folder", "awkward_folder", "empty_folder"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(folder, large_folder, sample_folder):
    """Return whether to check accuracy, which applies only to datasets that are neither empty nor random."""
    return folder in (large_folder, sample_folder)


def make_reporting_df(spark, session_rows, effect_rows=()):
    sessions_df = silver.customer_sessions(
        make_raw_sessions_df(spark, *session_rows), carry=(CUSTOMER_COL,)
    )
    return silver.with_discounts(sessions_df, make_raw_effects_df(spark, *effect_rows))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_conversion_beats_channel_close_rate_baseline(spark, folder, has_signal):
    sessions = (
        connect_duckdb(folder)
        .sql(sql.CLEAN_SESSIONS)
        .df()
        .assign(label=lambda pdf: pdf.state == "closed")
    )
    scored = queries.conversion_model(spark, folder).toPandas()
    assert sorted(scored.session_id) == sorted(
        sessions.session_id[sessions.created_at >= MARCH]
    )
    scored = scored.merge(sessions, on="session_id")
    assert (scored.is_closed == scored.label).all()
    assert scored.close_probability.between(0, 1).all()
    if has_signal:
        close_rates = (
            sessions[sessions.created_at < MARCH].groupby("channel").label.mean()
        )
        baseline_auc = compute_roc_auc(scored.channel.map(close_rates), scored.label)
        assert (
            compute_roc_auc(scored.close_probability, scored.label)
            >= baseline_auc + 0.02
        )


def test_conversion_does_not_leak_holdout_labels(spark, awkward_folder, tmp_path):
    reporting_df = Layers(spark, awkward_folder).reporting()
    relabelled_df = reporting_df.withColumn(
        "state", F.expr("if(created_at >= TIMESTAMP_NTZ '2025-03-01', 'open', state)")
    )

    def train_and_score(df, model_name):
        labelled_df = conversion.build_labelled_sessions(df)
        conversion.train_conversion_model(
            labelled_df, MARCH.date(), str(tmp_path / model_name)
        )
        scored_df = conversion.score_conversion(
            labelled_df, MARCH.date(), str(tmp_path / model_name)
        )
        return collect_as_map(scored_df, "session_id", "close_probability")

    assert train_and_score(relabelled_df, "second") == pytest.approx(
        train_and_score(reporting_df, "first")
    )


def test_imputation_beats_training_median_baseline(spark, folder, has_signal):
    sessions = connect_duckdb(folder).sql(sql.CLEAN_SESSIONS).df()
    estimates = queries.missing_total_imputation(spark, folder).toPandas()
    holdout = estimates[estimates.row_kind == "holdout"]
    paid = sessions[sessions.total_usd > 0]
    assert sorted(holdout.session_id) == sorted(
        paid.session_id[paid.created_at >= MARCH]
    )
    assert sorted(estimates.session_id.drop(holdout.index)) == sorted(
        sessions.session_id[sessions.total_usd.isna()]
    )
    assert estimates.estimate_usd.between(0, np.inf, inclusive="neither").all()
    if has_signal:
        actual = holdout.total_usd.astype(float)
        median = paid.total_usd[paid.created_at < MARCH].median()
        assert (
            np.log(holdout.estimate_usd / actual).abs().mean()
            <= 0.8 * np.log(median / actual).abs().mean()
        )


def test_imputation_does_not_leak_holdout_totals(spark, awkward_folder):
    sessions_df = Layers(spark, awkward_folder).clean_sessions()
    factor = F.expr("if(created_at >= TIMESTAMP_NTZ '2025-03-01', 9, 1)")
    inflated_df = sessions_df.withColumn("total_usd", F.col("total_usd") * factor)
    original_estimates, inflated_estimates = (
        collect_as_map(
            imputation.impute_totals(df, MARCH.date()), "session_id", "estimate_usd"
        )
        for df in (sessions_df, inflated_df)
    )
    assert inflated_estimates == pytest.approx(original_estimates)


def test_segments_have_expected_features_and_compact_clusters(
    spark, folder, has_signal
):
    expected = connect_duckdb(folder).sql(f"""
        SELECT {CUSTOMER_COL}, count(*) AS order_count, avg(total_usd) AS mean_total_usd,
               avg((channel = 'Online')::INTEGER) AS online_share,
               avg((discount_amount_usd > 0)::INTEGER) AS discounted_share
        FROM ({sql.REPORTING_WITH_CUSTOMER}) WHERE state = 'closed' AND total_usd > 0 AND {CUSTOMER_COL} IS NOT NULL
        GROUP BY 1 ORDER BY 1""")
    buyers = queries.customer_segments(spark, folder).orderBy(CUSTOMER_COL).toPandas()
    pd.testing.assert_frame_equal(buyers.drop(columns="segment"), expected.df())
    assert buyers.empty or set(buyers.segment) == {0, 1, 2, 3, 4}
    if has_signal:
        features = buyers[["online_share", "discounted_share"]].join(
            np.log(buyers[["order_count", "mean_total_usd"]])
        )
        features = (features - features.mean()) / features.std()
        centroids = features.groupby(buyers.segment).mean().to_numpy()
        sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(buyers)), buyers.segment]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
        assert assigned_sq_distances.sum() <= 0.55 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("distinct_totals", [1, 3, 5])
def test_few_distinct_buyer_profiles_get_one_segment_each(spark, distinct_totals):
    totals = ["10.00"] * 200 + ["10.01", "10.02", "900.00", "90000.00"][
        : distinct_totals - 1
    ]
    session_rows = [
        report(f"s{n}", total_usd=total, customer_profile_fk=f"c{n}")
        for n, total in enumerate(totals)
    ]
    actual = to_multiset(
        segments.segment_buyers(make_reporting_df(spark, session_rows)),
        "mean_total_usd",
        "segment",
    )
    assert sorted(segment for _, segment in actual) == list(range(distinct_totals))


def test_recommendations_beat_popularity_baseline(spark, folder, has_signal):
    effects = (
        connect_duckdb(folder)
        .sql(sql.EFFECT_DETAILS)
        .df()
        .dropna(subset=[CUSTOMER_COL, "name", "created_at"])
    )
    train_effects = effects[effects.created_at < MARCH]
    train_promotions = train_effects.groupby(CUSTOMER_COL)["name"].agg(set).to_dict()
    holdout_promotions = (
        effects.drop(train_effects.index)
        .groupby(CUSTOMER_COL)["name"]
        .agg(set)
        .to_dict()
    )
    customer_counts = train_effects.groupby("name")[CUSTOMER_COL].nunique().to_dict()
    popular = sorted(customer_counts, key=lambda name: (-customer_counts[name], name))
    recs_by_customer = dict(
        list(
            queries.promotion_recommendations(spark, folder)
            .toPandas()
            .groupby(CUSTOMER_COL)
        )
    )
    assert recs_by_customer.keys() == {
        customer
        for customer, names in train_promotions.items()
        if len(names) < len(popular)
    }

    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        candidates = [
            name for name in popular if name not in train_promotions[customer]
        ]
        assert sorted(recs.position) == list(range(1, min(5, len(candidates)) + 1))
        assert recs["name"].is_unique and set(recs["name"]) <= set(candidates)
        hits += not holdout_promotions.get(customer, set()).isdisjoint(recs["name"])
        baseline_hits += not holdout_promotions.get(customer, set()).isdisjoint(
            candidates[:5]
        )
    assert hits > baseline_hits or not has_signal


def test_recommendations_reflect_preferences_and_ignore_holdout_effects(spark):
    preferences = {"a1": "AX", "a2": "AX", "a3": "A", "b1": "BY", "b2": "BY", "b3": "B"}
    interactions = [
        (customer, name, visit)
        for customer, names in preferences.items()
        for visit, name in enumerate(names[0] + names)
    ]
    effect_rows = [
        make_effect(
            f"{customer}{n}",
            effect_id=f"{customer}{n}",
            name=name,
            **{CUSTOMER_COL: customer},
        )
        for customer, name, n in interactions
    ]
    effect_rows.append(
        make_effect(
            "late",
            effect_id="late",
            name="Z",
            created_ts="2025-03-01",
            **{CUSTOMER_COL: "a1"},
        )
    )
    details_df = silver.effect_details(make_raw_effects_df(spark, *effect_rows))
    ranked = (
        recommendations.recommend_promotions(details_df, MARCH.date())
        .orderBy("position")
        .toPandas()
    )
    recs_by_customer = ranked.groupby(CUSTOMER_COL)["name"].agg("".join)
    assert (
        recs_by_customer["a3"].replace("B", "") == "XY"
        and recs_by_customer["b3"].replace("A", "") == "YX"
    )


def test_forecast_beats_seasonal_naive_baseline(spark, folder, has_signal):
    daily_gmv = connect_duckdb(folder).sql(f"""
        SELECT store_integration_id, strptime(date_key::VARCHAR, '%Y%m%d')::DATE,
               coalesce(sum(total_usd) FILTER (state = 'closed'), 0)
        FROM ({sql.ORDER_FACT}) WHERE store_integration_id IS NOT NULL GROUP BY ALL""")
    gmv_by_store_day = {(store, day): gmv for store, day, gmv in daily_gmv.fetchall()}
    train_stores = {store for store, day in gmv_by_store_day if day < FORECAST_START}
    days = [FORECAST_START + timedelta(days=offset) for offset in range(14)]
    rows = queries.store_gmv_forecast(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (store, day) for store in train_stores for day in days
    )

    error = baseline_error = 0
    for store, day, actual, predicted in rows:
        assert (
            actual == gmv_by_store_day.get((store, day), 0) and 0 <= predicted < np.inf
        )
        error += abs(float(actual) - predicted)
        baseline_error += abs(
            actual
            - gmv_by_store_day.get(
                (store, day - timedelta(weeks=1 + days.index(day) // 7)), 0
            )
        )
    assert error < baseline_error or not has_signal


def test_forecast_handles_outliers_and_closed_stores_and_ignores_holdout_orders(spark):
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(76)]
    session_rows = [
        report(f"steady{day}", created=str(day), store_integration_id="steady")
        for day in days
    ]
    session_rows += [
        report(f"shut{day}", created=str(day), store_integration_id="shut")
        for day in days[:-14]
    ]
    session_rows += [
        report(f"new{day}", created=str(day), store_integration_id="new")
        for day in days[-14:]
    ]
    for day in ("2025-03-10", "2025-03-20"):
        session_rows.append(
            report(
                f"steady{day}",
                load=99,
                created=day,
                store_integration_id="steady",
                total_usd="99999",
            )
        )
    forecast_df = forecast.forecast_gmv(
        gold.fact_orders(make_reporting_df(spark, session_rows)), FORECAST_START
    )
    rounded_df = forecast_df.withColumn("forecast_gmv", F.round("forecast_gmv"))
    expected = {("steady", 100): 14, ("new", 100): 14, ("shut", 0): 14}
    assert to_multiset(rounded_df, "store_integration_id", "forecast_gmv") == expected


def test_basket_response_has_zero_slope_for_constant_basket_size(spark):
    session_rows = [report(f"s{n}", number_of_cart_items="3") for n in range(10)]
    effect_rows = [make_effect(f"s{n}", value=str(n)) for n in range(10)]
    (fit,) = response.fit_basket_response(
        gold.fact_orders(make_reporting_df(spark, session_rows, effect_rows))
    ).collect()
    assert tuple(fit) == ("ONLINE", 10, 0.0, pytest.approx(np.log(3)), None)


def test_uplift_recovers_known_effect_and_controls_for_channel(spark):
    """'Real' lifts online conversion from 40% to 60%. 'Idle' has no effect but runs in stores, which convert better."""
    groups = [
        ("ecom", "Real", 50, 30),
        ("ecom", None, 100, 40),
        ("store", "Idle", 50, 40),
        ("store", None, 20, 16),
    ]
    session_rows = [report("alone", created=str(datetime(2025, 2, 1)))]
    effect_rows = [make_effect("alone", name="Everyone")]
    for channel, name, session_count, closed_count in groups:
        for n in range(session_count):
            session_id = f"{channel}{name}{n}"
            session_rows.append(
                report(
                    session_id,
                    channel=channel,
                    state="closed" if n < closed_count else "open",
                )
            )
            effect_type = "setDiscountPerItem" if name else "couponRefused"
            effect_rows += [
                make_effect(
                    session_id,
                    effect_id=f"{session_id}/{suffix}",
                    name=name or "Real",
                    effect_type=effect_type,
                )
                for suffix in "ab"
            ]
    details_df = silver.effect_details(make_raw_effects_df(spark, *effect_rows))
    estimates_df = uplift.estimate_promotion_uplift(
        make_reporting_df(spark, session_rows, effect_rows), details_df
    )
    actual = {row.name: row for row in estimates_df.collect()}

    assert actual["Real"].extra_orders == pytest.approx(10)
    assert actual["Real"].extra_net_revenue == pytest.approx(30 * 95 - 20 * 100)
    assert 2 * actual["Real"].extra_orders_se < 10
    assert actual["Idle"].extra_orders == pytest.approx(0)
    assert actual["Idle"].extra_net_revenue == pytest.approx(-40 * 5)
    assert (actual["Everyone"].matched_sessions, actual["Everyone"].extra_orders) == (
        0,
        None,
    )


def test_uplift_covers_every_granted_promotion(spark, folder):
    expected = connect_duckdb(folder).sql(
        f"""
        SELECT name, count(DISTINCT session_id) FROM ({sql.EFFECT_DETAILS})
        SEMI JOIN (FROM ({sql.CLEAN_SESSIONS}) WHERE {sql.IN_PERIOD_FILTER}) USING (session_id)
        WHERE name IS NOT NULL AND effect_type IS DISTINCT FROM 'couponRefused' GROUP BY name"""
    )
    assert collect_as_map(
        queries.promotion_uplift(spark, folder), "name", "session_count"
    ) == dict(expected.fetchall())
