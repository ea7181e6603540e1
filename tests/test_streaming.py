"""Tests for streaming jobs, including out-of-order data and crash recovery."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import (
    assert_same_table,
    to_multiset,
    connect_duckdb,
    count_broadcast_rows,
)
from tests.rows import (
    make_effect,
    nightly_load_ts,
    make_raw_table,
    report,
    write_csv,
    write_feed,
)
from tillhouse.concurrency import run_concurrently
from tillhouse.plans.screening import file_log
from tillhouse.schemas import EFFECTS, FEEDS, SESSIONS
from tillhouse.storage import scratch
from tillhouse.storage.store import TableStore
from tillhouse.streaming import (
    expected_sql,
    hourly,
    ingest,
    matches,
    messages,
    monitor,
    orders,
    reporting,
    visits,
)
from tillhouse.streaming.sink import catch_up, publish_batches


@pytest.fixture
def streams(spark, tmp_path):
    """Return one raw streaming DataFrame per feed, each reading from a directory named after the feed."""
    for feed in FEEDS:
        (tmp_path / feed.name).mkdir()
    return [
        spark.readStream.schema(feed.raw.ddl).parquet(str(tmp_path / feed.name))
        for feed in FEEDS
    ]


def test_results_are_independent_of_arrival_order(
    spark, streams, tmp_path, awkward_folder
):
    sessions_df, effects_df = streams
    cases = [
        (
            reporting.maintain_reporting,
            streams,
            reporting.live_reporting,
            expected_sql.LIVE_REPORTING,
        ),
        (
            matches.match_early_effects,
            streams,
            matches.EARLY_EFFECTS,
            expected_sql.EARLY_EFFECTS,
        ),
        (
            orders.maintain_daily_orders,
            [sessions_df],
            orders.DAILY_ORDERS,
            expected_sql.DAILY_ORDERS,
        ),
        (
            monitor.monitor_loads,
            [sessions_df],
            monitor.LOAD_QUALITY,
            expected_sql.LOAD_QUALITY,
        ),
        (
            messages.pass_new_messages,
            [effects_df],
            messages.MESSAGES,
            expected_sql.DISTINCT_MESSAGES,
        ),
        (
            hourly.count_hourly,
            [effects_df],
            hourly.HOURLY_EFFECTS,
            expected_sql.HOURLY_EFFECTS,
        ),
        (
            visits.track_visits,
            [effects_df],
            visits.VISITS,
            expected_sql.CUSTOMER_VISITS,
        ),
    ]
    stores = [TableStore.temporary(spark) for _ in cases]
    writers = [job(store, *inputs) for store, (job, inputs, _, _) in zip(stores, cases)]
    for batch_index in range(3):
        for feed in FEEDS:
            raw_table = pq.read_table(f"{awkward_folder}/{feed.raw.name}.parquet")
            pq.write_table(
                raw_table[batch_index::3],
                tmp_path / feed.name / f"{batch_index}.parquet",
            )
        run_concurrently(
            spark, *(partial(catch_up, writer, spark) for writer in writers)
        )

    for store, (_, _, output, sql) in zip(stores, cases):
        actual_df = output(store) if callable(output) else store.read(output)
        assert_same_table(
            actual_df.toArrow(),
            connect_duckdb(awkward_folder).sql(sql).to_arrow_table(),
        )


@pytest.mark.parametrize(
    ("job", "feeds", "table"),
    [
        (orders.maintain_daily_orders, [SESSIONS], orders.COUNTED_REPORTS),
        (reporting.maintain_reporting, FEEDS, reporting.LIVE_SESSIONS),
        (visits.track_visits, [EFFECTS], visits.VISITS),
    ],
    ids=["orders", "reporting", "visits"],
)
def test_large_batch_broadcasts_only_existing_keys(
    spark, streams, store, tmp_path, monkeypatch, job, feeds, table
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 128 * 2**10)
    writer = job(store, *(streams[FEEDS.index(feed)] for feed in feeds))

    def process_batch(ids: range) -> None:
        keys = list(map(str, ids))
        rows_by_feed = {
            SESSIONS: list(map(report, keys)),
            EFFECTS: [make_effect(key, customer_profile_fk=key) for key in keys],
        }
        for feed in feeds:
            pq.write_table(
                make_raw_table(feed, rows_by_feed[feed]),
                tmp_path / feed.name / f"{ids.start}.parquet",
            )
        catch_up(writer, spark)

    process_batch(range(1000))
    assert (
        0 < count_broadcast_rows(spark, partial(process_batch, range(990, 2000))) <= 30
    )
    assert store.read(table).count() == 2000


def pass_distinct_by_state(store, effects):
    deduplicated_df = effects.distinct()
    return publish_batches(
        deduplicated_df,
        store,
        "distinct",
        lambda txn, batch_df: txn.append(messages.MESSAGES, batch_df),
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (messages.pass_new_messages, messages.MESSAGES, {("1",): 1, ("2",): 1}),
        (hourly.count_hourly, hourly.REJECTED_EFFECTS, {("1",): 2, ("2",): 1}),
        (pass_distinct_by_state, messages.MESSAGES, {("1",): 1, ("2",): 1}),
    ],
    ids=["state in a table", "stateless", "state in the checkpoint"],
)
def test_crash_between_commit_and_checkpoint_does_not_duplicate_rows(
    spark, streams, tmp_path, job, table, expected
):
    def simulate_crash(snapshot):
        raise RuntimeError("power cut")

    root = str(tmp_path / "store")
    late_effect = make_effect(load=50)
    pq.write_table(
        make_raw_table(EFFECTS, [late_effect]), tmp_path / "effects" / "first.parquet"
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        catch_up(
            job(TableStore(spark, root, on_publish=simulate_crash), streams[1]), spark
        )

    second_batch = [late_effect, make_effect(effect_id="2", created_ts=None)]
    pq.write_table(
        make_raw_table(EFFECTS, second_batch), tmp_path / "effects" / "second.parquet"
    )
    catch_up(job(TableStore(spark, root), streams[1]), spark)
    assert to_multiset(TableStore(spark, root).read(table), "effect_id") == expected


def test_load_alerts_once_when_bad_row_threshold_is_exceeded(
    spark, streams, store, tmp_path
):
    alerts = []
    writer = monitor.monitor_loads(store, streams[0], on_alert=alerts.append)
    rows_at_threshold = [report()] * 97 + [report(None)] * 3
    for batch_index, rows in enumerate(
        [rows_at_threshold, [report(total_usd="n/a")], [report(created=None)]]
    ):
        pq.write_table(
            make_raw_table(SESSIONS, rows),
            tmp_path / "sessions" / f"{batch_index}.parquet",
        )
        catch_up(writer, spark)
    assert [
        (alert["_load_ts"], alert.bad_rows, alert.row_count) for alert in alerts
    ] == [(nightly_load_ts(10), 4, 101)]


def test_files_are_ingested_once_and_scratch_space_is_cleaned_up(
    spark, store, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    write_feed(tmp_path / "in" / "monday.csv", EFFECTS, [make_effect(), make_effect()])
    catch_up(ingest.ingest_files(store, EFFECTS, str(tmp_path / "in")), spark)
    write_feed(tmp_path / "in" / "tuesday.csv", EFFECTS, [make_effect()])
    write_csv(tmp_path / "in" / "broken.csv", "too,short")
    catch_up(ingest.ingest_files(store, EFFECTS, str(tmp_path / "in")), spark)

    load_counts_df = store.read(EFFECTS.raw).groupBy("_file_name", "_load_ts").count()
    assert to_multiset(load_counts_df, "_file_name", "count") == {
        ("monday.csv", 2): 1,
        ("tuesday.csv", 1): 1,
    }
    assert to_multiset(
        store.read(file_log(EFFECTS)).filter("refused"), "file_name"
    ) == {("broken.csv",): 1}
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_file_log_includes_old_same_named_and_hidden_files(spark, store, tmp_path):
    write_feed(tmp_path / "in" / "first.csv", EFFECTS, [make_effect()])
    writer = ingest.ingest_files(store, EFFECTS, str(tmp_path / "in"))
    catch_up(writer, spark)
    for relative_path in ("d1/effects.csv", "d2/effects.csv", "_x.csv"):
        write_feed(tmp_path / "in" / relative_path, EFFECTS, [make_effect()])
    os.utime(tmp_path / "in" / "d2" / "effects.csv", (time.time() - 30 * 86_400,) * 2)
    catch_up(writer, spark)
    write_feed(tmp_path / "in" / "_alone.csv", EFFECTS, [make_effect()])
    catch_up(ingest.ingest_files(store, EFFECTS, str(tmp_path / "in")), spark)

    assert to_multiset(store.read(EFFECTS.raw), "_file_name", "effect_id") == {
        ("first.csv", "1"): 1,
        ("effects.csv", "1"): 2,
    }
    assert to_multiset(store.read(file_log(EFFECTS)), "file_name", "refused") == {
        ("first.csv", False): 1,
        ("effects.csv", False): 2,
        ("_x.csv", True): 1,
        ("_alone.csv", True): 1,
    }


def test_missing_checkpoint_fails_job_instead_of_skipping_batches(
    spark, streams, store, tmp_path
):
    pq.write_table(
        make_raw_table(EFFECTS, [make_effect()]), tmp_path / "effects" / "first.parquet"
    )
    catch_up(messages.pass_new_messages(store, streams[1]), spark)
    Path(store.root, "_checkpoints").rename(tmp_path / "lost")
    with pytest.raises(
        StreamingQueryException, match="not the checkpoint that filled this store"
    ):
        catch_up(messages.pass_new_messages(store, streams[1]), spark)
