"""Tests for load rollback, customer erasure and storage cleanup. All customer profiles are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.comparison import to_multiset, collect_as_map
from tests.rows import make_effect, nightly_load_ts, report, write_csv
from tests.warehouses import assert_equals_full_reload, delivery
from tillhouse.maintenance.nightly import run_nightly
from tillhouse.maintenance.removal import (
    erase_customers,
    roll_back_loads,
    rollback_quarantine_table,
)
from tillhouse.plans.bronze import ingest_new_files, ingest_delivery
from tillhouse.plans.silver import Rules
from tillhouse.schemas import EFFECTS, SESSIONS, SESSIONS_WITH_DISCOUNTS
from tillhouse.storage.merge import MergeMatch
from tillhouse.storage.space import free_space, unused_folders
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import Field, Table


def test_rollback_restores_superseded_rows_and_supports_later_loads(spark, warehouse):
    rules = Rules(caseless=True)
    bad_delivery = delivery(
        spark,
        2,
        [report("A", total_usd="1"), report("new"), report(None)],
        [make_effect("a ", value="9")],
    )
    baseline = ingest_delivery(
        warehouse.bronze,
        delivery(spark, 1, [report("a"), report("other")], [make_effect("a")]),
    )
    run_nightly(warehouse, bad_delivery, rules, check_layers=False)

    snapshot = roll_back_loads(
        warehouse, [nightly_load_ts(2).date(), nightly_load_ts(40).date()]
    )
    assert collect_as_map(
        snapshot.read(SESSIONS_WITH_DISCOUNTS), "session_id", "net_revenue"
    ) == {"a": 95, "other": 100}
    assert ingest_delivery(warehouse.bronze, bad_delivery).folders(
        SESSIONS.raw
    ) == baseline.folders(SESSIONS.raw)

    roll_back_loads(warehouse, [nightly_load_ts(2).date()])
    assert to_multiset(
        warehouse.bronze.read(rollback_quarantine_table(SESSIONS)), "session_id"
    ) == {("A",): 1, ("new",): 1, (None,): 1}
    shipping_discount = make_effect("a", effect_type="setDiscountPerAdditionalCost")
    run_nightly(
        warehouse, delivery(spark, 3, [], [shipping_discount]), check_layers=False
    )
    assert_equals_full_reload(warehouse, rules)


def test_erasure_removes_customer_rows_from_all_files(spark, warehouse, tmp_path):
    erased_customer = {"customer_profile_fk": "erased profile"}
    first_batch = [
        report("erased session", **erased_customer),
        report(None, **erased_customer),
        report("stays"),
    ], [make_effect("erased session")]
    second_batch = [report("erased session")], [
        make_effect("stays", **erased_customer),
        make_effect("stays", name="n" * 257, **erased_customer),
    ]
    for load_number, rows in enumerate([first_batch, second_batch]):
        ingest_delivery(warehouse.bronze, delivery(spark, load_number, *rows))
    ingest_new_files(
        warehouse.bronze,
        {
            EFFECTS: str(
                write_csv(tmp_path / "bad.csv", '1,"erased session"', "2,stays")
            )
        },
    )

    requests_df = spark.createDataFrame(
        zip(["erased profile"] * 2 + ["unknown", None]), "customer_profile_fk string"
    )
    assert erase_customers(warehouse, requests_df) == []

    file_contents = "".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in tmp_path.glob("warehouse/**/*.parquet")
    )
    assert "erased" not in file_contents and "2,stays" in file_contents
    assert collect_as_map(
        warehouse.table("silver.sessions_with_discounts"), "session_id", "net_revenue"
    ) == {"stays": 100}
    assert_equals_full_reload(warehouse)


def test_cleanup_deletes_only_current_run_files_and_lists_earlier_unused_folders(
    spark, store, tmp_path
):
    table = Table(
        "numbers", (Field("id", "bigint"),), key=("id",), slice_by="id div 10"
    )
    (previous_run_folder,) = (
        TableStore(spark, store.root)
        .replace_all({table: spark.range(5)})
        .folders(table)
    )
    partition_0, partition_1, partition_2 = store.replace_all(
        {table: spark.range(30)}
    ).folders(table)
    with store.publishing() as txn:
        MergeMatch(txn, table, spark.range(5, 15)).replace_with(spark.range(0))
    (unmanaged_file := Path(store.root, partition_0, "notes.txt")).write_text(
        "not written by the store"
    )

    assert sorted(folder.path.rpartition("/")[2] for folder in free_space(store)) == [
        "slice=0",
        "slice=1",
    ]
    assert free_space(store) == []
    assert [
        Path(store.root, folder).exists()
        for folder in (previous_run_folder, partition_1, partition_2)
    ] == [True, False, True]
    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]
    assert f"file:{store.root}/{previous_run_folder.rpartition('/')[0]}" in [
        folder.path for folder in unused_folders(store)
    ]
    assert store.read(table).count() == 20
