"""Tests for atomic commits, merges and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import (
    to_multiset,
    collect_as_map,
    get_physical_plan,
    count_broadcast_rows,
)
from tillhouse.storage import scratch
from tillhouse.storage.merge import MergeMatch
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.table import Field, Table

FIELDS = (Field("id", "bigint"), Field("amount", "int", default="0"))
FIRST = Table("first", FIELDS)
SECOND = Table("second", FIELDS)
PARTITIONED_TABLE = Table("first", FIELDS, key=("id",), slice_by="id div 10")


def test_unwritten_table_reads_empty_with_schema_and_raises_without(store):
    assert store.read(FIRST).dtypes == [("id", "bigint"), ("amount", "int")]
    assert store.read(FIRST).isEmpty()
    with pytest.raises(LookupError):
        store.read(Table("other"))


def test_write_applies_declared_schema_and_defaults(spark, store):
    assert to_multiset(
        store.replace(FIRST, spark.sql("SELECT 'extra' AS note, '7' AS id"))
    ) == {(7, 0): 1}


def test_multi_table_commit_is_atomic(spark, store):
    store.replace_all({FIRST: spark.range(1), SECOND: spark.range(1)})
    with pytest.raises(Exception, match="task failed"), store.publishing() as txn:
        txn.replace(FIRST, spark.range(5))
        assert (txn.read(FIRST).count(), store.read(FIRST).count()) == (5, 1)
        txn.replace(
            SECOND, spark.range(1).filter("assert_true(id > 0, 'task failed') IS NULL")
        )
    assert (store.read(FIRST).count(), store.read(SECOND).count()) == (1, 1)


def test_readers_have_snapshot_isolation(spark, store):
    original_df = store.replace(FIRST, spark.range(2))
    for _ in range(5):
        with store.publishing():
            pass
    latest_snapshot = store.replace_all({FIRST: spark.range(3)})
    assert latest_snapshot.version == store.snapshot().version == 7
    assert (
        original_df.count(),
        store.snapshot(1).read(FIRST).count(),
        store.read(FIRST).count(),
    ) == (2, 2, 3)


def test_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.publishing() as stale_txn:
        stale_txn.replace(FIRST, spark.range(1))
        store.replace(FIRST, spark.range(2))
    assert store.read(FIRST).count() == 2


def test_merge_rewrites_only_matched_partitions(spark, store):
    baseline = store.replace_all({PARTITIONED_TABLE: spark.range(30)})
    updates_df = spark.sql(
        "SELECT * FROM VALUES (12L, 5), (45L, 6) AS changes(id, amount)"
    )
    with store.publishing() as txn:
        match = MergeMatch(txn, PARTITIONED_TABLE, updates_df)
        assert to_multiset(match.rows) == {(12, 0): 1}
        match.replace_with(updates_df)
    assert collect_as_map(txn.read(PARTITIONED_TABLE), "id", "amount") == dict.fromkeys(
        range(30), 0
    ) | {12: 5, 45: 6}
    assert set(baseline.folders(PARTITIONED_TABLE)) & set(
        txn.folders(PARTITIONED_TABLE)
    ) == set(baseline.folders(PARTITIONED_TABLE, {0, 2}))


def test_merge_broadcasts_new_keys_only_once(spark, store):
    store.replace(PARTITIONED_TABLE, spark.range(30))
    updates_df = spark.range(28, 128)

    def run_merge() -> None:
        with store.publishing() as txn:
            match = MergeMatch(
                txn, PARTITIONED_TABLE, txn.scratch.lookup(updates_df).rows
            )
            assert to_multiset(match.rows) == {(28, 0): 1, (29, 0): 1}
            match.replace_with(updates_df)

    assert 100 <= count_broadcast_rows(spark, run_merge) <= 104
    assert store.read(PARTITIONED_TABLE).count() == 128


@pytest.mark.parametrize("broadcast_limit", [10**6, 0], ids=["broadcast", "shuffled"])
def test_merge_matches_null_and_duplicate_keys_across_partitions(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    table = Table("first", FIELDS, key=("id",), slice_by="amount")
    store.replace(
        table,
        spark.sql(
            "SELECT * FROM VALUES (1, 1), (1, 1), (1, 2), (2, 2), (NULL, 3) AS t(id, amount)"
        ),
    )
    keys_df = spark.sql("SELECT * FROM VALUES (1L), (1L), (NULL), (7L) AS t(id)")
    with store.publishing(per_batch=True) as txn:
        match = MergeMatch(txn, table, txn.scratch.merge_keys(keys_df))
        match.replace_with(keys_df.distinct())
        assert to_multiset(match.rows) == {(1, 1): 2, (1, 2): 1, (None, 3): 1}
    assert to_multiset(store.read(table)) == {
        (1, 0): 1,
        (2, 2): 1,
        (None, 0): 1,
        (7, 0): 1,
    }


def test_merge_rejects_unpartitioned_table(spark, store):
    store.replace(FIRST, spark.range(3))
    with pytest.raises(ValueError, match="slices"), store.publishing() as txn:
        MergeMatch(txn, PARTITIONED_TABLE, spark.range(1))


def test_compaction_preserves_rows_and_applied_markers(spark, store):
    with store.publishing() as txn:
        for _ in range(3):
            txn.append(FIRST, spark.range(2))
        txn.mark_applied(FIRST, "monday")
    store.compact(FIRST)
    compacted = store.snapshot()
    assert (len(compacted.folders(FIRST)), compacted.applied(FIRST)) == (1, ["monday"])
    assert to_multiset(compacted.read(FIRST)) == {(0, 0): 3, (1, 0): 3}


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch_space:
        assert Path(scratch_space.path).parent == checkpoint_dir
        assert scratch_space.materialize(spark.range(4)).count() == 4
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchSpace(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(("row_count", "is_small"), [(10, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, row_count, is_small
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with ScratchSpace(spark) as scratch_space:
        lookup = scratch_space.lookup(spark.range(row_count))
        assert (
            lookup.is_small
            == (
                "Broadcast" in get_physical_plan(spark.range(5).join(lookup.rows, "id"))
            )
            == is_small
        )


@pytest.mark.parametrize("per_batch", [False, True])
def test_lower_broadcast_limit_applies_only_to_streaming_merge_keys(
    spark, monkeypatch, per_batch
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 1000)
    with ScratchSpace(spark, per_batch) as scratch_space:
        assert scratch_space.lookup(spark.range(50)).is_small
        joined_df = spark.range(5).join(scratch_space.merge_keys(spark.range(50)), "id")
        assert ("Broadcast" not in get_physical_plan(joined_df)) == per_batch
