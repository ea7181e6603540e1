"""Row-level merges and deletes that rewrite only the affected folders of a stored table."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import week_key_sql
from tillhouse.storage.store import Draft, Snapshot, is_external_folder
from tillhouse.storage.table import SLICE, Table

# A transform that adds the boolean column `goes`, which is true for rows to delete.
Marker = Callable[[DataFrame], DataFrame]


def with_weekly_slices(table: Table, time_col: str) -> Table:
    """Partition `table` by week for merges. Corrections arrive within weeks, so older partitions are untouched."""
    return replace(table, slice_by=week_key_sql(time_col))


def find_slice_folders(snapshot: Snapshot, table: Table, df: DataFrame) -> list[str]:
    """Return the existing folders of the partitions that the rows of `df` belong to.

    Partition keys are calendar-based, so at most one value per day is collected regardless of table size.
    """
    return (
        _collect_slice_folders(snapshot, table, df.selectExpr(table.slice_by))
        if _has_slices(snapshot, table)
        else []
    )


class MergeMatch:
    """Finds the stored rows that match `probe` so that they can be read and replaced.

    The join condition `on` can use the aliases `stored` and `probe`; it defaults to null-safe equality
    on the table's key. The lookup scans only the join and partitioning columns, and only the folders
    in `within`, if given. `probe` should hold distinct keys from `ScratchSpace.merge_keys`, so that
    stored rows are shuffled only when the keys are too large to broadcast.

    The full probe is joined only once. Reads and replacements join against just the matched probe
    rows, so the keys of new rows are not broadcast or shuffled again.
    """

    def __init__(
        self,
        draft: Draft,
        table: Table,
        probe: DataFrame,
        on: Column | None = None,
        within: list[str] | None = None,
    ):
        self._draft = draft
        self._table = table
        self._probe = probe.alias("probe")
        self._on = _key_join_condition(table) if on is None else on
        self._folders: list[str] = []
        if _has_slices(draft, table):
            joined_df = self._join(
                draft.read(table, within).withColumn(SLICE, F.expr(table.slice_by)),
                "inner",
            )
            matched_df = draft.scratch.merge_keys(
                joined_df.select("probe.*", f"stored.{SLICE}").distinct()
            )
            self._probe = matched_df.drop(SLICE).alias("probe")
            self._folders = _collect_slice_folders(
                draft, table, matched_df.select(SLICE)
            )
        self._candidates = draft.read(table, self._folders)

    @property
    def rows(self) -> DataFrame:
        """The matched rows as they were stored when the match was made."""
        return self._join(self._candidates, "left_semi")

    def replace_with(self, df: DataFrame) -> None:
        """Replace the matched rows in the draft with `df`."""
        retained_df = self._join(self._candidates, "left_anti")
        self._draft.rewrite(self._table, self._folders, df, retained_df)

    def _join(self, stored_df: DataFrame, how: str) -> DataFrame:
        return stored_df.alias("stored").join(self._probe, self._on, how)


def delete_rows(draft: Draft, table: Table, mark: Marker) -> DataFrame:
    """Delete and return the rows flagged by `mark`. The table does not need to be partitioned."""
    folders = draft.folders(table)
    if folders:
        # Extract the managed folder from the file path suffix. External data lacks it and counts as one folder.
        managed_folder = F.regexp_extract(
            "_metadata.file_path", f"({table.name}/[0-9a-f]+(/slice=[^/]+)?)/[^/]+$", 1
        )
        to_delete_df = mark(
            draft.read(table).withColumn("folder", managed_folder)
        ).filter("goes")
        affected = {
            folder for (folder,) in to_delete_df.select("folder").distinct().collect()
        }
        folders = [
            path
            for path in folders
            if path in affected or is_external_folder(path) and affected - set(folders)
        ]
    marked_df = mark(draft.read(table, folders))
    if folders:
        draft.rewrite(table, folders, marked_df.filter("goes IS NOT TRUE"))
    return table.conform(marked_df.filter("goes"))


def _has_slices(snapshot: Snapshot, table: Table) -> bool:
    """Return whether the table has data, raising if that data is not partitioned as declared."""
    if not snapshot.folders(table):
        return False
    if not snapshot.is_sliced_like(table):
        raise ValueError(f"{table.name} is not stored in the slices that a merge needs")
    return True


def _collect_slice_folders(
    snapshot: Snapshot, table: Table, partition_keys_df: DataFrame
) -> list[str]:
    return snapshot.folders(
        table, {key for (key,) in partition_keys_df.distinct().collect()}
    )


def _key_join_condition(table: Table) -> Column:
    """Build a null-safe key condition. Required columns use `=` so later stages can reuse the join's partitioning."""
    required = {field.name for field in table.fields if field.required}
    conditions = (
        f"stored.`{name}` {'=' if name in required else '<=>'} probe.`{name}`"
        for name in table.key
    )
    return F.expr(" AND ".join(conditions))
