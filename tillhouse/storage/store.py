"""Atomic publishing of Parquet tables.

Spark writes each table to a new folder. A small versioned manifest then lists the folders of every
table, and readers use the latest manifest. Tables written together therefore become visible
together, a failed job exposes no partial output, and no file is ever overwritten.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import ScratchSpace, create_scratch_folder
from tillhouse.storage.table import DAY_INDEX, SLICE, Table


class Snapshot:
    """The tables of a store at one version. `notes` holds small metadata values published with them."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        self.spark = spark
        self.root = root
        self.version = version
        manifest = (
            json.loads(_manifest_location(spark, root, version).read_text())
            if version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict = manifest.get("tables", {})

    def read(self, table: Table, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given `folders`. An unwritten table with a declared schema is empty."""
        paths = [
            self.path_of(folder)
            for folder in (self.folders(table) if folders is None else folders)
        ]
        if not paths and table.fields:
            return self.spark.sql(table.empty_sql)
        if table.name not in self._tables:
            raise LookupError(f"{table.name} has not been published in {self.root}")
        return self.spark.read.schema(
            StructType.fromJson(self._entry(table)["schema"])
        ).parquet(*paths)

    def read_added_since(self, earlier: "Snapshot", table: Table) -> DataFrame:
        """Read the rows appended to a table since the `earlier` snapshot."""
        return self.read(
            table, sorted(set(self.folders(table)) - set(earlier.folders(table)))
        )

    def folders(
        self, table: Table, partition_keys: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's folders, optionally filtered to `partition_keys`."""
        folders = self._entry(table).get("folders", [])
        return [
            folder
            for folder in folders
            if partition_keys is None or slice_of(folder) in partition_keys
        ]

    def path_of(self, folder: str) -> str:
        return folder if is_external_folder(folder) else f"{self.root}/{folder}"

    def paths(self) -> list[str]:
        """Return the data paths of all tables."""
        return [
            self.path_of(folder)
            for entry in self._tables.values()
            for folder in entry["folders"]
        ]

    def is_sliced_like(self, table: Table) -> bool:
        """Return whether the stored partitioning matches what `table` declares."""
        return self._entry(table).get("slice_by") == table.slice_by

    def applied(self, table: Table) -> list[str]:
        """Return the names of the changes marked as applied since the table was last replaced."""
        return self._entry(table).get("applied", [])

    def _entry(self, table: Table) -> dict:
        return self._tables.get(table.name, {})


class Draft(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to itself until it is published.

    Different tables may be written from different threads. `scratch` holds intermediate results
    until the draft is published or aborted.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, scratch: ScratchSpace
    ):
        super().__init__(spark, root, version)
        self.scratch = scratch
        self.written: list[str] = []

    def clear(self) -> None:
        """Remove all tables and notes from the draft."""
        self._tables.clear()
        self.notes.clear()

    def drop(self, table: Table) -> None:
        """Drop a table from the draft. Its files are kept for readers of earlier versions."""
        self._tables.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Replace a table's contents with `df` and return the row count."""
        self.drop(table)
        return self.rewrite(table, [], df)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the new rows as stored."""
        previous_folder_count = len(self.folders(table))
        self.rewrite(table, [], df)
        return self.read(table, self.folders(table)[previous_folder_count:])

    def append_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.append, table, df) for table, df in tables.items()),
        )

    def rewrite(
        self,
        table: Table,
        folders: Collection[str],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> int:
        """Replace `folders` with `df` plus their rows in `retained_df`, and return the total rows written."""
        if table.name in self._tables and not self.is_sliced_like(table):
            raise ValueError(
                f"{table.name} is stored with other slices; it can only be replaced"
            )
        df = table.conform(df)
        folder = f"{table.name}/{uuid4().hex}"
        self.written.append(self.path_of(folder))
        row_count = _write_parquet(table, df, retained_df, self.path_of(folder))
        added = [folder] if row_count else []
        if added and table.slice_by:
            names = Location(self.spark, self.path_of(folder)).names()
            added = [f"{folder}/{name}" for name in names if name.startswith(SLICE)]
        dropped = set(folders)
        self._record(
            table,
            df.schema,
            [name for name in self.folders(table) if name not in dropped] + added,
        )
        return row_count

    def adopt(self, table: Table, path: str) -> None:
        """Register the external Parquet data in `path` as a table's contents. It is never copied or modified."""
        self.drop(table)
        self._record(
            table,
            StructType.fromDDL(table.ddl),
            [Location(self.spark, path).qualified()],
        )

    def mark_applied(self, table: Table, change: str) -> None:
        self._tables[table.name]["applied"] = [*self.applied(table), change]

    def _record(self, table: Table, schema: StructType, folders: list[str]) -> None:
        entry = self._tables.setdefault(table.name, {})
        entry.update(
            schema=schema.jsonValue(), slice_by=table.slice_by, folders=folders
        )

    def _publish(self) -> None:
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        _manifest_location(self.spark, self.root, self.version + 1).create_text(
            manifest
        )
        self.version += 1


class TableStore:
    """A folder of tables that are published atomically. It assumes a single writer at a time.

    `written` lists the folders created by this instance's finished drafts, whether published or aborted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_publish: Callable[[Snapshot], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[str] = []
        self._on_publish = on_publish

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in shared scratch space."""
        return cls(spark, create_scratch_folder(spark))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the latest version, or of the given `version`. Later writes do not affect it."""
        return Snapshot(
            self.spark,
            self.root,
            self._latest_version() if version is None else version,
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def publishing(self, per_batch: bool = False) -> Iterator[Draft]:
        """Yield a draft and publish it atomically on exit. Nothing is published if the block raises.

        Raises `FileExistsError` if a concurrent writer published first.
        Streaming jobs set `per_batch`, which lowers the broadcast limit of `ScratchSpace.merge_keys`.
        """
        with ScratchSpace(self.spark, per_batch) as scratch:
            draft = Draft(self.spark, self.root, self._latest_version(), scratch)
            try:
                yield draft
                draft._publish()
            finally:
                self.written += draft.written
        if self._on_publish:
            self._on_publish(draft)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace and publish one table, and return it as stored."""
        return self.replace_all({table: df}).read(table)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> Snapshot:
        """Replace several tables and publish them atomically."""
        with self.publishing() as draft:
            draft.replace_all(tables)
        return draft

    def compact(self, table: Table) -> None:
        """Compact the small files left by repeated appends into well-sized files."""
        with self.publishing() as draft:
            draft.rewrite(
                table, draft.folders(table), draft.read(table).hint("rebalance")
            )

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no manifest listing is needed."""

        def exists(version: int) -> bool:
            return _manifest_location(self.spark, self.root, version).exists()

        low, high = 0, 1
        while exists(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if exists(mid) else (low, mid)
        return low


def slice_of(folder: str) -> int:
    """Parse the partition key from a partition folder's path."""
    return int(folder.rpartition("=")[2])


def is_external_folder(folder: str) -> bool:
    """Return whether `folder` is external. External paths have a URI scheme; managed ones are relative to the root."""
    return ":/" in folder


def _manifest_location(spark: SparkSession, root: str, version: int) -> Location:
    return Location(spark, f"{root}/_manifests/{version:012d}.json")


def _write_parquet(
    table: Table, df: DataFrame, retained_df: DataFrame | None, path: str
) -> int:
    partition_cols = {SLICE: F.expr(table.slice_by)} if table.slice_by else {}
    if partition_cols:
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        df = df.withColumns(partition_cols).hint("rebalance", SLICE)
    if retained_df is not None:
        # Retained rows come from files that are already partitioned, so they need no shuffle.
        df = df.unionByName(retained_df.withColumns(partition_cols))
    observation = Observation()
    df = df.observe(observation, F.expr("count(*) AS row_count"))
    if table.indexed_by:
        df = df.withColumn(DAY_INDEX, F.to_date(table.indexed_by)).sortWithinPartitions(
            *partition_cols, DAY_INDEX
        )
    df.write.partitionBy(*partition_cols).parquet(path)
    return observation.get["row_count"]
