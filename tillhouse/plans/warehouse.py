"""A warehouse of per-layer table stores under one root folder, registered in the Spark catalog."""

import re
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from itertools import groupby
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.plans.screening import fault_log, file_log
from tillhouse.schemas import BRONZE_TABLES, FEEDS, SILVER_TABLES
from tillhouse.storage import space
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.store import Snapshot, TableStore, is_external_folder, slice_of
from tillhouse.storage.table import DAY_INDEX, SLICE, Field, Table

LAYERS = ("bronze", "silver", "gold")
_DECLARED_TABLES = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES}
_LOG_TABLES = {"bronze": (*map(file_log, FEEDS), *map(fault_log, FEEDS)), "silver": ()}
_UNION_VIEW = "all_published"


class Warehouse:
    """Opens the warehouse at `root`, idempotently creating anything that is missing.

    Every declared table can be queried as `<prefix><layer>.<table>`, and is empty until its first
    load. `<table>_by_day` exposes an indexed table with its slice and index columns. Except for the
    logs, a layer's views all read from one union view, so a single statement publishes them atomically.
    A `prefix` lets multiple warehouses share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a catalog prefix holds only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.prefix = prefix
        self.bronze = TableStore(
            spark, f"{self.root}/bronze", partial(self._expose, "bronze")
        )
        self.silver = TableStore(
            spark, f"{self.root}/silver", partial(self._expose, "silver")
        )
        self.gold = TableStore(spark, f"{self.root}/gold")
        self.audit = TableStore(spark, f"{self.root}/audit")
        for layer in LAYERS:
            # The databases contain only views and have separate locations, so dropping one deletes no data.
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION {{folder}}",
                folder=f"{self.root}/catalog/{layer}",
            )
        run_concurrently(
            spark, *(partial(self._declare, layer) for layer in _DECLARED_TABLES)
        )
        self._expose_published()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch space, with a unique catalog prefix."""
        return cls(
            spark, create_scratch_folder(spark), prefix=f"tillhouse_{uuid4().hex[:12]}_"
        )

    def name(self, table: str) -> str:
        """Return the prefixed catalog name of a table such as 'silver.effects_summary'."""
        return self.prefix + table

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def tables(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self.table(table) for table in tables}

    def define_view(self, view: str, query: str) -> None:
        """Create a view, or alter it in place so it stays available. Fails if the name belongs to a table."""
        ddl_command = "ALTER" if self.has(view) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {self.name(view)} AS {query}")

    def define_views(self, queries: Mapping[str, str]) -> None:
        run_concurrently(
            self.spark,
            *(
                partial(self.define_view, view, query)
                for view, query in queries.items()
            ),
        )

    def unused_folders(self) -> list[space.Unused]:
        """List the folders left by superseded and abandoned loads."""
        return [
            folder
            for store in (self.bronze, self.silver, self.audit)
            for folder in space.unused_folders(store)
        ]

    def free_space(self) -> list[space.Unused]:
        """Delete and return the unused folders that were written through this instance."""
        self._expose_published()
        return [
            folder
            for store in (self.bronze, self.silver, self.audit)
            for folder in space.free_space(store)
        ]

    def _declare(self, layer: str) -> None:
        """Create a layer's missing views. The table views never change; only the underlying union view does."""
        union_view = f"{layer}.{_UNION_VIEW}"
        if not self.has(union_view):
            self.define_view(
                union_view,
                _union_view_sql(layer, Snapshot(self.spark, self.root, version=0)),
            )
        for table in _DECLARED_TABLES[layer]:
            view_schemas = {table.name: table} | (
                {f"{table.name}_by_day": _with_index_fields(table)}
                if table.indexed_by
                else {}
            )
            for view, schema in view_schemas.items():
                if not self.has(f"{layer}.{view}"):
                    columns = ", ".join(
                        f"{table.name}__{name} AS {name}" for name in schema.columns
                    )
                    query = f"SELECT {columns} FROM {self.name(union_view)} WHERE table_name = '{table.name}'"
                    self.define_view(f"{layer}.{view}", query)

    def _expose_published(self) -> None:
        for layer, snapshot in {
            "bronze": self.bronze.snapshot(),
            "silver": self.silver.snapshot(),
        }.items():
            self._expose(layer, snapshot)

    def _expose(self, layer: str, snapshot: Snapshot) -> None:
        log_views = {
            f"{layer}.{log_table.name}": _snapshot_table_sql(snapshot, log_table)
            for log_table in _LOG_TABLES[layer]
        }
        self.define_views(
            {f"{layer}.{_UNION_VIEW}": _union_view_sql(layer, snapshot), **log_views}
        )


def _union_view_sql(layer: str, snapshot: Snapshot) -> str:
    """Build SQL that unions a layer's tables, each in its own columns. Querying one scans only that table."""
    tables = [_with_index_fields(table) for table in _DECLARED_TABLES[layer]]

    def build_select_sql(source_table: Table) -> str:
        columns = (
            f"{field.name if table is source_table else f'CAST(NULL AS {field.data_type})'} AS {table.name}__{field.name}"
            for table in tables
            for field in table.fields
        )
        return f"SELECT '{source_table.name}' AS table_name, {', '.join(columns)} FROM ({_snapshot_table_sql(snapshot, source_table)})"

    return " UNION ALL ".join(map(build_select_sql, tables))


def _with_index_fields(table: Table) -> Table:
    index_fields = (
        (Field(SLICE, "int"), Field(DAY_INDEX, "date")) if table.indexed_by else ()
    )
    return replace(table, fields=(*table.fields, *index_fields))


def _snapshot_table_sql(snapshot: Snapshot, table: Table) -> str:
    """Build SQL that reads only the table's folders in the given snapshot."""
    sources = [
        f"parquet.`{folder}`"
        for folder in snapshot.folders(table)
        if is_external_folder(folder)
    ]
    managed_folders = sorted(
        folder for folder in snapshot.folders(table) if not is_external_folder(folder)
    )
    if table.indexed_by:
        # Read from the parent folder so the slice is a partition column and filters on it prune partitions.
        for parent_folder, folders in groupby(
            managed_folders, lambda folder: folder.rpartition("/")[0]
        ):
            slices = ", ".join(str(slice_of(folder)) for folder in folders)
            sources.append(
                f"parquet.`{snapshot.path_of(parent_folder)}` WHERE {SLICE} IN ({slices})"
            )
    elif managed_folders:
        sources.append(
            f"parquet.`{snapshot.path_of(managed_folders[0] if len(managed_folders) == 1 else '{' + ','.join(managed_folders) + '}')}`"
        )
    scans = (f"SELECT {', '.join(table.columns)} FROM {source}" for source in sources)
    return " UNION ALL ".join(scans) or table.empty_sql
