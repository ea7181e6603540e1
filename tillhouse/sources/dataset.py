"""Read both feeds from a folder of Parquet tables, each in up to three forms: raw, staged and archived CSV."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import EFFECTS, SESSIONS, Feed
from tillhouse.storage.store import Snapshot, TableStore

ARCHIVE_DDL = "record_id bigint, file_name string, record_no bigint, record_text string"
ASSIGNMENTS_DDL = "assignment_id bigint, session_fk string, name string, arm string"

# The predefined queries use this fixed load timestamp so that their results are reproducible.
NEXT_LOAD_TIME = datetime(2025, 4, 7, 2)


@dataclass(frozen=True)
class Dataset:
    """Reads `<table>.parquet` from `folder` with the declared schemas.

    If `folder` is a warehouse, raw data is read from its bronze layer.
    """

    spark: SparkSession
    folder: str

    @property
    def sessions(self) -> DataFrame:
        return self.raw(SESSIONS)

    @property
    def effects(self) -> DataFrame:
        return self.raw(EFFECTS)

    @property
    def assignments(self) -> DataFrame:
        """The logged arm assignments for the promotion holdout trials."""
        return self._read("promotion_assignments", ASSIGNMENTS_DDL)

    def raw(self, feed: Feed) -> DataFrame:
        """Read all raw rows loaded so far for a feed."""
        return (
            self._bronze.read(feed.raw)
            if self._bronze.version
            else self._read(feed.raw.name, feed.raw.ddl)
        )

    def raw_as_stored(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows with their stored schema, for comparison with the declared schema."""
        return (
            self.raw(feed)
            if self._bronze.version
            else self.spark.read.parquet(self.path(feed.raw.name))
        )

    def stage(self, feed: Feed) -> DataFrame:
        """Read a feed's next batch from its staging table."""
        return self._read(feed.stage.name, feed.stage.ddl)

    def archive(self, feed: Feed) -> DataFrame:
        """Read a feed's archived CSV files, one row per record."""
        return self._read(f"{feed.name}_csv", ARCHIVE_DDL)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def _bronze(self) -> Snapshot:
        return TableStore(self.spark, f"{self.folder}/bronze").snapshot()

    def _read(self, table_name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(self.path(table_name))
