"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import TemporaryFolder

# Rows are sized as JSON, which approximates their footprint in a join's hash table.
BROADCAST_LIMIT_BYTES = 128 * 2**20
# Broadcasts pass through the driver, and the keys of all micro-batches add up to those of the whole feed.
_BATCH_SHARE_OF_LIMIT = 1 / 16


class Lookup(NamedTuple):
    """A materialized lookup table. `rows` has a broadcast hint only if `is_small` is true."""

    rows: DataFrame
    is_small: bool


class ScratchSpace:
    """A new folder under `spark.checkpoint.dir`.

    As a context manager it is removed at the end of the block; otherwise when the application ends.
    A stream takes one `per_batch`.
    """

    def __init__(self, spark: SparkSession, per_batch: bool = False):
        self.spark = spark
        self._per_batch = per_batch
        self._folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
        self.path = self._folder.path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back.

        This truncates the lineage and gives the optimizer accurate sizes for choosing join strategies.
        """
        folder = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def lookup(self, rows: DataFrame, share: float = 1) -> Lookup:
        """Materialize and size `rows` in one pass. Broadcast them if they fit in `share` of the broadcast limit."""
        observation = Observation()
        size_bytes = F.expr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0) AS bytes"
        )
        lookup_df = self.materialize(rows.observe(observation, size_bytes))
        is_small = observation.get["bytes"] <= share * BROADCAST_LIMIT_BYTES
        return Lookup(F.broadcast(lookup_df) if is_small else lookup_df, is_small)

    def merge_keys(self, keys_df: DataFrame) -> DataFrame:
        """Materialize merge keys as a lookup table. Micro-batches use a lower broadcast limit."""
        if not self._per_batch:
            return self.lookup(keys_df).rows
        lookup_df, is_small = self.lookup(keys_df, _BATCH_SHARE_OF_LIMIT)
        # Force a sort-merge join so that a low size estimate cannot trigger a broadcast of either side.
        return lookup_df if is_small else lookup_df.hint("merge")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that lasts until the application ends."""
    return ScratchSpace(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a `ScratchSpace` that lasts until the application ends."""
    return ScratchSpace(rows.sparkSession).materialize(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for the application's lifetime, adding a broadcast hint if they fit the limit."""
    return ScratchSpace(rows.sparkSession).lookup(rows).rows


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
