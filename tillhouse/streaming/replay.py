"""Replay historical data through a streaming job to backfill its tables or test restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import epoch_millis
from tillhouse.sources.csv_archive import restore_files
from tillhouse.sources.csv_files import KEEP_OLD_FILES
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.streaming.sink import catch_up

NUM_REPLAY_BATCHES = 3
# Small row groups let all cores read a batch in parallel, even if it came from a single file.
_ROW_GROUP_BYTES = 2 * 2**20


class Replay:
    """Stages files in a scratch folder until `release` moves them into the `watched` folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        scratch_folder = create_scratch_folder(spark)
        self._pending = f"{scratch_folder}/pending"
        self.watched = f"{scratch_folder}/watched"
        Location(spark, self.watched).make_folder()

    def release(self, batch_index: int) -> None:
        batch_folder = Location(self.spark, f"{self._pending}/arrival={batch_index}")
        if batch_folder.exists():
            batch_folder.move_to(f"{self.watched}/{batch_index}")


class TableReplay(Replay):
    """Replays bronze rows through `stream` in load order, batched into equal load-time intervals."""

    def __init__(self, rows: DataFrame):
        super().__init__(rows.sparkSession)
        load_ms = epoch_millis("_load_ts")
        min_ms, max_ms = rows.agg(F.min(load_ms), F.max(load_ms)).fillna(0).first()
        batch_index = (
            F.width_bucket(
                load_ms, F.lit(min_ms), F.lit(max_ms + 1), NUM_REPLAY_BATCHES
            )
            - 1
        )
        writer = rows.withColumn("arrival", batch_index).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("arrival").parquet(self._pending)
        reader = self.spark.readStream.schema(rows.schema).options(**KEEP_OLD_FILES)
        self.stream = reader.parquet(self.watched, recursiveFileLookup=True)


class FileReplay(Replay):
    """Replays archived CSV files, assigning each whole file to a batch by a hash of its name."""

    def __init__(self, archive_df: DataFrame):
        super().__init__(archive_df.sparkSession)
        restore_files(
            archive_df,
            self._pending,
            {"arrival": F.pmod(F.xxhash64("file_name"), NUM_REPLAY_BATCHES)},
        )


def run_replay(writer: DataStreamWriter, replays: Sequence[Replay]) -> None:
    """Run the query once per replay batch. Each run resumes from the checkpoint and stops once caught up."""
    for batch_index in range(NUM_REPLAY_BATCHES):
        for replay in replays:
            replay.release(batch_index)
        catch_up(writer, replays[0].spark)
