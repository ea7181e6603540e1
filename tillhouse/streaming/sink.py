"""Exactly-once output of micro-batches to a table store."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import STREAMING_SETTINGS, with_default_settings
from tillhouse.storage.files import Location
from tillhouse.storage.store import Draft, TableStore


def publish_batches(
    stream_df: DataFrame,
    store: TableStore,
    job: str,
    batch_fn: Callable[[Draft, DataFrame], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Atomically commit everything `batch_fn` writes for a micro-batch, along with the batch ID.

    After a failure, Spark redelivers the last batch. If its ID is already committed, the batch is
    written to the noop sink, since stateful operators must still run to save their state. Batch IDs
    start at 0 in every checkpoint, so a job whose checkpoint was lost or replaced fails instead of
    skipping new batches as duplicates.
    """
    checkpoint = f"{store.root}/_checkpoints/{job}"
    batch_id_key = f"last batch of {job}"
    query_id_key = f"checkpoint of {job}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = store.snapshot().notes
        query_id = json.loads(
            Location(store.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        if metadata.get(query_id_key, query_id) != query_id or batch_id < metadata.get(
            batch_id_key, -1
        ):
            raise RuntimeError(
                f"{checkpoint} is not the checkpoint that filled this store; restore that one"
            )
        if batch_id == metadata.get(batch_id_key):
            batch_df.write.format("noop").mode("append").save()
            return
        with store.publishing(per_batch=True) as draft:
            batch_fn(draft, batch_df)
            draft.notes |= {batch_id_key: batch_id, query_id_key: query_id}

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", checkpoint)


def catch_up(job: DataStreamWriter, spark: SparkSession) -> None:
    """Process all input that has arrived since the job's last run, then stop."""
    with with_default_settings(spark, STREAMING_SETTINGS):
        query = job.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
