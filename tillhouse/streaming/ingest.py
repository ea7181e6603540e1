"""Ingest CSV files into bronze as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import load_time
from tillhouse.plans.screening import land_files, log_hidden_files
from tillhouse.schemas import Feed
from tillhouse.sources.csv_files import hidden_paths, read_lines_stream
from tillhouse.storage.store import Draft, TableStore
from tillhouse.streaming.sink import publish_batches


def ingest_files(store: TableStore, feed: Feed, folder: str) -> DataStreamWriter:
    """Append each valid file in `folder` to bronze exactly once, and record rejected files in the file log.

    Files must arrive atomically, for example by being moved into the folder. Files that Spark treats
    as hidden do not trigger a micro-batch, so the job also checks for them during setup.
    """

    def ingest_batch(draft: Draft, lines_df: DataFrame) -> None:
        land_files(draft, lines_df, feed, folder, load_time())

    if hidden_files := hidden_paths(store.spark, folder):
        with store.publishing() as draft:
            log_hidden_files(draft, feed, hidden_files, load_time())
    return publish_batches(
        read_lines_stream(store.spark, folder),
        store,
        f"ingest_{feed.name}",
        ingest_batch,
    )
