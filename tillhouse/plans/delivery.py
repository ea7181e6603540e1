"""Deliveries: batches of staged rows for incremental loading."""

import hashlib
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import load_time, timestamp_literal
from tillhouse.operators.constraints import (
    get_invalid_rows,
    length_rules,
    get_valid_rows,
)
from tillhouse.operators.stack import union_with_label
from tillhouse.schemas import FEEDS, Feed
from tillhouse.storage.store import Draft, Snapshot, TableStore
from tillhouse.storage.table import Table


class Delivery:
    """A batch of staged rows from one or both feeds. `load_ts` defaults to the current UTC time."""

    def __init__(
        self,
        staged_dfs: Mapping[Feed, DataFrame],
        load_ts: datetime | None = None,
        name: str | None = None,
    ):
        self.feeds = tuple(feed for feed in FEEDS if feed in staged_dfs)
        self.load_ts = load_time(load_ts)
        self._staged = dict(staged_dfs)
        self._name = name

    @cached_property
    def name(self) -> str:
        """The idempotency key: the given name, or a content hash that detects retries regardless of load time."""
        if self._name:
            return self._name
        digest_exprs = [
            "count(*) AS row_count",
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28,0))) AS digest",
        ]
        digests_df = union_with_label(
            {
                feed.name: df.selectExpr(*digest_exprs)
                for feed, df in self._staged.items()
            },
            "feed",
        )
        return hashlib.sha256(
            repr(sorted(map(tuple, digests_df.collect()))).encode()
        ).hexdigest()[:32]

    def staged(self, feed: Feed) -> DataFrame:
        """Return the feed's rows as received, or an empty DataFrame if it is not in the delivery."""
        spark = self._staged[self.feeds[0]].sparkSession
        return (
            self._staged[feed]
            if feed in self.feeds
            else spark.sql(feed.stage.empty_sql)
        )

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the rows within bronze length limits, unchanged except for added lineage columns."""
        return get_valid_rows(self._stamped(feed), bronze_length_rules(feed))

    def over_long(self, feed: Feed) -> DataFrame:
        """Return the rows that exceed bronze length limits, untruncated and with a `reason`."""
        return get_invalid_rows(self._stamped(feed), bronze_length_rules(feed))

    def apply_once(
        self, store: TableStore, target: Table, write_fn: Callable[[Draft], None]
    ) -> Snapshot:
        """Run `write_fn` and commit, unless already applied to `target`; return the current snapshot."""
        snapshot = store.snapshot()
        if self.name in snapshot.applied(target):
            return snapshot
        with store.publishing() as draft:
            write_fn(draft)
            draft.mark_applied(target, self.name)
        return draft

    def _stamped(self, feed: Feed) -> DataFrame:
        return self.staged(feed).select(
            *feed.columns,
            F.lit(f"{feed.stem}.csv").alias("_file_name"),
            timestamp_literal(self.load_ts).alias("_load_ts"),
        )


def bronze_length_rules(feed: Feed) -> dict[str, str]:
    """Return length rules for the columns that are narrower in bronze than in staging."""
    return length_rules(
        field for field in feed.fields if field.name in feed.unbounded_in_stage
    )
