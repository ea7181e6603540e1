"""Build SCD Type 2 session history from bronze and compact duplicate bronze rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.silver import get_accepted_rows, parse_raw_sessions
from tillhouse.schemas import SESSIONS, Feed
from tillhouse.storage.table import Table

SESSION_HISTORY = Table("session_history", key=("session_id", "version_no"))
TRACKED_COLUMNS = (
    "state",
    "total_usd",
    "number_of_cart_items",
    "store_integration_id",
    "channel",
)


def compacted_table(feed: Feed) -> Table:
    return Table(f"{feed.stem}_compacted")


def build_session_history(
    raw_df: DataFrame, tracked_columns: tuple[str, ...] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with a new version each time a session's `tracked_columns` change.

    Records are first deduplicated per session and load, so even a hot key has at most one row per load.
    """
    sessions_df = parse_raw_sessions(
        latest_per_key(
            get_accepted_rows(raw_df, SESSIONS), ["session_id", "_load_ts"], "_load_ts"
        )
    )
    session_window = Window.partitionBy("session_id").orderBy("_load_ts")
    changes_df = (
        sessions_df.select(
            "session_id", "_load_ts", F.struct(*tracked_columns).alias("values")
        )
        .withColumn("previous", F.lag("values").over(session_window))
        .filter("NOT values <=> previous")
    )
    versions_df = changes_df.select(
        "session_id",
        F.row_number().over(session_window).alias("version_no"),
        "values.*",
        F.col("_load_ts").alias("valid_from"),
        F.lead("_load_ts").over(session_window).alias("valid_to"),
    )
    return versions_df.withColumn("is_current", F.isnull("valid_to"))


def compact(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate redelivered rows, keeping the latest copy, which is all that silver needs."""
    deduplicated_df = raw_df.groupBy(*feed.columns).agg(
        F.max(F.struct("_load_ts", "_file_name")).alias("last_copy"),
        F.min("_load_ts").alias("first_load_ts"),
        F.count("*").alias("copy_count"),
    )
    return deduplicated_df.select(
        *feed.columns,
        "last_copy._file_name",
        "last_copy._load_ts",
        "first_load_ts",
        "copy_count",
    )
