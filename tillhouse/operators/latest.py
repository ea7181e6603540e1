"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version`.

    Ties are common because all rows in a load share a version. They are broken by the highest values
    in the remaining columns, in order and with nulls lowest, so the result is independent of row order,
    partitioning and task retries. Partial aggregation means a hot key shuffles only one row per task.
    """
    latest = F.max(_version_sort_key(rows, keys, version))
    return (
        rows.groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select(*keys, "_latest.*")
        .select(rows.columns)
    )


def latest_per_key_as_of(
    rows: DataFrame, keys: Sequence[str], version: str, cut_offs: Sequence[Column]
) -> DataFrame:
    """Compute `latest_per_key` over the versions before each of `cut_offs` in a single shuffle.

    The added `cut_off` column is the zero-based index into `cut_offs`. A key with no version before
    a cut-off produces no row for that cut-off.
    """
    sort_key = _version_sort_key(rows, keys, version)
    latest_per_cut_off = F.array(
        *(F.max(F.when(F.col(version) < cut_off, sort_key)) for cut_off in cut_offs)
    )
    return (
        rows.groupBy(*keys)
        .agg(latest_per_cut_off.alias("_per_cut_off"))
        .select(*keys, F.posexplode("_per_cut_off").alias("cut_off", "_latest"))
        .filter("_latest IS NOT NULL")
        .select("cut_off", *keys, "_latest.*")
    )


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, sorted by `order_by`, with a one-based `position`.

    Spark applies the limit in each task before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", row_number).filter(F.col("position") <= n)


def get_top_n_rows(rows: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the global top `n` rows with their `position`; only these rows reach the final task."""
    top_df = (
        rows.orderBy(*order_by).limit(n).withColumn("_task", F.spark_partition_id())
    )
    return get_top_n_per_key(top_df, ["_task"], order_by, n).drop("_task")


def _version_sort_key(rows: DataFrame, keys: Sequence[str], version: str) -> Column:
    """Build a sortable struct of all non-key columns, with the version first."""
    columns = dict.fromkeys([version, *rows.columns])
    return F.struct(*(name for name in columns if name not in keys))
