"""Archives that store CSV files as a table, one row per record."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def data_records(archive_df: DataFrame) -> DataFrame:
    """Return all records except each file's header."""
    return archive_df.filter("record_no != 1")


def restore_files(
    archive_df: DataFrame,
    folder: str,
    partition_cols: Mapping[str, Column] | None = None,
) -> None:
    """Write each archived file as a `file_name=<name>` partition under `folder`, which must not exist.

    Records are range-partitioned, so a large file is written in parallel as consecutive part files.
    Every file gets exactly one header line, even if its header is missing from the archive.
    `partition_cols` maps additional partition columns to expressions that must be constant within each file.
    """
    partition_cols = dict(partition_cols or {})
    header_line = F.expr(r"if(record_no = 1, replace(record_text, '\n', ' '), '')")
    archive_df = archive_df.withColumns(partition_cols)
    headers_df = archive_df.groupBy(*partition_cols, "file_name").agg(
        F.max(header_line).alias("record_text")
    )
    records_df = data_records(archive_df).unionByName(
        headers_df, allowMissingColumns=True
    )
    sort_cols = [
        *partition_cols,
        "file_name",
        F.asc_nulls_first("record_no"),
        "record_id",
    ]
    # Even small files take time to open, so fix the partition count to prevent size-based coalescing.
    num_partitions = int(
        archive_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    (
        records_df.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*partition_cols, "file_name", "record_text")
        .write.partitionBy(*partition_cols, "file_name")
        .text(folder, lineSep="\n")
    )
