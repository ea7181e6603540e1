"""Helpers to preserve input columns through an operator and to drop or replicate rows based on its output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import broadcast_if_small


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into the struct `row` and add `working_cols` beside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unpack_columns(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the struct `row` and append `result_cols`, which replace any columns of the same name."""
    passthrough_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite key of `id` and content `digest` that distinguishes documents with duplicate or null ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("digest")
    )


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Return the requested number of copies of each document in `docs`.

    `copy_counts` has one row per `key`, with its input row count (`repeats`) and target row count
    (`copies`). Only keys where either count differs from 1 are joined, so the texts are not shuffled
    as long as those keys are few enough to broadcast.
    """
    overrides = broadcast_if_small(
        copy_counts.filter("repeats != 1 OR copies != 1").select(
            "key", "repeats", "copies"
        )
    )
    packed = pack_columns(docs, key=key)
    unique_docs = packed.join(overrides, "key", "left").filter(
        "coalesce(repeats, 1) = 1"
    )
    duplicate_keys = overrides.filter("repeats > 1")
    if not duplicate_keys.isEmpty():
        unique_docs = unique_docs.unionByName(
            packed.join(duplicate_keys, "key").dropDuplicates(["key"])
        )
    return unpack_columns(
        unique_docs.selectExpr(
            "explode(array_repeat(row, int(coalesce(copies, 1)))) AS row"
        )
    )
