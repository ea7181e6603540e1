"""Downweight heavily duplicated texts so that they do not dominate training.

Exact and near-duplicates have similar lengths, so mass duplication appears as a spike in the length
histogram. Distinct texts can also cause a spike, for example when truncated to a fixed size. Texts in
a spike are therefore compared by MinHash signature, and only similar ones count as duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import bind_once, split_words
from tillhouse.storage.scratch import ScratchSpace, broadcast_if_small

# Bucket boundaries grow by 2% each, so there are at most about 1,000 buckets.
_LENGTH_BUCKET_SQL = "floor(50 * log1p(coalesce(octet_length(text), 0)))"

_SHINGLE_WORDS = 4
_MINHASH_SIZE = 16


def with_duplicate_weights(
    df: DataFrame, group_col: str, max_spike_ratio: float = 3
) -> DataFrame:
    """Add a `weight` (default 1) that caps a `text` and its duplicates at `max_spike_ratio` times the baseline.

    The baseline is the 90th percentile of length bucket counts per `group_col`. A text has n duplicates
    if most shingles in its MinHash signature each appear in n signatures in its bucket.
    """
    bucketed = df.select(group_col, "text", F.expr(_LENGTH_BUCKET_SQL).alias("band"))
    baseline = F.expr(
        f"percentile_disc(0.9) WITHIN GROUP (ORDER BY count) OVER (PARTITION BY {group_col})"
    )
    bucket_counts = (
        bucketed.groupBy(group_col, "band")
        .count()
        .withColumn("allowed", max_spike_ratio * baseline)
    )
    with ScratchSpace(df.sparkSession) as scratch:
        spikes = scratch.lookup(
            bucket_counts.filter("count > allowed").drop("count")
        ).rows
        if spikes.isEmpty():
            return df.withColumn("weight", F.lit(1.0))
        weights = broadcast_if_small(
            _compute_duplicate_weights(
                bucketed.join(spikes, [group_col, "band"]), group_col, scratch
            )
        )
    weighted = df.withColumn("digest", F.xxhash64("text")).join(
        weights, [group_col, "digest"], "left"
    )
    return weighted.fillna(1, ["weight"]).drop("digest")


def _compute_duplicate_weights(
    candidates: DataFrame, group_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Compute a `weight` per group and text `digest` whose duplicate count exceeds its bucket's `allowed` count."""
    bucket_cols = [group_col, "band", "allowed"]
    signatures = candidates.select(
        *bucket_cols,
        F.xxhash64("text").alias("digest"),
        _minhash_signature(F.col("text")).alias("passages"),
    )
    signatures = scratch.materialize(
        signatures.groupBy(*bucket_cols, "digest", "passages").count()
    )
    shingles = signatures.select(
        *bucket_cols,
        "digest",
        "count",
        F.size("passages").alias("size"),
        F.explode("passages"),
    )
    shingles = shingles.withColumnRenamed("col", "passage")
    frequent_shingles = (
        shingles.groupBy(*bucket_cols, "passage")
        .agg(F.sum("count").alias("copies"))
        .filter("copies > allowed")
    )
    matched_shingles = shingles.join(
        scratch.lookup(frequent_shingles).rows, [*bucket_cols, "passage"]
    )
    median_weight = F.expr(
        "get(sort_array(collect_list(allowed / copies)), int(max(size) div 2)) AS weight"
    )
    return (
        matched_shingles.groupBy(group_col, "digest")
        .agg(median_weight)
        .filter("weight IS NOT NULL")
    )


def _minhash_signature(text: Column) -> Column:
    """Compute a bottom-k MinHash signature for near-duplicate detection. A short text forms a single shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    return F.slice(
        F.sort_array(F.array_distinct(bind_once(split_words(text), hash_shingles))),
        1,
        _MINHASH_SIZE,
    )
