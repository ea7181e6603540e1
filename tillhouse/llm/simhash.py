"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Texts that share most of their shingles get fingerprints with a small Hamming distance (Charikar, 2002).
If the bits are split into more blocks than the maximum distance, two close fingerprints match on whole
blocks, so an equi-join on those blocks finds every close pair (Manku, Jain and Das Sarma, 2007).
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import replicate_documents, document_key
from tillhouse.operators.components import connected_components
from tillhouse.operators.stack import union_all
from tillhouse.storage.scratch import ScratchSpace, materialize

SHINGLE_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Exact duplicates
    share one fingerprint, which is searched only once. Null and empty texts have fingerprint zero
    and so form a group. Duplicate rows are preserved. A row with a null id is matched like any
    other, but `component_id` is null only if every id in the group is null.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            simhash_fingerprint(F.col(text_col), shingle_words),
        )
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_fingerprints = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
        )
        components = connected_components(
            find_near_duplicate_pairs(distinct_fingerprints, max_distance, scratch)
        )
        members = scratch.materialize(
            components.withColumnRenamed("node", "fingerprint").join(
                distinct_fingerprints, "fingerprint"
            )
        )
        canonical_ids = scratch.materialize(
            members.groupBy("component").agg(F.min("least_id").alias("leader"))
        )
        member_labels = members.join(canonical_ids, "component").select(
            "fingerprint", "leader"
        )
        labels = distinct_fingerprints.join(member_labels, "fingerprint", "left")
        labels = materialize(
            labels.selectExpr(
                "fingerprint", "coalesce(leader, least_id) AS component_id"
            )
        )
    return fingerprints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the minimum id, nulls first."""
    key = document_key(id_col, text_col)
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    groups = find_near_duplicate_groups(
        keyed, "key", "text", shingle_words, max_distance
    )
    copy_counts = groups.groupBy("key").agg(
        F.count("*").alias("repeats"), F.expr("max(int(key = component_id)) copies")
    )
    return replicate_documents(docs, key, copy_counts)


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary")).alias("fingerprint")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    bucket_limit: int = 64,
) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    A bucket holds the fingerprints that match on the bits of one mask. Only buckets with at most
    `bucket_limit` members are self-joined. Oversized buckets are split again on blocks of their
    unmasked bits. This loses no pairs and always terminates, since a bucket with f unmasked bits
    has at most 2^f members.
    """
    bucket_limit = max(bucket_limit, 2**max_distance)
    oversized, masks = fingerprints.selectExpr("fingerprint", "0L AS mask"), [0]
    pairs = []
    while masks:
        map_entries = (
            f"{mask}L, array({', '.join(f'{refined_mask}L' for refined_mask in _refine_mask(mask, max_distance))})"
            for mask in masks
        )
        members = oversized.selectExpr(
            "fingerprint", f"explode(map({', '.join(map_entries)})[mask]) AS finer"
        )
        members = members.selectExpr(
            "finer AS mask", "fingerprint & finer AS bits", "fingerprint"
        )
        if len(masks) > 1:
            # Deduplicate, since different masks can be refined into the same mask.
            members = members.distinct()
        bucket_sizes = scratch.materialize(
            members.groupBy("mask", "bits")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = scratch.materialize(
            members.join(bucket_sizes, ["mask", "bits"]).hint("rebalance")
        )
        pairs.append(
            _verify_candidate_pairs(
                candidates.filter(F.col("size") <= bucket_limit), max_distance
            )
        )
        oversized = candidates.filter(F.col("size") > bucket_limit)
        # Safe to collect: the number of masks is bounded by the block layout, not the data size.
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
    return union_all(pairs).distinct()


def _verify_candidate_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        candidates.select("mask", "bits", F.col("fingerprint").alias(side))
        for side in "ab"
    )
    return (
        left.join(right, ["mask", "bits"])
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of `mask` such that near duplicates matching on `mask` match on at least one of them.

    Each adds three of the `max_distance + 3` blocks of unmasked bits. At distance 2 the first ten masks
    thus have about 38 bits, enough to keep random collisions rare among tens of billions of texts.
    """
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = min(max_distance + 3, len(unmasked_bits))
    blocks = [sum(unmasked_bits[offset::n_blocks]) for offset in range(n_blocks)]
    unsigned_masks = (
        mask % 2**64 + sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    )
    return [value - 2**64 * (value >> 63) for value in unsigned_masks]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
