"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.comparison import to_multiset
from tests.llm.texts import make_text, words_of
from tillhouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.storage.scratch import ScratchSpace


def compute_expected_fingerprint(text):
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in words_of(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_groups(rows):
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels):
        ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


def test_groups_match_brute_force(spark):
    words, revisions = make_text(1, 600).split(), []
    for step in range(40):
        words[step * 13] = f"edit{step}"
        revisions.append(" ".join(words))
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É a",
        "é a",
        "a\x0bb\x0cc",
        "a b c",
        "a b c",
        make_text(2, 20_000),
    ]
    rows = list(
        enumerate(
            [
                *reversed(revisions),
                *edge_cases,
                *(make_text(seed, 30) for seed in range(20)),
            ],
            -5,
        )
    )
    rows += [
        rows[3],
        (None, revisions[0]),
        (None, "all alone in its group"),
        (7, "another text under a used id"),
    ]
    expected = Counter(compute_expected_groups(rows))
    assert (
        to_multiset(
            find_near_duplicate_groups(
                spark.createDataFrame(rows, "doc_id long, text string")
            )
        )
        == expected
    )
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({group for *_, group in expected}) + 5
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, max_distance):
    rng = Random(max_distance)
    varying_bits = [0, 5, 10, 15, 20, 25, 41, 46, 51, 63]
    unsigned = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.5) for _ in range(300)
    }
    unsigned |= {rng.getrandbits(64) for _ in range(50)}
    signed = sorted(value - 2**64 * (value >> 63) for value in unsigned)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    with ScratchSpace(spark) as scratch:
        fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long")
        assert to_multiset(
            find_near_duplicate_pairs(
                fingerprints_df, max_distance, scratch, bucket_limit=16
            )
        ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = make_text(3, 400)
    text_b = make_text(4, 400)
    text_c = make_text(5, 400)
    rows = [
        (9, text_a),
        (2, text_a.upper()),
        (2, text_a.upper()),
        (5, None),
        (6, ""),
        (9, text_b),
        (None, text_c),
        (1, text_c),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'k' AS key", "1 AS row", "2 copies"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == Counter(
        (*row, "k", 1, 2)
        for row in [(2, text_a.upper()), (5, None), (9, text_b), (None, text_c)]
    )
