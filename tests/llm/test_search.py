"""Tests that M-tree search is exact and prunes effectively on clustered vectors."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_multiset
from tillhouse.llm.mtree import MTree
from tillhouse.llm.search import build_index, quantize, search_top_k
from tillhouse.storage.scratch import materialize

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 1000, (40, 8))
    return (
        centroids[rng.integers(40, size=count)] + rng.normal(0, 10, (count, 8))
    ).astype(np.int64)


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(3000),
        np.random.default_rng(2).integers(-2, 3, (1500, 3)),
        np.ones((700, 4), np.int64) * 10**8,
    ],
    ids=["clustered", "many ties", "all copies"],
)
def test_mtree_search_matches_linear_scan(vectors):
    ids = np.random.default_rng(3).permutation(len(vectors))
    tree = MTree.build(ids, vectors, page_size=16)
    assert max(len(page.targets) for page in tree.pages) <= 16
    for query in [*vectors[:30], -vectors[0], 0 * vectors[0]]:
        result = tree.search(query, 10)
        assert (
            list(zip(-result.scores, result.ids))
            == sorted(zip(-(vectors @ query), ids))[:10]
        )


def test_stored_distances_prune_most_computations():
    vectors = make_clustered_vectors(20_000)
    tree = MTree.build(np.arange(len(vectors)), vectors, page_size=64)
    assert np.mean(
        [tree.search(query, 10).computed for query in vectors[:50]]
    ) < 0.1 * len(vectors)


def test_raises_when_scores_could_overflow():
    vectors = np.full((3, 2), 2**40)
    with pytest.raises(OverflowError):
        MTree.build(np.arange(3), vectors, page_size=4).search(vectors[0], 1)


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(4).integers(-3, 4, (300, 4)).tolist(), -20)
    )
    valid_vectors |= {500: [], 501: [9], 502: [1, 1, 1, 1, 50], 503: [0, 0, 0, 0, 7]}
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (501, [-9]),
        (None, [9, 9, 9, 9]),
        (600, None),
        (601, [9, None]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS part"
    )
    index_df = materialize(build_index(vectors_df, page_size=4, task_components=150))
    result_df = search_top_k(
        index_df,
        vectors_df.filter("vec_id % 10 = 0 OR vec_id >= 500"),
        5,
        task_components=80,
    )

    expected = Counter()
    for query_id in (key for key in valid_vectors if key % 10 == 0 or key >= 500):
        scores = (
            (
                sum(x * y for x, y in zip(valid_vectors[query_id], valid_vectors[key])),
                key,
            )
            for key in valid_vectors
            if key != query_id
        )
        top_k = sorted(scores, key=lambda match: (-match[0], match[1]))[:5]
        expected.update(
            (query_id, rank, key, score) for rank, (score, key) in enumerate(top_k, 1)
        )
    assert to_multiset(result_df) == expected


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [2]), (2, [-3])], [(1, 1, 2, -6), (2, 1, 1, -6)])],
)
def test_search_with_fewer_than_k_vectors(spark, rows, expected):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert to_multiset(
        search_top_k(materialize(build_index(vectors_df)), vectors_df, 10)
    ) == Counter(expected)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        [0.5, -0.0001],
        [float("nan")],
        [1.0, float("inf")],
        [1.0, None],
        [1e30],
        None,
    ]
    result_df = spark.createDataFrame(zip(rows), "embedding array<float>").select(
        quantize(F.col("embedding"))
    )
    assert [vector for (vector,) in result_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        None,
    ]
