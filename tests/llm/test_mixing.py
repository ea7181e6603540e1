"""Tests that source mixing is deterministic and meets per-shard targets in whole blocks."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import to_multiset, collect_as_map
from tillhouse.llm import mixing
from tillhouse.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from tillhouse.llm.mixing import MixPlan, MixConfig

WEIGHTS = {"web": 1, "books": 2, "code": 3, None: 2}
MIX_CONFIG = MixConfig(block_words=10, min_blocks=1, shard_blocks=100)


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6),
    st.integers(0, 120),
)
def test_apportionment_matches_sequential_seat_allocation(parties, seats):
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party, (votes, limit) in enumerate(parties)
            if votes and allocated[party] < limit
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: Fraction(
                        parties[party][0], 2 * allocated[party] + 1
                    ),
                )
            ] += 1
    assert (
        apportion_sainte_lague(
            [votes for votes, _ in parties], seats, [limit for _, limit in parties]
        )
        == allocated
    )


def test_redistributes_excess_over_cap():
    assert allocate_capped_shares(100, [1, 1, 2, 0], [1000, 30, 10, 50]) == [
        60,
        30,
        10,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [5, 0]) == [5, 0]


@pytest.fixture(scope="module")
def docs(spark):
    sizes_by_source = {
        "web": [7, 33, 120] * 60,
        "books": [400] * 10,
        "code": [11] * 9,
        None: [50] * 70,
        "unweighted": [30],
    }
    source_size_pairs = (
        (source, size) for source in sizes_by_source for size in sizes_by_source[source]
    )
    rows = [
        (doc_id, source, "word " * size)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    rows += [
        rows[0],
        (-1, "web", None),
        (-2, "books", ""),
        (None, "code", "no id"),
        (-3, "silent", None),
    ]
    return spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).selectExpr("*", "1 size", "2 key")


def test_sources_meet_targets_within_epoch_limits(docs):
    summary = MixPlan(docs, WEIGHTS, MIX_CONFIG).summary().collect()
    total_words = 9600 + 4000 + 101 + 3500 + 30
    words_per_weight = (total_words - 303) / 5
    targets = {
        "web": words_per_weight,
        "books": 2 * words_per_weight,
        "code": 303,
        None: 2 * words_per_weight,
        "unweighted": 0,
        "silent": 0,
    }
    assert len(summary) == docs.count() - 1
    assert {row.source: row.target for row in summary} == pytest.approx(targets)
    for source, target in targets.items():
        rows = [row for row in summary if row.source == source]
        assert abs(sum(row.taken for row in rows) - target) <= MIX_CONFIG.block_words
        assert sum(row.taken != row.copies * row.size for row in rows) <= 1
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_shards_are_full_and_match_overall_source_proportions(docs):
    plan = MixPlan(docs, WEIGHTS, MIX_CONFIG)
    quotas = {(row.shard, row.source): row.quota for row in plan.quotas.collect()}
    blocks = plan.spans.groupBy("shard", "source", "block").sum("word_count").collect()
    assert Counter((shard, source) for shard, source, *_ in blocks) == quotas
    assert [
        source
        for _, source, _, word_count in blocks
        if word_count != MIX_CONFIG.block_words
    ] in ([], ["code"])
    for shard in range(max(shard for shard, _ in quotas)):
        assert sum(quotas.get((shard, source), 0) for source in WEIGHTS) == 100
        assert abs(quotas[shard, "books"] - 39.3) < 2


def test_mix_depends_on_seed_but_not_partitioning(docs):
    plan = MixPlan(docs, WEIGHTS, MIX_CONFIG)
    mixed_df = plan.documents()
    assert mixed_df.columns == docs.columns
    copy_counts = collect_as_map(
        plan.summary().filter("copies > 0"), "doc_id", "copies"
    )
    assert to_multiset(mixed_df, "doc_id") == {
        (doc_id,): count for doc_id, count in copy_counts.items()
    }
    assert to_multiset(
        MixPlan(docs.repartition(3), WEIGHTS, MIX_CONFIG).spans
    ) == to_multiset(plan.spans)
    assert to_multiset(
        MixPlan(docs, WEIGHTS, MixConfig(seed=1)).documents(), "doc_id"
    ) != to_multiset(mixed_df, "doc_id")


@pytest.mark.parametrize("size", [2, 103])
def test_last_block_of_exhausted_source_is_truncated_at_epoch_limit(spark, size):
    rows = [(1, "code", "word " * size), (2, "web", "word " * 1000)]
    plan = MixPlan(
        spark.createDataFrame(rows, "doc_id long, source string, text string"),
        WEIGHTS,
        MIX_CONFIG,
    )
    assert to_multiset(plan.summary().filter("source = 'code'"), "taken", "copies") == {
        (3 * size, 3): 1
    }


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        MixPlan(docs, WEIGHTS)
