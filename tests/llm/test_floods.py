"""Tests that only exact and near duplicates are downweighted. All texts are synthetic."""

import pytest

from tests.llm.texts import make_text
from tillhouse.llm.floods import with_duplicate_weights


@pytest.fixture(scope="module")
def weights(spark):
    """Return weights by text kind. All kinds except "spread" are 600 bytes long; a full length band holds two texts."""
    base_text = make_text(1, 200)[:600]
    rows = [
        ("spread", make_text(seed, 900)[: int(700 * 1.03 ** (seed // 2))])
        for seed in range(100)
    ]
    rows += [("chunk", make_text(seed, 200)[:600]) for seed in range(100, 300)]
    rows += [
        ("same opening", base_text[:80] + make_text(seed, 200)[:520])
        for seed in range(300, 400)
    ]
    rows += [("copy", make_text(2, 200)[:600])] * 300
    rows += [
        ("near copy", f"{base_text[:300]}{i:03}{base_text[303:]}") for i in range(300)
    ]
    docs = spark.createDataFrame(rows, "kind string, text string").selectExpr(
        "*", "'en' lang"
    )
    weighted_rows = with_duplicate_weights(docs, "lang").collect()
    return {
        kind: [row.weight for row in weighted_rows if row.kind == kind]
        for kind in dict(rows)
    }


def test_distinct_texts_of_same_length_are_not_downweighted(weights):
    assert [weights[kind] for kind in ("spread", "chunk", "same opening")] == [
        [1] * 100,
        [1] * 200,
        [1] * 100,
    ]


@pytest.mark.parametrize("kind", ["copy", "near copy"])
def test_duplicate_group_weight_is_capped_at_three_full_bands(weights, kind):
    assert weights[kind] == pytest.approx([6 / 300] * 300)
