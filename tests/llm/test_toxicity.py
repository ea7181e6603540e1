"""Tests for Kneser-Ney probabilities and toxicity detection on held-out texts. The toxic terms are synthetic."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.comparison import to_multiset, collect_as_map
from tests.llm.texts import make_text
from tillhouse.llm.kneser_ney import (
    SYMBOL_BITS,
    join_log_probabilities,
    load_models,
    build_ngram_table,
    trigrams,
)
from tillhouse.llm.queries import document_toxicity, read_table
from tillhouse.llm.toxicity import ToxicityConfig, score_toxicity, train_toxicity
from tillhouse.storage.scratch import materialize

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def pack_ngram(ngram):
    return sum(
        symbol << SYMBOL_BITS * offset for offset, symbol in enumerate(reversed(ngram))
    )


def count_continuations(counts):
    return Counter(ngram[1:] for ngram in counts)


def compute_expected_probability(ngram, counts, unigram_counts):
    lower_order_prob = (
        compute_expected_probability(
            ngram[1:], count_continuations(counts), unigram_counts
        )
        if ngram[1:]
        else unigram_counts[ngram] / unigram_counts.total()
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    return (
        (max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_in_memory_and_joined_probabilities_match_reference_and_sum_to_one(spark):
    rng = Random(1)
    class_counts = [
        Counter(tuple(rng.choices(range(1, upper_bound), k=3)) for _ in range(40))
        for upper_bound in (4, 6)
    ]
    rows = [
        (label, pack_ngram(ngram), count)
        for label, counts in enumerate(class_counts)
        for ngram, count in counts.items()
    ]
    ngrams_df = materialize(
        build_ngram_table(
            spark.createDataFrame(rows, "label long, gram long, count long"), 0.75
        )
    )
    unigram_counts = sum(
        (count_continuations(count_continuations(counts)) for counts in class_counts),
        Counter(zip(range(1, 7))),
    )
    ngrams = list(product(range(7), range(7), range(1, 7)))
    codes = [pack_ngram(ngram) for ngram in ngrams]
    joined = join_log_probabilities(
        spark.createDataFrame(zip(codes), "gram long"), ngrams_df, 2, 6
    ).collect()
    joined = {(row.label, row.gram): row.log_probability for row in joined}
    for label, (model, counts) in enumerate(
        zip(load_models(ngrams_df, 2, 6), class_counts)
    ):
        for actual in np.exp(
            [
                model.log_probabilities(np.array(codes)),
                [joined[label, code] for code in codes],
            ]
        ):
            assert actual.reshape(-1, 6).sum(axis=1) == pytest.approx(1)
            assert actual == pytest.approx(
                [
                    compute_expected_probability(ngram, counts, unigram_counts)
                    for ngram in ngrams
                ]
            )


def test_trigrams_do_not_cross_document_boundaries():
    actual = trigrams(np.array([1, 2, 3, 4, 5]), np.array([0, 3, 0, 2]))
    assert actual.tolist() == [
        pack_ngram(ngram)
        for ngram in [(0, 0, 1), (0, 1, 2), (1, 2, 3), (0, 0, 4), (0, 4, 5)]
    ]


def make_toxic_text(seed, length, suffixes=("", "s", "ish", "ing")):
    words = make_text(seed, length).split()
    rng = Random(seed)
    for position in rng.sample(range(length), max(2, length // 30)):
        words[position] = rng.choice(["blorg", "snarf"]) + rng.choice(suffixes)
    return " ".join(words)


def test_model_is_robust_to_near_duplicates_and_noisy_labels(spark):
    def make_near_duplicate(seed):
        words = f"{make_toxic_text(0, 90)} gardening".split()
        words[seed % 90] = make_text(seed, 1)
        return " ".join(words)

    rows = [(seed, make_toxic_text(seed, 60 + 3 * seed), 1) for seed in range(40)]
    rows += [(seed, make_text(seed, 60 + seed % 120), 0) for seed in range(40, 700)]
    rows += [(seed, make_near_duplicate(seed), 1) for seed in range(2000, 3000)]
    rows += [
        (900, None, 1),
        (901, "", 0),
        (902, make_toxic_text(902, 90), None),
        (None, make_text(1, 9), 1),
        (1, make_toxic_text(1, 90), 0),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, toxic int"
    ).selectExpr("*", "1 AS label", "2 AS id")
    model = train_toxicity(docs_df, docs_df)

    toxic = [
        make_toxic_text(1000, 60),
        make_toxic_text(1001, 60, ["est"]).upper(),
        make_toxic_text(1002, 300_000),
    ]
    clean = [
        None,
        "",
        "!!!",
        "gardening",
        make_text(1003, 5),
        f"{make_text(1004, 5000)} blorg",
    ]
    held_out_df = spark.createDataFrame(enumerate(toxic + clean), TEXTS)
    scores = collect_as_map(score_toxicity(held_out_df, model), "doc_id", "score")
    assert all(0 <= score <= 1 for score in scores.values())
    assert [doc_id for doc_id, score in sorted(scores.items()) if score >= 0.3] == [
        0,
        1,
        2,
    ]


def test_scores_are_unchanged_when_model_exceeds_memory_limit(spark):
    rows = [(seed, make_toxic_text(seed, 60 + 3 * seed), 1) for seed in range(40)]
    rows += [(seed, make_text(seed, seed), 0) for seed in range(40, 200)]
    rows += [
        (200, None, None),
        (201, "!", None),
        (202, make_toxic_text(202, 300_000), None),
        (203, rows[0][1], None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = [
        train_toxicity(docs_df, docs_df, config)
        for config in (ToxicityConfig(), ToxicityConfig(ngrams_in_memory=5))
    ]
    assert [model.loaded is None for model in models] == [False, True]
    in_memory_scores, joined_scores = (
        sorted(score_toxicity(docs_df, model).select("doc_id", "score").collect())
        for model in models
    )
    assert np.array(joined_scores) == pytest.approx(
        np.array(in_memory_scores), rel=1e-9
    )


def test_large_vocabulary_assigns_symbols_to_all_marked_terms(spark):
    rows = [(0, "calm", 0), (1, " ".join(f"w{i}" for i in range(110_000)), 1)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(
        docs_df, docs_df, ToxicityConfig(stem_chars=9, min_significance=0)
    )
    assert len(model.vocabulary.marked) == 110_000


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs_df = spark.createDataFrame([(1, "some words"), (2, None)], TEXTS)
    model = train_toxicity(docs_df, spark.createDataFrame([(1, 0)], LABELS))
    assert to_multiset(score_toxicity(docs_df, model).select("score")) == {(0.0,): 2}


def test_held_out_accuracy(spark, large_folder):
    scored_df = document_toxicity(spark, large_folder).join(
        read_table(spark, large_folder, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(scored_df.filter("held_out"), "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
