"""Tests for each pipeline stage, using sample documents with edge-case rows and conflicting column names."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run_pipeline
from tests.llm.texts import DOCUMENTS_SCHEMA, words_of
from tillhouse.llm.queries import read_table
from tillhouse.storage.scratch import materialize

CONFLICTING_COLUMNS = (
    "row",
    "key",
    "kept",
    "score",
    "size",
    "copies",
    "fingerprint",
    "label",
    "piece_ids",
    "`a.b`",
)


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    """Collect the input rows and each stage's output rows, keyed by stage name."""
    sample_df = read_table(spark, sample_folder, "documents").drop("n_chars")
    edge_case_df = spark.createDataFrame(
        [(None, None, None, None), (-1, "", "en", "src0"), (-2, " \n", None, None)],
        DOCUMENTS_SCHEMA,
    )
    null_metadata_df = sample_df.filter("doc_id < 10").selectExpr(
        "NULL", "text", "NULL", "NULL"
    )
    docs = (
        sample_df.union(edge_case_df)
        .union(null_metadata_df)
        .union(sample_df.filter("doc_id BETWEEN 10 AND 30"))
    )
    docs = docs.selectExpr("*", *(f"7 AS {name}" for name in CONFLICTING_COLUMNS))
    rows_by_stage = {"input": docs.collect()}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sample_folder))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_filters_drop_some_rows_and_leave_the_rest_unchanged(results):
    counts = [
        Counter(results[name])
        for name in ("input", "toxicity", "quality", "near_duplicates")
    ]
    for before, after in zip(counts, counts[1:]):
        assert after < before and after.total() > 0.75 * before.total()
    assert {tuple(rows[0].asDict()) for rows in list(results.values())[:-1]} == {
        tuple(results["input"][0].asDict())
    }


def test_drops_toxic_documents_and_keeps_non_toxic(spark, sample_folder, results):
    retained_ids = {row.doc_id for row in results["toxicity"]}
    confusion_matrix = Counter(
        (row.toxic, row.doc_id in retained_ids)
        for row in read_table(spark, sample_folder, "labels").collect()
    )
    assert (
        confusion_matrix[1, True] < 0.2 * confusion_matrix[1, False]
        and confusion_matrix[0, False] < 0.02 * confusion_matrix[0, True]
    )


def test_removes_short_texts_and_duplicates(results):
    assert min(len(words_of(row.text)) for row in results["quality"]) >= 20
    assert max(Counter(row.text for row in results["near_duplicates"]).values()) == 1


def test_mixing_resamples_documents_and_preserves_word_count(results):
    copy_counts = Counter(results["mixing"])
    assert set(copy_counts) < set(results["near_duplicates"]) and set(
        copy_counts.values()
    ) == {1, 2, 3}
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in results[name])
        for name in ("near_duplicates", "mixing")
    )
    assert words_after == pytest.approx(words_before, rel=0.05)


def test_encodes_every_mixed_row_losslessly(results):
    assert Counter(row.doc_id for row in results["encoding"]) == Counter(
        row.doc_id for row in results["mixing"]
    )
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids) > 0
        for row in results["encoding"]
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    encoded_df = run_pipeline(spark, empty_corpus)
    assert encoded_df.collect() == [] and "piece_ids" in encoded_df.columns
