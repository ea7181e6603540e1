"""Tests that queries match their reference SQL and handle empty tables, and that native queries run entirely in the JVM."""

import pytest

from tests.comparison import assert_same_table, connect_duckdb, get_physical_plan
from tillhouse.llm import expected_sql, queries

EXPECTED_SQL = {
    queries.nearest_embeddings: expected_sql.NEAREST_EMBEDDINGS,
    queries.chat_perspectives: expected_sql.CHAT_PERSPECTIVES,
    queries.archived_pages: expected_sql.ARCHIVED_PAGES,
    queries.url_verdicts: expected_sql.URL_VERDICTS,
}
NATIVE_QUERIES = (
    queries.chat_perspectives,
    queries.document_quality,
    queries.document_licenses,
    queries.url_verdicts,
)
OTHER_QUERIES = (
    queries.simhash_groups,
    queries.source_mix,
    queries.document_toxicity,
    queries.sampled_pieces,
)


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, sample_folder, query):
    expected = connect_duckdb(sample_folder).sql(EXPECTED_SQL[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, sample_folder).toArrow(), expected)


@pytest.mark.parametrize(
    "query", dict.fromkeys([*EXPECTED_SQL, *NATIVE_QUERIES, *OTHER_QUERIES])
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_execution_and_cross_joins(
    spark, sample_folder, query
):
    plan = get_physical_plan(query(spark, sample_folder))
    assert not any(
        node in plan
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
