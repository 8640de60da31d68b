"""Tests comparing the built-in queries with DuckDB on sample, edge-case and empty tables."""

from __future__ import annotations

from functools import partial

import pytest

from recordflow.llm import queries
from recordflow.workspace import run_concurrently
from tests.llm.corpus import read_rows, run_duckdb_sql
from tests.support import assert_table_equal

STATEMENTS = {
    "common_license_names": queries.license_scan,
    "minhash_dedup": queries.minhash_dedup,
    "word_model_scores": queries.lattice_scores,
    "warc_round_trip": queries.warc_round_trip,
    "line_dedup": queries.line_dedup,
    "quality_measures": queries.quality_rules,
}
WITHOUT_SQL = (
    queries.language_id,
    queries.benchmark_decontamination,
    queries.ring_sharding,
    queries.sequence_packing,
)


@pytest.mark.parametrize("statement", STATEMENTS)
def test_query_matches_equivalent_sql(
    spark, sample_dir, odd_corpus, empty_corpus, statement
):
    def assert_matches_sql(data_dir):
        expected = run_duckdb_sql(statement, data_dir)
        result_df = STATEMENTS[statement](spark, data_dir)
        assert_table_equal(result_df.select(expected.column_names), expected)

    run_concurrently(
        spark,
        *(
            partial(assert_matches_sql, d)
            for d in (sample_dir, odd_corpus, empty_corpus)
        ),
    )


def test_queries_without_sql_return_every_document(spark, odd_corpus, empty_corpus):
    def assert_doc_ids_match(query, data_dir):
        actual_ids = {row.doc_id for row in query(spark, data_dir).collect()}
        assert actual_ids == {row["doc_id"] for row in read_rows(data_dir, "documents")}

    cases = [
        (query, data_dir)
        for query in WITHOUT_SQL
        for data_dir in (odd_corpus, empty_corpus)
    ]
    run_concurrently(spark, *(partial(assert_doc_ids_match, *case) for case in cases))
