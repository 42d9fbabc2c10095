"""Check that every query returns the expected row count for empty, null and duplicate input."""

import pytest

from tests.llm.support import (
    create_documents_df,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.support import create_df, started_ahead
from tillworks.llm.__main__ import QUERIES

# Rows for the documents, labels and embeddings tables.
EDGE_CASE_TABLES = {
    "empty": ([], [], []),
    "nulls": ([(None, None)] * 3, [(None, None)] * 3, [(None, None)] * 3),
    "copies": ([(100, "a b", "aa", "s")] * 3, [(100, 1)] * 3, [(100, [1.0])] * 3),
}
# Each duplicate is a query that matches the other two. Rows with a null ID or vector are skipped.
EXPECTED_SEARCH_HITS = {"empty": 0, "nulls": 0, "copies": 6}


@pytest.fixture(scope="module")
def query_runs(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("trouble")
    for case, (docs, labels, vectors) in EDGE_CASE_TABLES.items():
        tables = {
            "documents": create_documents_df(spark, docs),
            "labels": create_df(spark, labels, "doc_id long, toxic int"),
            "embeddings": create_embeddings_df(spark, vectors),
        }
        for name, df in tables.items():
            with_conflicting_columns(df).write.parquet(
                f"{data_dir}/{case}/{name}.parquet"
            )

    def assert_row_count(query, case):
        expected = (
            EXPECTED_SEARCH_HITS[case]
            if query == "top_inner_products"
            else len(EDGE_CASE_TABLES[case][0])
        )
        assert len(QUERIES[query](spark, f"{data_dir}/{case}").collect()) == expected

    with started_ahead(request, assert_row_count) as futures:
        yield futures


@pytest.mark.parametrize("case", EDGE_CASE_TABLES)
@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_expected_row_count(request, query_runs, query, case):
    query_runs[request.node.name].result()
