"""Test that queries match their reference SQL and handle edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ratingloom.llm import queries, queries_sql
from tests.helpers import assert_same_rows
from tests.llm.helpers import read_column_by_id, run_sql

SQL_BY_QUERY = {
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.minhash_components: queries_sql.MINHASH_COMPONENTS,
    queries.hard_negatives: queries_sql.HARD_NEGATIVES,
}
TABLE_BY_QUERY = {
    queries.mixing_rates: "documents",
    queries.packed_pieces: "documents",
    queries.page_languages: "pages",
    queries.toxicity_scores: "documents",
    queries.personal_data_spans: "documents",
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark.newSession(), data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(8), {}
    for item in request.session.items:
        if item.module is request.module:
            query, folder = (item.callspec.params[name] for name in ("query", "folder"))
            futures[query, folder] = pool.submit(
                run_query, query, request.getfixturevalue(folder)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, results, query, folder):
    actual = results[query, folder].result()
    expected = run_sql(request.getfixturevalue(folder), SQL_BY_QUERY[query])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("query", TABLE_BY_QUERY)
def test_query_returns_every_input_id(request, results, query, folder):
    actual = results[query, folder].result()
    ids = read_column_by_id(
        request.getfixturevalue(folder), TABLE_BY_QUERY[query], actual.column_names[0]
    )
    assert set(actual[0].to_pylist()) == set(ids)
