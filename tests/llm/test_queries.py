"""Built-in queries match their SQL definitions and handle nulls and empty tables."""

import pytest

from hearthwatt.llm import queries
from hearthwatt.registry import get_query_sql, discover_queries
from tests.compare import collect_rows, compare_concurrently

QUERIES = discover_queries(queries)
QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_query_sql(query)
]


@pytest.fixture(scope="module")
def comparisons(request):
    yield from compare_concurrently(request, QUERIES)


@pytest.mark.parametrize("data", ["sample", "holey_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_its_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_DEFINITIONS]
)
def test_query_returns_result_for_every_input_row(
    spark, holey_corpus, empty_corpus, name
):
    assert {row[0] for row in collect_rows(QUERIES[name](spark, holey_corpus))} >= set(
        range(250)
    )
    assert collect_rows(QUERIES[name](spark, empty_corpus)) == []
