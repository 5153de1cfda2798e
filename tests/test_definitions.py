"""Every exact query returns the same results as its SQL definition."""

import pytest

from hearthwatt.registry import QUERIES, get_query_sql
from tests.compare import assert_rows, compare_concurrently
from tests.small_tables import create_df

QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_query_sql(query)
]
# These queries branch at runtime or use sketches, so empty input is a separate test case.
EMPTY_INPUT_QUERIES = [
    *(name for name in QUERIES if name not in QUERIES_WITH_DEFINITIONS),
    "check_daily_not_empty",
    "electricity_quarantine",
    "mesh_router_load",
    "mesh_routes",
    "reboot_groups",
    "standby_power_by_home",
]


@pytest.fixture(scope="module")
def comparisons(request):
    yield from compare_concurrently(request, QUERIES)


@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_its_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "other", [[], [(1, 2.0)] * 2, [(1, 2.000001)], [(1, None)], [(2, 2.0)]]
)
def test_assert_rows_detects_mismatches(spark, other):
    with pytest.raises(AssertionError):
        assert_rows(create_df(spark, "k int, v double", [(1, 2.0)]), other)
