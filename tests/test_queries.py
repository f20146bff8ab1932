"""Check each built-in query against its reference SQL on typical, edge-case and empty tables."""

import re
from itertools import product
from pathlib import Path

import pytest

from kithgraph.plans.catalog import get_all_queries, get_query_sql
from tests.support import assert_same_table, run_sql, get_selected_params, started

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
SETUPS = ["supplied", "dirty", "odd", "cramped", "empty"]
ORDERED_QUERIES = ["sort_report_by_key", "top_k_pairs", "top_k_users"]
DOCUMENTATION = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()

# Expected results for queries that return rows even when the input is empty.
EMPTY_INPUT_RESULTS = {
    "approx_triangle_count": [(0, 0)],
    "approx_distance_distribution": [(hops, 0) for hops in range(1, 7)],
}


@pytest.fixture(scope="module")
def setups(spark, cramped, small_dir, dirty_dir, odd_dir, empty_dir):
    return {
        "supplied": (spark, small_dir),
        "dirty": (spark, dirty_dir),
        "odd": (spark, odd_dir),
        "cramped": (cramped, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def answers(request, setups):
    def run_query(case):
        setup, name = case
        session, data_dir = setups[setup]
        return data_dir and QUERIES[name](session, data_dir).toArrow()

    with started(get_selected_params(request, "case"), run_query) as futures:
        yield futures


@pytest.mark.parametrize("case", list(product(SETUPS, WITH_SQL)), ids="-".join)
def test_query_matches_its_sql(answers, setups, case):
    setup, name = case
    _, data_dir = setups[setup]
    if data_dir is None:
        pytest.skip("these tables were not supplied")
    expected = run_sql(get_query_sql(QUERIES[name]), data_dir)
    assert_same_table(answers[case].result(), expected)
    if setup == "odd":
        assert (
            expected.num_rows
        ), "the odd tables should give every query something to find"


@pytest.mark.parametrize(
    "case", list(product(["supplied", "cramped"], ORDERED_QUERIES)), ids="-".join
)
def test_sorted_query_matches_sql_row_order(answers, setups, case):
    setup, name = case
    expected = run_sql(get_query_sql(QUERIES[name]), setups[setup][1])
    assert answers[case].result().to_pylist() == expected.to_pylist()


@pytest.mark.parametrize(
    "case", [("empty", name) for name in WITHOUT_SQL], ids="-".join
)
def test_query_without_sql_handles_empty_tables(answers, case):
    rows = [tuple(row.values()) for row in answers[case].result().to_pylist()]
    assert sorted(rows) == EMPTY_INPUT_RESULTS.get(case[1], [])


@pytest.mark.parametrize("case", [("empty", name) for name in QUERIES], ids="-".join)
def test_query_docstring_and_columns_match_documentation(answers, case):
    _, name = case
    columns = ", ".join(answers[case].result().column_names)
    assert f"| `{name}` | {QUERIES[name].__doc__} | {columns} |" in DOCUMENTATION


def test_only_existing_queries_are_documented():
    assert re.findall(r"^\| `(\w+)`", DOCUMENTATION, re.MULTILINE) == list(QUERIES)


def test_every_query_has_single_line_docstring():
    assert [
        name for name, query in QUERIES.items() if "\n" in (query.__doc__ or "\n")
    ] == []
