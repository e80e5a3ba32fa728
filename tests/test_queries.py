"""Test every built-in query on realistic, edge-case and empty exports."""

import pytest

from tests.support import assert_matches_sql, final_plan
from tillroll.queries.catalog import discover_queries
from tillroll.session import run_concurrently

QUERIES = discover_queries()

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(
    spark, name, sample_folder, awkward_folder, empty_folder
):
    def check_query(folder: str) -> None:
        result_df = QUERIES[name].run(spark, folder)
        assert_matches_sql(result_df, QUERIES[name].sql, folder)
        plan = final_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    run_concurrently(spark, check_query, [sample_folder, awkward_folder, empty_folder])


def test_every_query_has_summary():
    assert all(query.summary.endswith(".") for query in QUERIES.values())
