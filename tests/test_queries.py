"""Test each named query against its reference SQL on generated, edge-case and empty tables."""

import os

import pytest

from tests.samples import make_fuzzed_tables
from tests.support import (
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    settings,
    run_checks_concurrently,
    write_data_dir,
)


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir, empty_dir, tmp_path_factory):
    """Run the checks in a session time zone far from UTC, since no result may depend on it."""
    data_dirs = {
        "odd": odd_dir,
        "empty": empty_dir,
        "scrambled": write_data_dir(
            tmp_path_factory.mktemp("scrambled"), **make_fuzzed_tables()
        ),
    }

    def check_query(name, data_set):
        data_dir = data_dirs.get(data_set) or os.path.join(
            os.environ["TEST_DATA_DIR"], "sf0.001"
        )
        result = QUERIES[name](spark, data_dir)
        if name in SQL_STATEMENTS:
            assert_matches_sql(result, SQL_STATEMENTS[name], data_dir)
        else:
            assert result.isEmpty()
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [
            node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
        ]

    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("data_set", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, checks, name, data_set):
    checks[request.node.name].result()


@pytest.mark.parametrize("data_set", ["scrambled"])
@pytest.mark.parametrize(
    "name",
    [name for name, statement in SQL_STATEMENTS.items() if "_lines" in statement],
)
def test_text_query_matches_reference_sql_on_fuzzed_lines(
    request, checks, name, data_set
):
    checks[request.node.name].result()


@pytest.mark.parametrize("data_set", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    request, checks, name, data_set
):
    checks[request.node.name].result()
