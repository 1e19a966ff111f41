"""Test that catalog queries without reference SQL return no rows for empty input."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from shopmill.catalog import discover_queries
from shopmill.statements import has_statement

QUERIES = discover_queries()


def kind(data_type: pa.DataType) -> str:
    """Normalize a column type, ignoring engine-specific integer widths and time zone names."""
    if (
        pa.types.is_integer(data_type)
        or pa.types.is_decimal(data_type)
        and data_type.scale == 0
    ):
        return "whole number"
    if pa.types.is_list(data_type):
        return f"list of {kind(data_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Small queries underuse the cores, so run concurrently."""

    def run_query(query_name, data_dir):
        return QUERIES[query_name](spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (query_name, data_fixture): pool.submit(
            run_query, query_name, request.getfixturevalue(data_fixture)
        )
        for query_name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0
