"""Test that every query with reference SQL matches DuckDB on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quarterbook.expected import list_reference_queries
from quarterbook.queries import all_queries
from tests.awkward import write_edge_case_inputs
from tests.builders import write_inputs
from tests.compare import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def data_dirs(spark, sample_data, tmp_path_factory):
    return {
        "sample": sample_data,
        "awkward": write_edge_case_inputs(tmp_path_factory.mktemp("awkward")),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Submit the selected comparisons to a thread pool up front, since one small query cannot saturate the cores."""

    def run_comparison(data, name):
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dirs[data]), name, data_dirs[data]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_reference_queries())))
def test_query_without_reference_sql_returns_no_rows_for_empty_inputs(
    spark, data_dirs, name
):
    assert QUERIES[name](spark, data_dirs["empty"]).collect() == []


@pytest.mark.parametrize("name", list_reference_queries())
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
