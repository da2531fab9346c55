"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tonewire.plans.expected_sql import load_expected_sql, list_queries_with_sql
from tonewire.plans.registry import discover_queries


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, empty_dir):
    """Yield a future per selected test. Comparisons run concurrently, as each uses few cores."""
    dataset_dirs = {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}

    def compare_with_sql(name, tables):
        result_df = discover_queries()[name](spark, dataset_dirs[tables])
        assert_matches_sql(result_df, dataset_dirs[tables], load_expected_sql(name))

    pool = ThreadPoolExecutor(6)
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    yield {
        test: pool.submit(compare_with_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
