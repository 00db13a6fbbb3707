"""Test each query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from unittest import mock

import pytest

from blotter.expected import get_expected_sql
from blotter.registry import QUERIES
from blotter.session import checkpoint_df
from tests.support import assert_matches_sql, parametrize_datasets, physical_plan

EXPECTED_SQL = get_expected_sql()


@pytest.fixture(scope="module", autouse=True)
def every_plan_is_checked(spark):
    """Fail if a checkpointed, collected or written plan has a cross join, nested loop join or row-wise Python UDF."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            plan = physical_plan(df)
            assert not [
                node
                for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
                if node in plan
            ]
            return action(df, *args, **kwargs)

        return wrapper

    actions = {
        name: with_plan_check(getattr(df_class, name))
        for name in ("checkpoint", "collect", "count", "isEmpty")
    }
    with mock.patch.multiple(
        df_class, write=property(with_plan_check(df_class.write.fget)), **actions
    ):
        yield


@pytest.fixture(scope="module")
def run_query(spark, request):
    """Run a query on a dataset. The first call per dataset submits all selected queries concurrently to save time."""
    selected_tests = [
        item for item in request.session.items if "run_query" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)

    @cache
    def submit_queries(data):
        return {
            name: pool.submit(QUERIES[name], spark.newSession(), data)
            for name in query_names
        }

    yield lambda name, data: submit_queries(data)[name].result()
    pool.shutdown(cancel_futures=True)


@parametrize_datasets("small", "awkward")
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(run_query, data, name):
    assert_matches_sql(run_query(name, data), data, EXPECTED_SQL[name])


def test_plan_check_detects_checkpointed_cross_join(spark):
    with pytest.raises(AssertionError):
        checkpoint_df(spark.range(2).crossJoin(spark.range(2)))


@pytest.mark.parametrize(
    "name",
    [
        "report_total",
        "dashboard_rollup",
        "dashboard_for_period",
        "snapshot_column_profile",
        "full_refresh",
    ],
)
def test_fixed_rows_appear_even_for_empty_inputs(spark, empty_data, name):
    assert_matches_sql(QUERIES[name](spark, empty_data), empty_data, EXPECTED_SQL[name])


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - EXPECTED_SQL.keys() - {"approx_distinct_cases"})
)
def test_estimates_and_models_return_no_rows_for_empty_inputs(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
