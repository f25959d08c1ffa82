"""Tests that catalog queries avoid Cartesian products, nested loop joins and row-wise UDFs."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from kerbclock.plans.catalog import QUERIES
from tests.support.concurrent import run_queries_concurrently


@pytest.fixture(scope="module")
def results(request, spark, odd_data) -> Iterator[dict[str, Future]]:
    yield from run_queries_concurrently(request, spark, odd_data)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(results, name):
    plan = results[name].result().plan
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
