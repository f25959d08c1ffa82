"""Tests that jobs, streams and models complete successfully on empty input."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from kerbclock.plans.catalog import QUERIES
from tests.support.concurrent import run_queries_concurrently


@pytest.fixture(scope="module")
def results(request, spark, no_data) -> Iterator[dict[str, Future]]:
    yield from run_queries_concurrently(request, spark, no_data)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, name):
    result = results[name].result()
    assert result.columns and not result.rows
