"""Run small queries concurrently, since each is dominated by planning and leaves cores idle."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from kerbclock.plans.catalog import QUERIES
from tests.support.comparison import Result

_NUM_THREADS = 5


def run_queries_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the queries for the module's selected tests and yield their futures to a fixture."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name: str) -> Result:
        return Result.of(QUERIES[name](spark.newSession(), data_dir))

    pool = ThreadPoolExecutor(_NUM_THREADS)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)
