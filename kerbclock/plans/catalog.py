"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbclock.plans import (
    buses,
    feed_health,
    matching,
    polling,
    predictions,
    raw_files,
    replays,
    reports,
    routes,
    timetable,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    polling,
    raw_files,
    matching,
    reports,
    routes,
    timetable,
    buses,
    feed_health,
    replays,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
