"""HTTP client for the feed, with requests made from the executors.

Every request, including a failed one, produces a row in the schema of the recorded input tables.
Responses are interpreted downstream. Feed responses are not reproducible, so the rows are
materialized immediately to keep a later executor loss from repeating the requests.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.clock import local_now
from kerbclock.schemas import ROUTE_PAGE_SIZE, column_names
from kerbclock.shipping import ship_library
from kerbclock.sources.scratch import materialize

# A poll makes up to 3 requests with a 30-second timeout each; a route page gets 60 seconds.
MAX_ATTEMPTS_PER_TRY = 3
ARRIVALS_TIMEOUT_SECONDS = 30
ROUTES_TIMEOUT_SECONDS = 60

FeedResponse = tuple[int | None, str | None]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> FeedResponse:
    """Return the status and body of a GET request. Both are None if there was no response."""
    try:
        with urlopen(Request(url, headers=dict(headers)), timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Feed:
    """Feed API client. ``headers`` contain the account key and are never stored or logged.

    Each core runs ``calls_per_core`` concurrent requests so an unresponsive stop can't block others.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Callable[[str, Mapping[str, str], float], FeedResponse] = http_get
    calls_per_core: int = 16

    def get(
        self, url: str, params: Mapping[str, object], timeout: float
    ) -> FeedResponse:
        """Send one GET request, appending ``params`` to any existing query string in the URL."""
        request_url = f"{url}{'&' if '?' in url else '?'}{urlencode(params)}"
        return self.transport(
            request_url, {"accept": "application/json", **self.headers}, timeout
        )


def _parse_payload(status: int | None, body: str | None) -> dict | None:
    """Return a successful response's JSON object, or None. Only used for retries and pagination."""
    if status is None or status >= 400 or body is None:
        return None
    try:
        payload = json.loads(body, parse_int=str, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return payload if isinstance(payload, dict) else None


def _flat_map_requests(
    requests: DataFrame,
    fetch: Callable[..., Iterator[tuple]],
    schema: str,
    max_workers: int,
) -> DataFrame:
    """Return the rows that ``fetch`` yields for each request, using a thread pool per core."""
    ship_library(requests.sparkSession)
    columns = column_names(schema)

    def fetch_rows(request: tuple) -> pd.DataFrame:
        return pd.DataFrame(list(fetch(*request)), columns=columns, dtype=object)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers) as pool:
            for batch in batches:
                yield from pool.map(fetch_rows, batch.itertuples(index=False))

    cores = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(cores, *requests.columns).mapInPandas(
        fetch_partition, schema
    )


def fetch_arrivals(
    runs: DataFrame, url: str, feed: Feed, task_try: int = 1
) -> DataFrame:
    """Fetch arrivals for each run's stop, retrying on failure, and return one row per attempt."""

    def fetch_with_retries(run_id: int, stop_code: str) -> Iterator[tuple]:
        for attempt_no in range(1, MAX_ATTEMPTS_PER_TRY + 1):
            requested_at = local_now().isoformat()
            response = feed.get(
                url, {"BusStopCode": stop_code}, ARRIVALS_TIMEOUT_SECONDS
            )
            yield run_id, attempt_no, requested_at, local_now().isoformat(), *response
            if _parse_payload(*response) is not None:
                return

    attempts = _flat_map_requests(
        runs.select("run_id", "bus_stop_code"),
        fetch_with_retries,
        "run_id long, attempt_no int, began string, ended string, http_status int, body string",
        feed.calls_per_core,
    )
    return materialize(
        attempts.withColumn("task_try", F.lit(task_try)).selectExpr(
            "xxhash64(run_id, task_try, attempt_no) AS attempt_id",
            "run_id",
            "task_try",
            "attempt_no",
            "cast(began AS timestamp_ntz) AS requested_at",
            "cast(ended AS timestamp_ntz) AS finished_at",
            "http_status",
            "body",
        )
    )


def pull_route_pages(districts: DataFrame, feed: Feed) -> DataFrame:
    """Paginate through the route list at each ``district``'s ``url`` and return the pages.

    Pagination stops at the first partial page, or at a failed request, which leaves it incomplete.
    """

    def fetch_pages(district: str, url: str) -> Iterator[tuple]:
        offset = 0
        for page_id in count(1):
            status, body = feed.get(url, {"$skip": offset}, ROUTES_TIMEOUT_SECONDS)
            page = _parse_payload(status, body)
            yield page_id, district, offset, None if page is None else body
            routes = (page or {}).get("value")
            if not isinstance(routes, list) or len(routes) < ROUTE_PAGE_SIZE:
                return
            offset += len(routes)

    schema = "page_id long, district string, skip_rows int, body string"
    pages = _flat_map_requests(
        districts.select("district", "url"), fetch_pages, schema, feed.calls_per_core
    )
    pulled_at = F.lit(local_now().isoformat()).cast("timestamp_ntz").alias("pulled_at")
    return materialize(
        pages.select("page_id", "district", pulled_at, "skip_rows", "body")
    )
