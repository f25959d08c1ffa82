"""Builders for small test inputs. Rows are dicts, and unspecified fields get valid defaults."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from kerbclock import schemas

DAY = "2026-03-29"
NEXT_DAY = "2026-03-30"
STOP = "01012"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = schemas.column_names(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict | tuple], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def evaluate_expression(
    spark: SparkSession, expr: Column, inputs: Iterable, schema: str = "x string"
) -> dict:
    """Map each input (a scalar, or a tuple for multiple columns) to the expression's result."""
    inputs = list(inputs)
    df = make_df(spark, [x if isinstance(x, tuple) else (x,) for x in inputs], schema)
    return {
        value: row[0]
        for value, row in zip(inputs, df.coalesce(1).select(expr).collect())
    }


def parse_time(time: str | datetime) -> datetime:
    """Parse a full timestamp, or a time of day on ``DAY``."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{DAY} {time}")


def poll_file_name(time: str | datetime) -> str:
    return f"{parse_time(time):%Y-%m-%d_%H-%M-%S}.json"


def _format_estimated_arrival(time: str | datetime, eta: float) -> str:
    return (parse_time(time) + timedelta(minutes=eta)).isoformat(
        timespec="milliseconds"
    )


def record(time: str | datetime = "10:00", eta: float = 5, **overrides: object) -> dict:
    """Build an ``arrivals`` row for a bus due ``eta`` minutes after the poll."""
    return {
        "bus_stop_code": STOP,
        "fetch_timestamp": str(parse_time(time)),
        "source_file": poll_file_name(time),
        "service_no": "99",
        "operator": "NORTH",
        "bus_rank": 1,
        "estimated_arrival_str": _format_estimated_arrival(time, eta),
        "load": "SEA",
        "monitored": 1,
        "latitude": "1.3",
        "longitude": "103.8",
        "landed_at": parse_time(time) + timedelta(seconds=5),
        **overrides,
    }


def make_poll_records(
    time: str | datetime,
    *etas: float | None,
    loads: Sequence = ("SEA",) * 3,
    **overrides: object,
) -> list[dict]:
    """Build the records for one service in one poll. An ETA of None skips that bus rank."""
    return [
        record(time, eta, bus_rank=rank, load=load, **overrides)
        for rank, (eta, load) in enumerate(zip(etas, loads), start=1)
        if eta is not None
    ]


def make_arrivals_df(spark: SparkSession, *groups: Iterable[dict]) -> DataFrame:
    return make_df(spark, [row for group in groups for row in group], schemas.ARRIVALS)


def make_route_row(
    stop: str | None = STOP,
    first: str | None = "0600",
    last: str | None = "2300",
    **overrides: object,
) -> dict:
    """Build a ``bus_routes`` row with the same service hours for every day type."""
    timetable = dict(zip(schemas.TIMETABLE_COLUMNS, [first, last] * 3))
    route_position = {"direction": 1, "stop_sequence": 1, "distance_km": 0.0}
    keys = {"bus_stop_code": stop, "service_no": "99", "operator": "NORTH"}
    return {**keys, **route_position, **timetable, **overrides}


def make_service_route_rows(
    service: str, stops: Iterable[str], **overrides: object
) -> list[dict]:
    """Build the route rows for a service whose stops are 2 km and 5 minutes apart."""
    rows = []
    for index, stop in enumerate(stops):
        first, last = (
            f"{parse_time(t) + timedelta(minutes=5 * index):%H%M}"
            for t in ("06:00", "22:00")
        )
        route_position = {"stop_sequence": index + 1, "distance_km": 2.0 * index}
        rows.append(
            make_route_row(
                stop, first, last, service_no=service, **route_position, **overrides
            )
        )
    return rows


def routes(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.BUS_ROUTES)


def payload(time: str | datetime, *etas: float, service: str = "99") -> dict:
    """Build the feed's response payload for one service."""
    buses = {
        slot: {
            "EstimatedArrival": _format_estimated_arrival(time, eta),
            "Load": "SEA",
            "Monitored": 1,
        }
        for slot, eta in zip(("NextBus", "NextBus2", "NextBus3"), etas)
    }
    return {"Services": [{"ServiceNo": service, "Operator": "NORTH", **buses}]}


def make_poll_json(time: str | datetime, *etas: float, **overrides: object) -> str:
    """Build the JSON content of a poll file."""
    header = {
        "ingestion_timestamp": parse_time(time).isoformat(),
        "bus_stop_code": STOP,
    }
    return json.dumps({**header, "data": payload(time, *etas), **overrides}, indent=2)


def make_poll_file_row(
    name: str, content: str | None, modified_at: str | datetime = "12:00"
) -> dict:
    return {
        "file_path": f"raw/{STOP}/{name}",
        "modified_at": parse_time(modified_at),
        "content": content,
    }


def poll_files(spark: SparkSession, contents: dict[str, str | None]) -> DataFrame:
    return make_df(
        spark,
        [make_poll_file_row(*item) for item in contents.items()],
        schemas.POLL_FILES,
    )


def write_poll_files(raw_dir: Path, contents: dict[str, str]) -> str:
    """Write individual poll files under ``raw_dir`` and return its path."""
    (raw_dir / STOP).mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (raw_dir / STOP / name).write_bytes(content.encode())
    return str(raw_dir)


def run(run_id: int, time: str, stop: str = STOP) -> dict:
    return {"run_id": run_id, "bus_stop_code": stop, "started_at": parse_time(time)}


def make_attempt_row(
    run_id: int,
    attempt_no: int,
    finished_at: str,
    status: int | None = 200,
    body: str | None = "{}",
) -> dict:
    """Build a ``fetch_attempts`` row for a one-second request in a run's first task try."""
    return {
        "attempt_id": run_id * 10 + attempt_no,
        "run_id": run_id,
        "task_try": 1,
        "attempt_no": attempt_no,
        "requested_at": parse_time(finished_at) - timedelta(seconds=1),
        "finished_at": parse_time(finished_at),
        "http_status": status,
        "body": body,
    }


def make_route_objects(count: int, **overrides: object) -> list[dict]:
    """Build route objects for consecutive stops of one service, in the feed's format."""
    service = {
        "ServiceNo": "99",
        "Operator": "NORTH",
        "Direction": 1,
        "WD_FirstBus": "0600",
    }
    return [
        {**service, "BusStopCode": f"{n:05}", "StopSequence": n, **overrides}
        for n in range(1, count + 1)
    ]


def make_route_page_row(
    page_id: int,
    pulled_at: str,
    offset: int,
    content: list | str,
    district: str = "east",
) -> dict:
    """Build a ``route_pages`` row from a list of route objects or a raw response body."""
    body = content if isinstance(content, str) else json.dumps({"value": content})
    pull_keys = {"district": district, "pulled_at": parse_time(pulled_at)}
    return {"page_id": page_id, **pull_keys, "skip_rows": offset, "body": body}
