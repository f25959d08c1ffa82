"""Edge-case rows to append to the recorded tables when testing query robustness.

All data here is synthetic, including the corrupted text.
"""

import json
import random
from datetime import timedelta

from tests.support.builders import (
    parse_time,
    make_attempt_row,
    make_poll_json,
    poll_file_name,
    make_service_route_rows,
    make_route_page_row,
    payload,
    make_poll_records,
    make_poll_file_row,
    record,
    make_route_row,
    make_route_objects,
    run,
)

# Two of these sort differently by code point and in UTF-16.
_EDGE_CASE_NAMES = (
    None,
    "",
    " 99",
    "99 ",
    'a,"b"',
    "two\nlines",
    "～",
    "\U0001f68c",
    "x/y=%2F",
    "null",
)
_EDGE_CASE_ESTIMATES = (
    "",
    " ",
    "2026-03-29T10:15:00 ",
    "2026-03-29T10:15:00\n",
    "2026-02-30T10:15:00",
    "2026-03-29T24:00:00",
    "2026-03-29T10:15",
    "2026-03-29T02:15:00.999999999Z",
    "2026-03-28 20:45:00-05:30",
    "2026-03-29T10:15:00+18:01",
    "2126-03-29T10:15:00",
    "1926-03-29T10:15:00.000",
)
_EDGE_CASE_FETCH_TIMES = (
    "",
    "soon",
    "2026-02-30 10:00:00",
    "2026-03-29T10:00:00",
    "2026-03-29 10:00:60",
)
_EDGE_CASE_POSITIONS = (
    None,
    "",
    "1e1",
    "+1.3",
    ".5",
    "-0.0001",
    "0.002",
    "90.0001",
    "-90",
    "0.0",
    "NaN",
)
_EDGE_CASE_HOURS = (
    None,
    "",
    "-",
    "2400",
    "530",
    "\t0530 ",
    "05:30",
    "0560",
    "0000",
    "0015",
    "٠٥٣٠",
)
_EDGE_CASE_JSON = (
    None,
    "",
    "null",
    "[{}]",
    "{}",
    "{} {}",
    "{},{}",
    '{"data": 1}',
    '{"data": ""}',
    "{'data': null}",
    '{"data": NaN}',
    '{"data": {"Services": {}}}',
    '{"data": {"Services": [null, {"NextBus": []}]}}',
    '{"data": {"Services": [null, {"NextBus2": {"EstimatedArrival": 7, "Monitored": true}}]}}',
    '{"Data": 1, "a.b": [[{"é": null}]], "value": null}',
    '{"value": [{}, 3]}',
)


def _make_duplicate_key_records(count: int) -> list[dict]:
    """Generate random records with frequent key collisions, around midnight and a DST gap."""
    choose = random.Random(7).choice
    start_times = (parse_time("00:54"), parse_time("10:00"), parse_time("23:52"))
    poll_times = [
        start + timedelta(seconds=121 * step)
        for start in start_times
        for step in range(8)
    ]
    rows = []
    for _ in range(count):
        time = choose(poll_times)
        row = record(
            time,
            eta=choose([-1, 0, 2, 2.01, 4.5, 9, 13, 40]),
            source_file=choose(
                [poll_file_name(time)] * 4 + ["copy.json", "～", "\U0001f68c"]
            ),
            service_no=choose(("99",) * 6 + _EDGE_CASE_NAMES),
            operator=choose(["NORTH", "NORTH", "", None]),
            bus_rank=choose([1, 1, 2, 2, 3, 3, 0, 4]),
            load=choose(["SEA", "SDA", "LSD", "LSD", "lsd", "", None]),
            monitored=choose([0, 1, None]),
            latitude=choose(("1.3", "1.3001") * 4 + _EDGE_CASE_POSITIONS),
            longitude=choose(("103.8",) * 20 + _EDGE_CASE_POSITIONS),
            landed_at=time
            + timedelta(seconds=choose([5, 5, 5, -90, 1800, 1800.5, 200_000])),
        )
        row["estimated_arrival_str"] = choose(
            (row["estimated_arrival_str"],) * 40 + _EDGE_CASE_ESTIMATES
        )
        rows.append(row)
    return rows


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by input table name."""
    response_body = json.dumps(payload("23:59:59", 3, 9))
    return {
        "arrivals": [
            *_make_duplicate_key_records(1500),
            *make_poll_records("12:00", 1, 8, 15) * 200,
            *(record(fetch_timestamp=text) for text in _EDGE_CASE_FETCH_TIMES),
            *(record(bus_stop_code=name) for name in _EDGE_CASE_NAMES[1:]),
        ],
        "bus_routes": [
            *(
                make_route_row(first=text, service_no=name)
                for text, name in zip(_EDGE_CASE_HOURS, _EDGE_CASE_NAMES)
            ),
            *(
                make_route_row(name, last=text)
                for text, name in zip(reversed(_EDGE_CASE_HOURS), _EDGE_CASE_NAMES)
            ),
            *make_service_route_rows("loop", ["L1", "L2", "L3", "L1"]) * 2,
            make_route_row(first="1004", last="2359"),
            make_route_row(first="0100", last="0030", operator=None),
            {},
        ],
        "poll_files": [
            *(
                make_poll_file_row(poll_file_name(f"01:{n:02}"), text)
                for n, text in enumerate(_EDGE_CASE_JSON)
            ),
            make_poll_file_row(
                "no-time.json", make_poll_json("10:00", 5, ingestion_timestamp=20260329)
            ),
            make_poll_file_row(
                "no-stop.json", make_poll_json("01:30", 5, bus_stop_code=None)
            ),
            make_poll_file_row("2026-13-01_00-00-00.json", make_poll_json("01:32", 3)),
            make_poll_file_row("upper.JSON", make_poll_json("10:02", 3)),
        ],
        "poll_runs": [
            *(run(-1 - n, f"01:{n:02}") for n in range(len(_EDGE_CASE_JSON))),
            run(-100, "23:59:58"),
            run(-101, "23:59:59.5"),
            run(-102, "10:00", stop="unlisted"),
        ],
        "fetch_attempts": [
            *(
                make_attempt_row(-1 - n, 1, f"01:{n:02}:02", body=text)
                for n, text in enumerate(_EDGE_CASE_JSON)
            ),
            *[make_attempt_row(-100, 1, "2026-03-30 00:00:01.2", 399, response_body)]
            * 3,
            make_attempt_row(-101, 1, "2026-03-30 00:00:00.9", 400, response_body),
            make_attempt_row(-101, 2, "2026-03-30 00:00:01.7", 200, response_body),
            make_attempt_row(-999, 1, "10:00"),
        ],
        "route_pages": [
            *(
                make_route_page_row(-1 - n, f"01:{n:02}", 0, text or "")
                for n, text in enumerate(_EDGE_CASE_JSON)
            ),
            make_route_page_row(
                -100,
                "00:30",
                0,
                make_route_objects(3, Operator=None, Direction="1", Distance=2),
            ),
            make_route_page_row(
                -101,
                "03:00",
                0,
                make_route_objects(2, BusStopCode=1012, Direction=2**31) * 2,
            ),
            make_route_page_row(-102, "04:00", 0, make_route_objects(500)),
            make_route_page_row(-103, "04:00", 499, make_route_objects(1)),
        ],
    }
