"""Schemas and key columns of the stored tables."""

# A series is one day of polls for a service at a stop. Buses are matched only within a series.
STOP_SERVICE_KEY = ("bus_stop_code", "service_no", "operator")
SERIES_KEY = ("bus_stop_code", "date", "service_no", "operator")
POLL_KEY = ("bus_stop_code", "fetch_timestamp", "service_no", "operator")
RECORD_KEY = (*POLL_KEY, "bus_rank")
SNAPSHOT_KEY = (
    "bus_stop_code",
    "date",
    "fetch_timestamp",
    "source_file",
    "service_no",
    "operator",
)
FILE_KEY = ("file_path", "modified_at")
ROUTE_KEY = ("service_no", "operator", "direction")
PULL_KEY = ("district", "pulled_at")
REPORT_ORDER = ("date", "service_no", "operator", "bus_stop_code")

# The feed returns the next three buses; rank 3 is only used to match rank 2 after a departure.
RANKS = (1, 2, 3)
SCORED_RANKS = (1, 2)

# The feed returns 500 routes per page; a shorter page marks the end of pagination.
ROUTE_PAGE_SIZE = 500

_BUS_RECORD_FIELDS = """
    fetch_timestamp string, source_file string, service_no string, operator string, bus_rank int,
    estimated_arrival_str string, load string, monitored int, latitude string, longitude string
"""
BUS_RECORDS = f"bus_stop_code string, date string, {_BUS_RECORD_FIELDS}"
ARRIVALS = f"bus_stop_code string, {_BUS_RECORD_FIELDS}, landed_at timestamp_ntz"
# The columns required to compute KPIs, plus the path of the source poll file, if known.
KPI_INPUTS = """
    bus_stop_code string, date string, fetch_timestamp string, source_file string,
    service_no string, operator string, bus_rank int, estimated_arrival_str string, load string,
    file_path string
"""

POLL_FILES = "file_path string, modified_at timestamp_ntz, content string"

POLL_RUNS = """
    run_id bigint, bus_stop_code string, scheduled_at timestamp_ntz, started_at timestamp_ntz
"""

FETCH_ATTEMPTS = """
    attempt_id bigint, run_id bigint, task_try int, attempt_no int,
    requested_at timestamp_ntz, finished_at timestamp_ntz, http_status int, body string
"""

TIMETABLE_COLUMNS = (
    "wd_first_bus",
    "wd_last_bus",
    "sat_first_bus",
    "sat_last_bus",
    "sun_first_bus",
    "sun_last_bus",
)

BUS_ROUTES = """
    bus_stop_code string, service_no string, operator string,
    direction int, stop_sequence int, distance_km double,
    wd_first_bus string, wd_last_bus string, sat_first_bus string, sat_last_bus string,
    sun_first_bus string, sun_last_bus string
"""

ROUTE_PAGES = "page_id bigint, district string, pulled_at timestamp_ntz, skip_rows int, body string"

DAILY_KPIS = """
    bus_stop_code string, date string, service_no string, operator string, num_snapshots bigint,
    avg_bus1_eta_minutes double, avg_bus2_eta_minutes double,
    avg_bus1_delay_minutes double, avg_bus2_delay_minutes double,
    avg_delay_minutes double, pct_on_time double,
    avg_bus1_eta_drift double, avg_bus2_eta_drift double,
    pct_heavy_load double, pct_medium_load double, peak_crowding_level string
"""

INPUT_TABLES = {
    "arrivals": ARRIVALS,
    "poll_files": POLL_FILES,
    "poll_runs": POLL_RUNS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "bus_routes": BUS_ROUTES,
    "route_pages": ROUTE_PAGES,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema from this module, in order."""
    return [field.split()[0] for field in schema.split(",")]
