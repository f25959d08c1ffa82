"""Catalog of the tables that batch and streaming jobs maintain under their output folder."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbclock import schemas
from kerbclock.operators.kpi_progress import LAST_SNAPSHOT
from kerbclock.operators.kpis import PARTIAL_AGGREGATE_NAMES
from kerbclock.sources.storage import join_path
from kerbclock.sources.stored_table import BatchLog, StoredTable

NUM_BUCKETS = 16

_SNAPSHOT_SCHEMA = """
    bus_stop_code string, date string, fetch_timestamp string, source_file string,
    service_no string, operator string
"""
_RUN_SCHEMA = (
    "run_id bigint, bus_stop_code string, date string, started_at timestamp_ntz"
)


def bucket_of(key_col: str) -> Column:
    """Return the hash bucket for partitioning a table with no date. Raw keys aren't path-safe."""
    return F.pmod(F.xxhash64(key_col), F.lit(NUM_BUCKETS)).cast("int")


class Warehouse:
    """Output tables, one per attribute, each created on first write in a folder of the same name."""

    def __init__(self, spark: SparkSession, folder: str):
        def table(
            name: str, schema: str, partition_by: Sequence[str] = ("date",)
        ) -> StoredTable:
            return StoredTable(spark, join_path(folder, name), schema, partition_by)

        def batch_log(name: str, schema: str) -> BatchLog:
            return BatchLog(
                spark, join_path(folder, name), f"{schema}, batch_id bigint"
            )

        self.gate_log = table(
            "gate_log",
            f"""{_RUN_SCHEMA}, route_rows bigint,
            window_start timestamp_ntz, window_end timestamp_ntz, decision string""",
        )
        self.unreadable_times = table(
            "unreadable_times",
            """bus_stop_code string, service_no string, operator string,
            time_column string, time_text string, route_rows bigint""",
            partition_by=(),
        )
        self.run_outcomes = table(
            "run_outcomes",
            f"""{_RUN_SCHEMA}, outcome string, last_http_status int,
            attempt_id bigint, finished_at timestamp_ntz""",
        )
        self.quarantine = table(
            "quarantine",
            """file_path string, source_file string, modified_at timestamp_ntz, reason string,
            content string, landing_date string""",
            partition_by=["landing_date"],
        )
        self.processed_files = table(
            "processed_files", "location string, stored_at timestamp_ntz, date string"
        )
        self.file_dates = table(
            "file_dates",
            "file_path string, source_file string, date string, name_day string",
            partition_by=["name_day"],
        )
        self.bus_records = batch_log("bus_records", schemas.BUS_RECORDS)
        self.failing_records = table(
            "failing_records", f"{schemas.BUS_RECORDS}, failed_checks array<string>"
        )
        self.kpi_inputs = table("kpi_inputs", schemas.KPI_INPUTS)
        self.kpi_progress = table(
            "kpi_progress",
            f"""bus_stop_code string, date string, service_no string, operator string,
            {", ".join(f"{name} bigint" for name in (*PARTIAL_AGGREGATE_NAMES, *LAST_SNAPSHOT))},
            closed_files bigint, open_files array<string>""",
        )
        self.daily_kpis = table("daily_kpis", schemas.DAILY_KPIS)
        self.published_kpis = table(
            "published_kpis",
            f"{schemas.DAILY_KPIS}, change_type string, published_num_snapshots bigint",
        )
        self.dim_stop = table(
            "dim_stop", "stop_key bigint, bus_stop_code string", partition_by=()
        )
        self.dim_service = table(
            "dim_service",
            "service_key bigint, service_no string, operator string",
            partition_by=(),
        )
        self.dim_date = table(
            "dim_date", "date_key bigint, date string, day_type string", partition_by=()
        )
        self.fact_service_day = table(
            "fact_service_day",
            """stop_key bigint, service_key bigint, date_key bigint, snapshot_rows bigint,
            bus1_eta_count bigint, bus1_eta_sum double, bus2_eta_count bigint, bus2_eta_sum double,
            delay_minutes_sum double, on_time_buses bigint, heavy_buses bigint,
            medium_buses bigint""",
            partition_by=["date_key"],
        )
        self.poll_sketches = table(
            "poll_sketches",
            "operator string, date string, records bigint, polls binary, stops binary, day string",
            partition_by=["day"],
        )

        self.route_pulls = table(
            "route_pulls",
            """district string, pulled_at timestamp_ntz, is_complete boolean, route_rows bigint,
            first_lacking_offset bigint, date string""",
        )
        self.routes = table(
            "routes",
            f"""district string, pulled_at timestamp_ntz, list_position bigint,
            {schemas.BUS_ROUTES}, bucket int""",
            partition_by=["bucket"],
        )
        self.stop_hours = table(
            "stop_hours",
            """bus_stop_code string, day_type string, route_rows bigint, opens int, closes int,
            failed_district string""",
            partition_by=["day_type"],
        )
        self.route_history = table(
            "route_history",
            f"""district string, service_no string, operator string, direction int,
            stop_sequence int, valid_from timestamp_ntz, valid_to timestamp_ntz,
            bus_stop_code string, distance_km double,
            {", ".join(f"{name} string" for name in schemas.TIMETABLE_COLUMNS)},
            confirmed_at timestamp_ntz, bucket int""",
            partition_by=["bucket"],
        )

        self.drift_scores = batch_log(
            "drift_scores",
            f"""{_SNAPSHOT_SCHEMA}, bus1_eta_drift double, bus2_eta_drift double,
            bus1_eta_drift_capped double, bus2_eta_drift_capped double,
            bus1_delay_minutes double, bus2_delay_minutes double,
            bus1_on_time_flag double, bus2_on_time_flag double""",
        )
        self.delay_alerts = batch_log(
            "delay_alerts",
            f"{_SNAPSHOT_SCHEMA}, first_fetch string, delay_minutes double",
        )
        self.too_late_records = table(
            "too_late_records",
            f"{schemas.ARRIVALS}, landing_date string",
            partition_by=["landing_date"],
        )
        self.live_board = table(
            "live_board",
            """bus_stop_code string, service_no string, operator string, fetch_timestamp string,
            source_file string, bus1_eta double, bus2_eta double, bus3_eta double,
            bus1_load_category string, bus2_load_category string, bus3_load_category string,
            bucket int""",
            partition_by=["bucket"],
        )
        self.crowding_windows = table(
            "crowding_windows",
            """bus_stop_code string, window_start timestamp_ntz, buses bigint, heavy_buses bigint,
            medium_buses bigint, avg_bus1_eta_minutes double, date string""",
        )
        self.polls = batch_log(
            "polls", "bus_stop_code string, fetch_second bigint, date string"
        )
        self.poll_sessions = table(
            "poll_sessions",
            """bus_stop_code string, session_start timestamp_ntz, session_end timestamp_ntz,
            polls bigint, batch_id bigint, end_date string""",
            partition_by=["end_date"],
        )
        self.unanswered_runs = table(
            "unanswered_runs", f"{_RUN_SCHEMA}, failed_attempts bigint"
        )
