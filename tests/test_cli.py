"""Tests for the CLI commands, run against the shared test SparkSession."""

import csv
import json
from pathlib import Path
from unittest.mock import patch

import pytest

from kerbclock import cli
from kerbclock.sources.feed import Feed
from tests.support.builders import (
    DAY,
    make_poll_json,
    poll_file_name,
    payload,
    write_poll_files,
)


def call(spark, *cli_args):
    args = cli.parse_arguments([str(arg) for arg in cli_args])
    cli.run_command(spark, args)


def read_kpi_report(output_dir):
    with Path(output_dir, "daily_kpis.csv").open(newline="") as file:
        return list(csv.DictReader(file))


def test_transform_writes_and_previews_daily_kpis(spark, tmp_path, output, capsys):
    raw_dir = write_poll_files(
        tmp_path / "raw", {poll_file_name("10:00"): make_poll_json("10:00", 4.25)}
    )
    call(spark, "transform", "--raw", raw_dir, "--output", output, "--day", DAY)
    assert [row["avg_bus1_eta_minutes"] for row in read_kpi_report(output)] == ["4.25"]
    assert "4.25" in capsys.readouterr().out


def test_poll_requests_only_stops_in_service(spark, tmp_path, output):
    all_day_schedule = {
        f"{day_type}_{field}": time
        for day_type in ("WD", "SAT", "SUN")
        for field, time in (("FirstBus", "0000"), ("LastBus", "2359"))
    }
    routes = [{"BusStopCode": "open", **all_day_schedule}, {"BusStopCode": "shut"}]
    response_body = json.dumps({"value": routes, **payload("10:00", 5)})
    feed = Feed(transport=lambda url, headers, timeout: (200, response_body))

    options = ("--url", "https://feed.invalid", "--output", output)
    with patch.object(cli, "Feed", return_value=feed):
        with pytest.raises(SystemExit, match="no route list"):
            call(spark, "poll", "--raw", tmp_path / "raw", *options)
        call(spark, "pull-routes", *options)
        call(spark, "poll", "--raw", tmp_path / "raw", *options)
    assert [row["bus_stop_code"] for row in read_kpi_report(output)] == ["open"]

    with patch.object(
        cli, "Feed", return_value=Feed(transport=lambda *args: (401, None))
    ):
        with pytest.raises(SystemExit, match="HTTP 401"):
            call(spark, "poll", "--raw", tmp_path / "raw", "--retry-after", 0, *options)
        with pytest.raises(SystemExit, match="lacks the page at 0"):
            call(spark, "pull-routes", *options)


def test_report_validates_date_options_and_saves_parquet(spark, data_root, output):
    options = (
        "--data",
        data_root / "sf0.001",
        "--save",
        output,
        "--first-date",
        "2031-01-01",
    )
    with pytest.raises(SystemExit, match="takes no first_date"):
        call(spark, "report", "daily_kpis", *options)
    call(spark, "report", "service_windows", *options, "--last-date", "2031-01-01")
    report_df = spark.read.parquet(output)
    assert "window_start" in report_df.columns
    assert {row.date for row in report_df.collect()} == {"2031-01-01"}


def test_parse_arguments_rejects_unset_header_env_var(monkeypatch, capsys):
    monkeypatch.delenv("FEED_KEY", raising=False)
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            "pull-routes --url u --output o --header Key=FEED_KEY".split()
        )
    assert "is not set" in capsys.readouterr().err
