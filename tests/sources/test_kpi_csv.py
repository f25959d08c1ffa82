"""Tests that the KPI CSV can be read by both dashboards and this library."""

import csv
from pathlib import Path

from kerbclock.schemas import DAILY_KPIS, column_names
from kerbclock.session import session_settings
from kerbclock.sources.kpi_csv import FILE_NAME, read_kpi_csv, write_kpi_csv
from tests.support.builders import DAY, make_df
from tests.support.comparison import collect_sorted_rows


def make_kpis_df(spark, services):
    rows = [
        {"bus_stop_code": "007", "date": DAY, "service_no": name} for name in services
    ]
    return make_df(spark, rows, DAILY_KPIS)


def test_overwrites_with_single_sorted_file_and_preserves_special_characters(
    spark, tmp_path
):
    (tmp_path / FILE_NAME).write_text("an earlier report")
    services = [
        None,
        " 7 ",
        "185",
        "30e",
        "99",
        'a,"b"\\',
        "two\r\nlines",
        "～",
        "\U0001f68c",
    ]
    path = write_kpi_csv(make_kpis_df(spark, reversed(services)), str(tmp_path))

    with open(path, encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == column_names(DAILY_KPIS)
    assert rows == [["007", DAY, name or "", *[""] * 13] for name in services]
    assert list(tmp_path.glob("[!.]*")) == [Path(path)]
    reloaded_df = read_kpi_csv(spark, str(tmp_path))
    assert collect_sorted_rows(reloaded_df, "row_no", "service_no") == list(
        enumerate(services, start=1)
    )


def test_preserves_row_order_and_numbering_across_partitions_and_splits(spark, output):
    services = [f"{n:04}" for n in range(600)]
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "3000",
    }
    with session_settings(spark, small_partition_conf):
        write_kpi_csv(make_kpis_df(spark, reversed(services)), output)
        numbered_rows = collect_sorted_rows(
            read_kpi_csv(spark, output), "row_no", "service_no"
        )
    assert numbered_rows == list(enumerate(services, start=1))


def test_empty_dataframe_writes_nothing(spark, output):
    assert write_kpi_csv(make_kpis_df(spark, []), output) is None
    assert not Path(output).exists()
