"""Test merging late-arriving records into published KPIs."""

from kerbclock.jobs.restatement import is_same_day_arrival, publish_kpis, restate_kpis
from tests.support.builders import DAY, NEXT_DAY, make_arrivals_df, parse_time, record
from tests.support.comparison import get_data_file_mtimes, collect_sorted_rows


def test_repeated_restatement_reports_changes_against_first_published_version(
    spark, output
):
    midnight = parse_time(f"{NEXT_DAY} 00:00")
    on_time = [
        record(service_no=None),
        record(service_no="copied"),
        record(f"{NEXT_DAY} 10:00"),
    ]
    late = [
        record("10:02", service_no=None, landed_at=midnight),
        record(service_no="copied", landed_at=midnight),
        record(service_no="new", landed_at=midnight),
    ]
    records = make_arrivals_df(spark, on_time, late)
    publish_kpis(records.filter(is_same_day_arrival()), output)
    mtimes_before = get_data_file_mtimes(f"{output}/published_kpis/date={NEXT_DAY}")

    for _ in range(2):
        merged = restate_kpis(records, records.filter(~is_same_day_arrival()), output)

    columns = (
        "date",
        "service_no",
        "change_type",
        "published_num_snapshots",
        "num_snapshots",
    )
    assert collect_sorted_rows(merged, *columns) == [
        (DAY, None, "updated", 1, 2),
        (DAY, "copied", "unchanged", 1, 1),
        (DAY, "new", "inserted", None, 1),
        (NEXT_DAY, "99", "unchanged", 1, 1),
    ]
    assert (
        get_data_file_mtimes(f"{output}/published_kpis/date={NEXT_DAY}")
        == mtimes_before
    )


def test_missing_date_partition_is_computed_in_full(spark, output):
    late = record(service_no="late", landed_at=parse_time(f"{NEXT_DAY} 03:00"))
    records = make_arrivals_df(spark, [record(), late])
    merged = restate_kpis(records, records.filter(~is_same_day_arrival()), output)
    assert collect_sorted_rows(merged, "service_no", "num_snapshots") == [
        ("99", 1),
        ("late", 1),
    ]
