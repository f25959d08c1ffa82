"""Tests for trends and anomaly detection on published KPIs."""

from kerbclock.operators import kpi_history
from kerbclock.schemas import DAILY_KPIS
from tests.support.builders import make_df
from tests.support.comparison import collect_sorted_rows


def test_trend_windows_use_calendar_days_not_rows(spark):
    daily_stats = [("01", 1, 80.1), ("02", 3, 90.3), ("08", 1, 70.3)]
    rows = [
        {"date": f"2026-03-{day}", "num_snapshots": count, "pct_on_time": pct}
        for day, count, pct in daily_stats
    ]
    trend_df = kpi_history.punctuality_trend(make_df(spark, rows, DAILY_KPIS))
    assert collect_sorted_rows(
        trend_df, "date", "change_1d", "change_7d", "days_7d", "pct_on_time_7d"
    ) == [
        ("2026-03-01", None, None, 1, 80.1),
        ("2026-03-02", 10.2, None, 2, 87.75),
        ("2026-03-08", None, -9.8, 2, 85.3),
    ]


def test_anomaly_detection_uses_exclusive_threshold_and_requires_minimum_history(spark):
    delays_by_service = {
        "at the limit": [0.09, 0.1, 0.1, 0.11, 0.15],
        "beyond": [0.09, 0.1, 0.1, 0.11, 0.16],
        "new": [0.1, 0.1, 9.0],
    }
    rows = [
        {"service_no": service, "date": f"2026-03-0{day}", "avg_delay_minutes": delay}
        for service, history in delays_by_service.items()
        for day, delay in enumerate(history, start=1)
    ]
    flagged_df = kpi_history.delay_anomalies(make_df(spark, rows, DAILY_KPIS))
    high_delay_df = flagged_df.filter("avg_delay_minutes > 0.11")
    assert collect_sorted_rows(high_delay_df, "service_no", "mad", "is_anomaly") == [
        ("at the limit", 0.01, False),
        ("beyond", 0.01, True),
        ("new", 0, None),
    ]
