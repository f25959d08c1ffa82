"""Alerts for a next bus that is delayed in consecutive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.clock import format_timestamp
from kerbclock.functions.exact import from_hundredths
from kerbclock.operators.rollover import (
    ON_TIME_BAND,
    has_previous_within_gap,
    series_window,
)

# An alert depends on the delay two snapshots back, which itself needs one earlier snapshot.
ALERT_LOOKBACK = 3


def delay_alerts(scored: DataFrame, also_keep: str = "false") -> DataFrame:
    """Return the second snapshot of each late streak, with ``first_fetch`` and ``delay_minutes``.

    A single late snapshot is treated as noise, and each streak raises only one alert. Other
    snapshots are kept if they match the SQL predicate ``also_keep``, with nulls in both columns.
    """
    window = series_window()
    both_late = F.expr(f"delay1 > {ON_TIME_BAND} AND prev_delay1 > {ON_TIME_BAND}")
    is_alert = F.expr("late_again AND NOT already_raised")
    alert_columns = {
        "first_fetch": F.when(is_alert, format_timestamp("prev_fetch_second")),
        "delay_minutes": F.when(is_alert, from_hundredths("prev_delay1 + delay1")),
    }
    return (
        scored.withColumn("prev_delay1", F.lag("delay1").over(window))
        .withColumn("late_again", has_previous_within_gap() & both_late)
        .withColumn("already_raised", F.lag("late_again", 1, False).over(window))
        .filter(is_alert | F.expr(also_keep))
        .withColumns(alert_columns)
        .drop("prev_delay1", "late_again", "already_raised")
    )
