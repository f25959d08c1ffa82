"""Local wall-clock time, independent of the session's time zone.

Times are ``timestamp_ntz`` values or *epoch seconds*: whole seconds since 1970-01-01 00:00 local
time. Functions such as ``date_format`` and ``timestampdiff`` are avoided because they convert
through the session time zone and shift times that fall into its daylight-saving gap.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbclock.functions.expressions import as_column

LOCAL_UTC_OFFSET_SECONDS = 8 * 3600
LOCAL_ZONE = timezone(timedelta(seconds=LOCAL_UTC_OFFSET_SECONDS))
SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1440
POLL_INTERVAL_SECONDS = 120

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def local_now() -> datetime:
    """Return the current local time as a naive datetime, regardless of the system time zone."""
    return datetime.now(LOCAL_ZONE).replace(tzinfo=None)


def exact_seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return F.expr(f"cast(({end}) - ({start}) AS decimal(19, 6))")


def to_exact_epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to epoch seconds, keeping the fractional part."""
    return exact_seconds_between(_EPOCH, timestamp)


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to whole epoch seconds, rounding down."""
    return F.floor(to_exact_epoch_seconds(timestamp)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + as_column(seconds) * F.expr("INTERVAL 1 SECOND")


def to_local_time(instant: str) -> Column:
    """Convert an instant, such as a file's modification time, to local wall-clock time."""
    return from_epoch_seconds(
        f"unix_micros({instant}) * 0.000001BD + {LOCAL_UTC_OFFSET_SECONDS}"
    )


def format_timestamp(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return from_epoch_seconds(seconds).cast("string")


def poll_file_name(seconds: Column | str) -> Column:
    """Build the raw file name for a poll time: ``yyyy-MM-dd_HH-mm-ss.json``."""
    return F.concat(F.translate(format_timestamp(seconds), " :", "_-"), F.lit(".json"))


def format_date(timestamp: str) -> Column:
    """Format a timestamp or timestamp string as ``yyyy-MM-dd``."""
    return F.expr(f"left(string({timestamp}), 10)")


def start_of_day_seconds(date: str) -> Column:
    """Return the start of a ``yyyy-MM-dd`` date in epoch seconds."""
    return F.expr(f"bigint(unix_date(try_cast({date} AS date))) * {SECONDS_PER_DAY}")


def second_of_day(seconds: str) -> Column:
    """Return the seconds since midnight, 0 to 86,399."""
    return F.expr(f"int(pmod({seconds}, {SECONDS_PER_DAY}))")


def hour_of_day(seconds: str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.expr(f"int(pmod({seconds}, {SECONDS_PER_DAY}) div 3600)")


def day_type(date: str) -> Column:
    """Return a date's timetable day type: ``SAT``, ``SUN`` or ``WD``. Holidays are ignored."""
    weekday = f"weekday(try_cast({date} AS date))"
    return F.expr(f"CASE {weekday} WHEN 5 THEN 'SAT' WHEN 6 THEN 'SUN' ELSE 'WD' END")
