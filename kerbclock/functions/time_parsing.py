"""Strict parsers for time strings from collectors, the feed and the route list.

Spark's built-in parsers trim input, accept partial times and depend on session settings. Here a
regex validates the format, and a cast then rejects nonexistent dates and times. Invalid input
returns null, even in ANSI mode. Results are local *epoch seconds*, as defined in
:mod:`kerbclock.functions.clock`.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbclock.functions.clock import LOCAL_UTC_OFFSET_SECONDS, LOCAL_ZONE
from kerbclock.functions.expressions import full_match_sql

EstimateParser = Callable[[str], Column]

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE = r"[0-5][0-9]"
_OFFSET_UP_TO_18_HOURS = rf"[+-](?:(?:0\d|1[0-7]):{_MINUTE}|18:00)"
_LOCAL_OFFSET = str(LOCAL_ZONE).removeprefix("UTC")


def _parse_datetime_prefix_sql(text: str) -> str:
    """Build SQL to parse the leading date and time without zone conversion; null if invalid."""
    return f"unix_timestamp(try_cast(left({text}, 19) AS timestamp_ntz))"


def _when_full_match(text: str, pattern: str, value: str) -> Column:
    return F.expr(f"CASE WHEN {full_match_sql(text, pattern)} THEN {value} END")


def is_real_date(text: str) -> Column:
    """Check that the text is a valid calendar date in exactly ``yyyy-MM-dd`` format."""
    return F.expr(
        f"{full_match_sql(text, _DATE)} AND try_cast({text} AS date) IS NOT NULL"
    )


def parse_fetch_time(text: str) -> Column:
    """Parse text in exactly ``yyyy-MM-dd HH:mm:ss`` format to epoch seconds."""
    return _when_full_match(text, f"{_DATE} {_TIME}", _parse_datetime_prefix_sql(text))


def parse_ingestion_time(text: str) -> Column:
    """Parse an envelope's ISO timestamp. Collectors write local time, so any offset is ignored."""
    pattern = rf"{_DATE}[T ]{_TIME}(?:\.\d+)?(?:Z|[+-]{_HOUR}:{_MINUTE})?"
    return _when_full_match(text, pattern, _parse_datetime_prefix_sql(text))


def parse_file_name_time(file_name: str) -> Column:
    """Parse a file name in exactly ``yyyy-MM-dd_HH-mm-ss.json`` format to epoch seconds."""
    timestamp = (
        f"left({file_name}, 10) || translate(substr({file_name}, 11), '_-', ' :')"
    )
    return _when_full_match(
        file_name,
        rf"{_DATE}_\d\d-\d\d-\d\d\.json",
        _parse_datetime_prefix_sql(timestamp),
    )


def parse_estimate(text: str) -> Column:
    """Parse an ISO arrival estimate. ``Z`` and offsets are converted; no zone means local time."""
    datetime_pattern = rf"{_DATE}[T ]{_TIME}(?:\.\d{{1,9}})?"
    # Fast path: most estimates are in local time and can skip the expensive time zone lookup.
    is_local = full_match_sql(
        text, f"{datetime_pattern}(?:{re.escape(_LOCAL_OFFSET)})?"
    )
    is_zoned = full_match_sql(text, f"{datetime_pattern}(?:Z|{_OFFSET_UP_TO_18_HOURS})")
    converted = (
        f"unix_seconds(try_cast({text} AS timestamp_ltz)) + {LOCAL_UTC_OFFSET_SECONDS}"
    )
    return F.expr(
        f"CASE WHEN {is_local} THEN {_parse_datetime_prefix_sql(text)} WHEN {is_zoned} THEN {converted} END"
    )


def parse_legacy_estimate(text: str) -> Column:
    """Parse an estimate in the legacy format: exactly three fractional digits and no time zone."""
    return _when_full_match(
        text, rf"{_DATE}[T ]{_TIME}\.\d\d\d", _parse_datetime_prefix_sql(text)
    )


def parse_hhmm(text: str) -> Column:
    """Parse a timetable's ``HHMM`` to minutes after midnight, allowing surrounding whitespace."""
    hhmm = f"try_cast(regexp_extract({text}, '[0-9]+', 0) AS int)"
    minutes = f"int({hhmm} div 100) * 60 + {hhmm} % 100"
    return _when_full_match(text, rf"(?U)\s*+{_HOUR}{_MINUTE}\s*+", minutes)


def is_no_service_marker(text: str) -> Column:
    """Check whether a timetable entry indicates no service: null, blank or ``-``."""
    is_blank = full_match_sql(text, r"(?U)\s*+-?\s*+")
    return F.expr(f"{text} IS NULL OR {is_blank}")
