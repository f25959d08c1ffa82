"""Connections between the services that call at one stop."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbclock.frames import cumulative_window
from kerbclock.operators.rollover import ROLLOVER_THRESHOLD
from kerbclock.schemas import POLL_KEY

_STOP_POLL_KEY = ("bus_stop_code", "fetch_second")
_CONNECTION_SECONDS = 600


def _due_later_window(keys: tuple[str, ...], by_at_least: int = 0) -> WindowSpec:
    """The buses of a group that are due at least so many seconds after the current one."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("due_second"))
    return latest_first.rangeBetween(Window.unboundedPreceding, -by_at_least)


def _count_buses_due_soon(keys: tuple[str, ...]) -> Column:
    """How many buses of the group are due with this one or up to ten minutes after it.

    Two growing frames are evaluated in one pass; a sliding frame is recounted for every row.
    """
    too_late = _due_later_window(keys, _CONNECTION_SECONDS + 1)
    return F.count("*").over(_due_later_window(keys)) - F.count("*").over(too_late)


def transfer_waits(typed: DataFrame) -> DataFrame:
    """For each bus about to arrive, the next bus of another service and the wait for it.

    An interchange lists many services, so buses are never paired up. Each poll, which is one
    answer of the feed, is walked from its latest bus back to its earliest, remembering the bus at
    which the service last changed.
    """
    bus = F.struct("due_second", "service_no")
    backwards = Window.partitionBy(*_STOP_POLL_KEY).orderBy(
        F.desc("due_second"), F.desc("service_no")
    )
    change_of_service = F.expr("if(behind.service_no != service_no, behind, NULL)")
    next_other = F.last(change_of_service, ignorenulls=True).over(
        cumulative_window(backwards)
    )
    connection = F.expr("if(earliest.service_no != service_no, earliest, next_other)")
    from_now_on = {
        "earliest": F.min(bus).over(_due_later_window(_STOP_POLL_KEY)),
        "all_due_soon": _count_buses_due_soon(_STOP_POLL_KEY),
    }
    return (
        typed.filter("service_no IS NOT NULL")
        .withColumn("behind", F.lag(bus).over(backwards))
        .withColumn("next_other", next_other)
        .withColumns(from_now_on)
        .withColumn("connection", connection)
        .filter(
            f"eta BETWEEN 0 AND {ROLLOVER_THRESHOLD + _CONNECTION_SECONDS * 100 // 60}"
        )
        .withColumn(
            "own_due_soon", _count_buses_due_soon((*_STOP_POLL_KEY, "service_no"))
        )
        .filter(f"bus_rank = 1 AND eta <= {ROLLOVER_THRESHOLD}")
        .selectExpr(
            *POLL_KEY,
            "connection.service_no AS to_service_no",
            "connection.due_second - due_second AS wait_seconds",
            "all_due_soon - own_due_soon AS connections_10_minutes",
        )
    )
