"""Attribute day-over-day changes in network punctuality to individual services.

Uses the Kitagawa decomposition. The *rate effect* is the contribution from a change in a service's
punctuality, and the *mix effect* is the contribution from a change in its share of snapshots. A
date's effects sum to the change in the network's rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import repartition_for_skew_join
from kerbclock.schemas import SCORED_RANKS

_SERVICE_DAY_KEY = ("date", "service_no", "operator")
_COUNT_COLUMNS = ("snapshots", "on_time", "prev_snapshots", "prev_on_time")


def _on_time_rate_sql(prefix: str) -> str:
    return f"try_divide(100 * {prefix}on_time, {len(SCORED_RANKS)} * {prefix}snapshots)"


def explain_changes(scored: DataFrame) -> DataFrame:
    """Compute rate and mix effects for each service seen on a date or the day before.

    A date is included only if both it and the previous day have snapshots.
    """
    current_and_prev_day_sql = """stack(2,
        date, snapshots, on_time, 0L, 0L,
        string(date_add(date(date), 1)), 0L, 0L, snapshots, on_time
    )"""
    service_totals = (
        scored.groupBy(*_SERVICE_DAY_KEY)
        .agg(
            F.expr("count(*) snapshots"),
            F.expr("sum(int(on_time1) + int(on_time2)) on_time"),
        )
        .select(
            "service_no",
            "operator",
            F.expr(current_and_prev_day_sql).alias("date", *_COUNT_COLUMNS),
        )
        .groupBy(*_SERVICE_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    network_totals = service_totals.groupBy("date").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS)
    )
    comparable_dates = network_totals.filter(
        "all_snapshots > 0 AND all_prev_snapshots > 0"
    )
    shares_and_rates = service_totals.join(
        repartition_for_skew_join(comparable_dates), "date"
    ).selectExpr(
        *_SERVICE_DAY_KEY,
        "snapshots / all_snapshots AS snapshot_share",
        "prev_snapshots / all_prev_snapshots AS prev_snapshot_share",
        f"{_on_time_rate_sql('')} AS pct_on_time",
        f"{_on_time_rate_sql('prev_')} AS prev_pct_on_time",
        f"({_on_time_rate_sql('all_')} + {_on_time_rate_sql('all_prev_')}) / 2 AS network_rate",
    )
    service_rate = (
        "coalesce((pct_on_time + prev_pct_on_time) / 2, pct_on_time, prev_pct_on_time)"
    )
    mean_share = "(snapshot_share + prev_snapshot_share) / 2"
    return shares_and_rates.selectExpr(
        "* EXCEPT (network_rate)",
        f"coalesce((pct_on_time - prev_pct_on_time) * {mean_share}, 0) AS rate_effect",
        f"(snapshot_share - prev_snapshot_share) * ({service_rate} - network_rate) AS mix_effect",
    )
