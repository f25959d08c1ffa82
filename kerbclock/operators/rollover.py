"""Match each snapshot's buses with those of the previous poll, and score their drift.

The feed has no bus IDs: when the first bus departs, the second *rolls over* to become the first.
A bus that was about to arrive at the previous poll is therefore assumed to have departed, and the
bus now at rank K is compared with the previous poll's rank K + 1.

The window is partitioned by series: one service at one stop on one day. After deduplication,
a series has at most three snapshots per second, regardless of stop traffic or input size.
All durations here are integer hundredths of a minute.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbclock.functions.clock import format_timestamp
from kerbclock.functions.exact import (
    clamp,
    threshold_to_hundredths,
    seconds_to_minute_hundredths,
)
from kerbclock.schemas import RANKS, SCORED_RANKS, SERIES_KEY, SNAPSHOT_KEY

# Scoring thresholds, in hundredths of a minute: a first bus due within 2 minutes has departed by
# the next poll; drift is capped at +/-10 minutes; a drift within 2 minutes is on time.
ROLLOVER_THRESHOLD = 200
DRIFT_CAP = 1000
ON_TIME_BAND = 200

# Polls further apart than this are not treated as consecutive.
MAX_GAP_MINUTES = 5.0


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by fetch time, then source file."""
    return Window.partitionBy(*SERIES_KEY).orderBy("fetch_second", "source_file")


def with_previous(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``elapsed``, and the previous snapshot's time, ETAs and ``extra_columns`` as ``prev_*``."""
    window = series_window()
    lag_columns = ("fetch_second", *(f"eta{k}" for k in RANKS), *extra_columns)
    paired = snapshots.withColumns(
        {f"prev_{name}": F.lag(name).over(window) for name in lag_columns}
    )
    return paired.withColumn(
        "elapsed", seconds_to_minute_hundredths("fetch_second - prev_fetch_second")
    )


def has_previous_within_gap(max_gap_minutes: float = MAX_GAP_MINUTES) -> Column:
    """Check whether a :func:`with_previous` row has a previous snapshot within the gap. Never null."""
    return F.expr(
        f"coalesce(elapsed <= {threshold_to_hundredths(max_gap_minutes)}D, false)"
    )


def previous_bus_value_sql(column: str, rank: int) -> str:
    """Return SQL for the previous snapshot's ``column`` for the bus that is now at ``rank``."""
    return f"if(rolled_over, prev_{column}{rank + 1}, prev_{column}{rank})"


def match_buses(
    paired: DataFrame, threshold: int | str = ROLLOVER_THRESHOLD
) -> DataFrame:
    """Add ``rolled_over`` and the ETA ``expectedK`` to the output of :func:`with_previous`.

    ``threshold`` is a number, or the name of a column with a per-row threshold.
    """
    expected_etas = [
        f"{previous_bus_value_sql('eta', k)} - elapsed AS expected{k}"
        for k in SCORED_RANKS
    ]
    with_rollover = paired.selectExpr(
        "*", f"coalesce(prev_eta1 <= {threshold}, false) AS rolled_over"
    )
    return with_rollover.selectExpr("*", *expected_etas)


def score_buses(matched: DataFrame) -> DataFrame:
    """Add ``driftK``, ``cappedK``, ``delayK`` and ``on_timeK`` to matched snapshots.

    A bus with no expected ETA counts as on time. A bus with an expected ETA but no current
    estimate is not on time, though it adds no delay.
    """
    drifts = [f"eta{k} - expected{k} AS drift{k}" for k in SCORED_RANKS]
    scores = {}
    for k in SCORED_RANKS:
        within_band = f"abs(drift{k}) <= {ON_TIME_BAND}"
        scores[f"capped{k}"] = clamp(f"drift{k}", -DRIFT_CAP, DRIFT_CAP)
        scores[f"delay{k}"] = clamp(f"coalesce(drift{k}, 0)", 0, DRIFT_CAP)
        scores[f"on_time{k}"] = F.expr(f"coalesce({within_band}, expected{k} IS NULL)")
    return matched.selectExpr("*", *drifts).withColumns(scores)


def score_snapshots(snapshots: DataFrame) -> DataFrame:
    """Pair, match and score snapshots using the default thresholds."""
    return score_buses(match_buses(with_previous(snapshots)))


def format_matches(matched: DataFrame) -> DataFrame:
    """Format each snapshot's previous, matched and expected ETAs for output, in minutes."""
    return matched.withColumn(
        "prev_fetch_timestamp", format_timestamp("prev_fetch_second")
    ).selectExpr(
        *SNAPSHOT_KEY,
        "prev_fetch_timestamp",
        *(f"prev_eta{k} / 100 AS prev_bus{k}_eta" for k in RANKS),
        "elapsed / 100 AS elapsed_minutes_since_prev",
        "int(rolled_over) AS rollover_shift_1",
        *(
            f"{previous_bus_value_sql('eta', k)} / 100 AS matched_prev_for_bus{k}"
            for k in SCORED_RANKS
        ),
        *(f"expected{k} / 100 AS expected_bus{k}_eta" for k in SCORED_RANKS),
    )


def publish_scores(scored: DataFrame) -> DataFrame:
    """Return drift, capped drift and delay in minutes, and on-time flags as 1.0 or 0.0."""
    return scored.selectExpr(
        *SNAPSHOT_KEY,
        *(f"drift{k} / 100 AS bus{k}_eta_drift" for k in SCORED_RANKS),
        *(f"capped{k} / 100 AS bus{k}_eta_drift_capped" for k in SCORED_RANKS),
        *(f"delay{k} / 100 AS bus{k}_delay_minutes" for k in SCORED_RANKS),
        *(f"double(on_time{k}) AS bus{k}_on_time_flag" for k in SCORED_RANKS),
    )
