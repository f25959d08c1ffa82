"""Rankings, trends and outliers among published KPI rows.

Window partitions hold one row per day for one service at one stop, so the date range bounds their size.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock.frames import get_top_n_rows
from kerbclock.functions.exact import from_hundredths, to_hundredths
from kerbclock.schemas import REPORT_ORDER, SERIES_KEY, STOP_SERVICE_KEY

PREVIEW_ROWS = 20


def preview(daily: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of the report. Service numbers sort as strings: 185, 30e, 99."""
    return get_top_n_rows(daily, REPORT_ORDER, num_rows, "row_no")


def worst_services(
    network: DataFrame, top_n: int = 10, min_snapshots: int = 10
) -> DataFrame:
    """Return the most delayed services per date, among those with at least ``min_snapshots``."""
    delay_rank_window = Window.partitionBy("date").orderBy(
        F.desc("avg_delay_minutes"), "service_no", F.asc_nulls_last("operator")
    )
    return (
        network.filter(
            F.col("service_no").isNotNull() & (F.col("num_snapshots") >= min_snapshots)
        )
        .select(
            "date",
            F.row_number().over(delay_rank_window).alias("delay_rank"),
            "service_no",
            "operator",
            "num_snapshots",
            "avg_delay_minutes",
            "pct_on_time",
        )
        .filter(F.col("delay_rank") <= top_n)
    )


def punctuality_trend(daily: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week punctuality changes and a weighted 7-day average."""
    date_window = Window.partitionBy(*STOP_SERVICE_KEY).orderBy("day_no")
    week_window = date_window.rangeBetween(-6, 0)
    on_time = F.col("on_time")
    weight = F.col("num_snapshots")

    def compute_change(days: int) -> Column:
        prev_on_time = F.max(on_time).over(date_window.rangeBetween(-days, -days))
        return from_hundredths(on_time - prev_on_time)

    return daily.withColumns(
        {
            "day_no": F.unix_date(F.col("date").try_cast("date")),
            "on_time": to_hundredths("pct_on_time"),
        }
    ).select(
        *SERIES_KEY,
        "pct_on_time",
        compute_change(1).alias("change_1d"),
        compute_change(7).alias("change_7d"),
        F.count("*").over(week_window).cast("int").alias("days_7d"),
        (
            F.sum(on_time * weight).over(week_window)
            / (100 * F.sum(weight).over(week_window))
        ).alias("pct_on_time_7d"),
    )


def delay_anomalies(
    daily: DataFrame, mad_factor: float = 5, min_days: int = 4
) -> DataFrame:
    """Flag days more than ``mad_factor`` median absolute deviations from the median delay.

    Delays are integer hundredths, so both medians are multiples of 0.25 and exact as doubles.
    """
    history_window = Window.partitionBy(*STOP_SERVICE_KEY)
    delay = to_hundredths("avg_delay_minutes")
    abs_deviation = F.abs(delay - F.col("median"))
    threshold = F.col("deviation").cast("decimal(12,2)") * F.lit(
        Decimal(str(mad_factor))
    )
    is_outlier = abs_deviation.cast("decimal(12,2)") > threshold
    return (
        daily.withColumns(
            {
                "history_days": F.count("*").over(history_window).cast("int"),
                "median": F.median(delay).over(history_window),
            }
        )
        .withColumn("deviation", F.median(abs_deviation).over(history_window))
        .select(
            *SERIES_KEY,
            "avg_delay_minutes",
            "history_days",
            from_hundredths("median").alias("median_delay"),
            from_hundredths("deviation").alias("mad"),
            F.when(F.col("history_days") >= min_days, is_outlier).alias("is_anomaly"),
        )
    )
