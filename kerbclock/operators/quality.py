"""Data quality checks for flat bus records: invalid values, duplicates, stale estimates, late files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbclock import frames
from kerbclock.functions import clock
from kerbclock.functions.exact import threshold_to_hundredths, rounded_mean
from kerbclock.functions.geo import is_valid_position
from kerbclock.functions.loads import UNKNOWN_LOAD
from kerbclock.functions.time_parsing import parse_legacy_estimate
from kerbclock.operators.records import typed_records, filter_valid_fetch_times
from kerbclock.operators.rollover import MAX_GAP_MINUTES
from kerbclock.schemas import BUS_RECORDS, RECORD_KEY, SERIES_KEY, column_names

MIN_PLAUSIBLE_ETA_MINUTES = -2
MAX_PLAUSIBLE_ETA_MINUTES = 120
MAX_FAILURE_PERCENT = 1


def _failure_conditions() -> dict[str, Column]:
    """Map each check name to the condition under which a typed record fails it."""
    has_position = is_valid_position("latitude", "longitude")
    return {
        "no_service": F.expr("coalesce(service_no, '') = ''"),
        "no_operator": F.expr("coalesce(operator, '') = ''"),
        "bad_estimate": F.isnull("eta"),
        "past_estimate": F.col("eta")
        < threshold_to_hundredths(MIN_PLAUSIBLE_ETA_MINUTES),
        "far_estimate": F.col("eta")
        > threshold_to_hundredths(MAX_PLAUSIBLE_ETA_MINUTES),
        "unknown_load": F.col("load_category") == UNKNOWN_LOAD,
        "tracked_without_position": (F.col("monitored") == 1) & ~has_position,
    }


def check_records(records: DataFrame) -> DataFrame:
    """Run every check on the deduplicated records, in one pass.

    A failing ``record`` gets a row with its ``failed_checks``. Valid records are only counted, in
    one row per date, so the result is small and serves both the report and the list of failures.
    """
    failed_checks = F.concat_ws(
        " ",
        *(F.when(condition, name) for name, condition in _failure_conditions().items()),
    )
    failed_record = F.when(F.col("names") != "", F.struct(*column_names(BUS_RECORDS)))
    return (
        typed_records(records, with_position=True)
        .withColumn("names", failed_checks)
        .groupBy("date", "names", failed_record.alias("record"))
        .agg(F.count("*").alias("records"))
        .select(
            "date", "record", "records", F.split("names", " ").alias("failed_checks")
        )
    )


def failing_records(check_results: DataFrame) -> DataFrame:
    """Return the records that failed, with the names of their failed checks."""
    return check_results.filter("record IS NOT NULL").select(
        "record.*", "failed_checks"
    )


def quality_report(check_results: DataFrame) -> DataFrame:
    """Count failures per date and check, including checks with no failures."""
    failed_count = F.when(
        F.array_contains("failed_checks", F.col("check_name")), F.col("records")
    )
    return (
        check_results.withColumn(
            "check_name", F.explode(F.lit(list(_failure_conditions())))
        )
        .groupBy("date", "check_name")
        .agg(
            F.sum("records").alias("checked"),
            F.sum(failed_count.otherwise(0)).alias("failed"),
        )
        .withColumn(
            "passed", F.expr(f"failed * 100 <= checked * {MAX_FAILURE_PERCENT}")
        )
    )


def compare_parse_modes(typed: DataFrame) -> DataFrame:
    """Compare the legacy fixed-pattern parser with the timezone-aware parser, per stop and date."""
    is_legacy = parse_legacy_estimate("estimated_arrival_str").isNotNull()
    return (
        typed.withColumn("legacy_eta", F.when(is_legacy, F.col("eta")))
        .groupBy("bus_stop_code", "date")
        .agg(
            F.count("*").alias("records"),
            F.count("eta").alias("iso_parsed"),
            F.count("legacy_eta").alias("compat_parsed"),
            rounded_mean("sum(eta)", "count(eta)").alias("iso_avg_minutes"),
            rounded_mean("sum(legacy_eta)", "count(legacy_eta)").alias(
                "compat_avg_minutes"
            ),
        )
    )


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Find duplicate record keys and report whether their values conflict.

    A first pass shuffles only a hash and a count per key. Full rows, and the expensive distinct
    counts, are then needed only for the few duplicate keys. A bounded-size Bloom filter drops
    most other rows in the scan stage, even when there are too many hashes to broadcast.
    """
    values = F.struct(
        "estimated_arrival_str", "load", "monitored", "latitude", "longitude"
    )
    hash_counts = records.groupBy(frames.key_hash(RECORD_KEY)).count()
    duplicate_hashes = frames.repartition_for_skew_join(
        hash_counts.filter("count > 1").select("key_hash")
    )
    candidates = frames.bloom_filter_by_hash(records, RECORD_KEY, duplicate_hashes)
    kind_sql = "CASE WHEN variants > 1 THEN 'conflict' WHEN files > 1 THEN 'copied' ELSE 'repeated' END"
    return (
        frames.filter_by_hash(candidates, RECORD_KEY, duplicate_hashes)
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(values).alias("variants"),
            F.min("source_file").alias("kept_file"),
        )
        .filter("copies > 1")
        .withColumn("kind", F.expr(kind_sql))
    )


def frozen_estimates(records: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find periods in which the next bus's estimated arrival was unchanged across consecutive polls."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("fetch_second")
    due_second = F.col("due_second")
    fetch_second = F.col("fetch_second")
    is_consecutive = (
        fetch_second - F.lag(fetch_second).over(series_window) <= MAX_GAP_MINUTES * 60
    )
    is_unchanged = F.coalesce(
        is_consecutive & (due_second == F.lag(due_second).over(series_window)),
        F.lit(False),
    )
    return (
        typed_records(records, ranks=[1])
        .withColumn("starts_run", ~is_unchanged)
        .withColumn(
            "run_no",
            F.count_if("starts_run").over(frames.cumulative_window(series_window)),
        )
        .filter(due_second.isNotNull())
        .groupBy(*SERIES_KEY, "run_no")
        .agg(
            clock.format_timestamp(F.min(fetch_second)).alias("first_fetch"),
            clock.format_timestamp(F.max(fetch_second)).alias("last_fetch"),
            F.count("*").alias("polls"),
            clock.from_epoch_seconds(F.max(due_second)).alias("estimated_arrival_ts"),
            (F.max(due_second) < F.max(fetch_second)).alias("overdue"),
        )
        .filter(F.col("polls") >= min_polls)
        .drop("run_no")
    )


def landing_lags(arrivals: DataFrame) -> DataFrame:
    """Compute the lag between fetching poll files and landing them in storage, per stop and date."""
    stop_day_key = ("bus_stop_code", "date")
    landings = arrivals.groupBy("bus_stop_code", "fetch_timestamp", "source_file").agg(
        clock.to_epoch_seconds("min(landed_at)").alias("landed_second")
    )
    files = filter_valid_fetch_times(landings).withColumn(
        "lag", F.expr("landed_second - fetch_second")
    )
    after_midnight = (
        F.col("landed_second")
        >= clock.start_of_day_seconds("date") + clock.SECONDS_PER_DAY
    )
    late_count = F.when(
        F.col("lag") > clock.POLL_INTERVAL_SECONDS, F.col("frequency")
    ).otherwise(0)
    return (
        frames.histogram(
            files,
            stop_day_key,
            "lag",
            F.count_if(after_midnight).alias("after_midnight"),
        )
        .groupBy(*stop_day_key)
        .agg(
            F.sum("frequency").alias("files"),
            F.sum(late_count).alias("late_files"),
            F.sum("after_midnight").alias("next_day_files"),
            frames.histogram_percentile("lag", 95).alias("p95_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
