"""Tests that large arrivals tables are read in partitions of bounded size."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbclock.plans import inputs
from kerbclock.schemas import ARRIVALS
from kerbclock.session import session_settings
from tests.support.builders import make_arrow_table, record, write_parquet
from tests.support.comparison import collect_sorted_column, get_executed_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
NUM_COPIES = 3_000_000


def test_input_partitions_are_capped_at_sixteen_megabytes(spark, tmp_path):
    # Synthetic latitude value that pads each file to just over a megabyte.
    padding = random.Random(0).randbytes(1 << 19).hex()
    for n in range(40):
        rows = [record(service_no=str(n), latitude=padding)]
        write_parquet(tmp_path / "arrivals.parquet" / f"{n}.parquet", rows, ARRIVALS)

    with session_settings(
        spark, {MAX_PARTITION_BYTES_KEY: "128m", "spark.sql.files.minPartitionNum": "1"}
    ):
        arrivals_df = inputs.load_arrivals(spark, str(tmp_path))
        assert (
            max(
                collect_sorted_column(
                    arrivals_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
            <= 16
        )
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"
    assert arrivals_df.sparkSession is spark
    assert collect_sorted_column(arrivals_df, "int(service_no)") == list(range(40))
    plan = get_executed_plan(
        arrivals_df.filter("bus_rank IN (1, 2)").select("service_no")
    )
    assert "PushedFilters: [In(bus_rank" in plan and "latitude" not in plan


def write_duplicate_records(data_dir, row_group_size: int) -> int:
    """Write copies of one record to a single Parquet file and return the sum of ``monitored``."""
    # Use synthetic random flags and landing times so the data doesn't compress.
    rng = np.random.default_rng(0)
    flags = rng.integers(1 << 31, size=NUM_COPIES, dtype=np.int32)
    landing_times = rng.integers(1 << 50, size=NUM_COPIES).astype("datetime64[us]")
    table = make_arrow_table([record()], ARRIVALS).take(
        np.zeros(NUM_COPIES, dtype=np.int8)
    )
    for name, values in {"monitored": flags, "landed_at": landing_times}.items():
        table = table.drop_columns(name).append_column(name, pa.array(values))
    pq.write_table(table, data_dir / "arrivals.parquet", row_group_size=row_group_size)
    return int(flags.sum(dtype=np.int64))


@pytest.mark.parametrize("cores", ["1", "8"])
def test_large_row_group_is_split_across_partitions(spark, tmp_path, cores):
    expected_sum = write_duplicate_records(tmp_path, row_group_size=NUM_COPIES)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": cores}):
        arrivals_df = inputs.load_arrivals(spark, str(tmp_path))
        partition_stats_df = arrivals_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("monitored")
        )
        _, counts, sums = zip(*partition_stats_df.collect())
    assert max(counts) <= NUM_COPIES / 2
    assert (sum(counts), sum(sums)) == (NUM_COPIES, expected_sum)
    assert arrivals_df.sparkSession is spark and arrivals_df.columns == list(record())
    plan = get_executed_plan(
        arrivals_df.filter("bus_rank IN (1, 2)").select("service_no")
    )
    assert "PushedFilters: [In(bus_rank" in plan and "latitude" not in plan


def test_large_file_with_small_row_groups_is_not_shuffled(spark, tmp_path):
    write_duplicate_records(tmp_path, row_group_size=100_000)
    assert "Exchange" not in get_executed_plan(
        inputs.load_arrivals(spark, str(tmp_path))
    )


@pytest.mark.parametrize(
    "row_group_size, scans, shuffles",
    [(1 << 20, 1, 0), (2_000_000, 2, 0), (2_500_000, 3, 0), (NUM_COPIES, 1, 1)],
)
def test_partition_size_is_bounded_regardless_of_row_group_size(
    spark, tmp_path, row_group_size, scans, shuffles
):
    expected_sum = write_duplicate_records(tmp_path, row_group_size)
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "4m"}):
        arrivals_df = inputs.load_arrivals(spark, str(tmp_path))
        partition_stats_df = arrivals_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("monitored")
        )
        _, counts, sums = zip(*partition_stats_df.collect())
    assert max(counts) <= 1 << 20
    assert (sum(counts), sum(sums)) == (NUM_COPIES, expected_sum)
    assert arrivals_df.columns == list(record())
    plan = get_executed_plan(
        arrivals_df.filter("bus_rank IN (1, 2)").select("service_no")
    )
    assert plan.count("PushedFilters: [In(bus_rank") == scans and "latitude" not in plan
    assert plan.count("Exchange ") == shuffles
