"""Tests for stored table writes and the checkpoint location of intermediate results."""

from unittest.mock import Mock

import pytest

from kerbclock.sources.scratch import materialize, shared_folder
from kerbclock.sources.stored_table import FEW_WRITES, StoredTable
from tests.support.builders import DAY, NEXT_DAY, make_df, write_parquet
from tests.support.comparison import get_data_file_mtimes, collect_sorted_rows

SCHEMA = "date string, name string, value int"


def test_upsert_matches_null_keys_and_does_not_rewrite_other_partitions(spark, output):
    table = StoredTable(spark, output, SCHEMA)
    table.append(
        make_df(spark, [(DAY, "a", 1), (NEXT_DAY, None, 1), (NEXT_DAY, "", 1)], SCHEMA)
    )
    mtimes_before = get_data_file_mtimes(f"{output}/date={DAY}")

    table.upsert(
        make_df(spark, [(NEXT_DAY, None, 2), (NEXT_DAY, "b", 2)], SCHEMA),
        ["date", "name"],
    )

    assert collect_sorted_rows(table.read([NEXT_DAY]), "name", "value") == [
        (None, 2),
        ("", 1),
        ("b", 2),
    ]
    assert get_data_file_mtimes(f"{output}/date={DAY}") == mtimes_before


def test_failed_write_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, output, SCHEMA)
    table.append(make_df(spark, [(DAY, "a", 1)], SCHEMA))
    failing_expr = "int(if(id = 5, raise_error('task lost'), id)) AS value"
    with pytest.raises(Exception, match="task lost"):
        table.replace_partitions(
            spark.range(9).selectExpr(f"'{DAY}' date", "'b' name", failing_expr)
        )
    assert collect_sorted_rows(table.read()) == [(DAY, "a", 1)]


def test_append_does_not_commit_task_output_from_killed_job(spark, tmp_path):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_1_0001_m_000000" / f"date={DAY}"
    )
    write_parquet(
        orphaned_task_dir / "part-0.parquet", [("a", 1)], "name string, value int"
    )
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.insert_missing(make_df(spark, [(DAY, "a", 1)], SCHEMA), ["name"])
    assert collect_sorted_rows(table.read()) == [(DAY, "a", 1)]


def test_partition_with_few_writes_is_not_compacted_regardless_of_file_count(
    spark, output
):
    table = StoredTable(spark, output, SCHEMA, options={"maxRecordsPerFile": "1"})
    rows = [(DAY, None, n // 2) for n in range(2 * FEW_WRITES)]
    table.extend(make_df(spark, rows, SCHEMA))
    mtimes_before = get_data_file_mtimes(f"{output}/date={DAY}")
    assert len(mtimes_before) > FEW_WRITES

    table.extend(make_df(spark, [], SCHEMA))
    table.extend(make_df(spark, [(NEXT_DAY, "a", 1)], SCHEMA))
    assert get_data_file_mtimes(f"{output}/date={DAY}") == mtimes_before
    assert collect_sorted_rows(table.read([DAY])) == rows


def test_partition_with_many_writes_is_compacted_when_next_date_is_written(
    spark, output
):
    table = StoredTable(spark, output, SCHEMA)
    for date in [DAY] * (FEW_WRITES + 1) + [NEXT_DAY]:
        table.extend(make_df(spark, [(date, None, 1)], SCHEMA))
    assert len(get_data_file_mtimes(f"{output}/date={DAY}")) == 1
    assert collect_sorted_rows(table.read()) == [(DAY, None, 1), (NEXT_DAY, None, 1)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
