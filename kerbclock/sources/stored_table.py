"""Partitioned file-based tables and their idempotent write operations."""

import re
import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kerbclock.frames import empty_dataframe, join_null_safe
from kerbclock.functions.clock import LOCAL_ZONE
from kerbclock.schemas import column_names
from kerbclock.sources.scratch import cached
from kerbclock.sources.storage import Storage, join_path

# Metadata log in which Spark's streaming file sink lists its committed files.
_SINK_LOG = "_spark_metadata"

# Writes are rebalanced, so a partition with up to this many writes isn't worth compacting.
FEW_WRITES = 4


def modified_since(since: datetime) -> dict[str, str]:
    """Return reader options that skip files last modified before the given local time."""
    cutoff = (since - timedelta(seconds=1)).isoformat(timespec="seconds")
    return {"modifiedAfter": cutoff, "timeZone": str(LOCAL_ZONE)}


@dataclass(frozen=True)
class StoredTable:
    """A fixed-schema table, partitioned first by date or into a fixed number of buckets.

    Partitions are replaced using dynamic partition overwrite: new files are staged and only
    committed once the whole job has succeeded. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ("date",)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return Storage(self.spark).exists(self.path)

    def _folder_of(self, partition: str, *subdirs: str) -> str:
        return join_path(self.path, f"{self.partition_by[0]}={partition}", *subdirs)

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        path_options = (
            {} if folders == [str(self.path)] else {"basePath": str(self.path)}
        )
        df = self.spark.read.load(
            folders, self.format, self.schema, **path_options, **self.options
        )
        return df.selectExpr(*column_names(self.schema))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing files in the others."""
        if partitions is None:
            return self._load([str(self.path)] if self.exists() else [])
        storage = Storage(self.spark)
        if storage.exists(join_path(self.path, _SINK_LOG)):
            return self.read().filter(F.col(self.partition_by[0]).isin(*partitions))
        return self._load(
            list(filter(storage.exists, map(self._folder_of, partitions)))
        )

    def stored_since(self, since: datetime) -> "StoredTable":
        """Return a view for reading that skips files written before the given local time."""
        return replace(self, options={**self.options, **modified_since(since)})

    def stored_partitions(self, *subdirs: str) -> list[str]:
        """List existing partition values, optionally only those containing the path ``subdirs``."""
        paths = Storage(self.spark).glob(self._folder_of("*", *subdirs))
        return sorted(
            path.split("/")[-1 - len(subdirs)].split("=")[1] for path in paths
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values. Dates and buckets are few enough to collect."""
        values = df.select(self.partition_by[0]).distinct().collect()
        return sorted(str(value) for (value,) in values)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        balanced = df.selectExpr(*column_names(self.schema)).hint(
            "rebalance", *self.partition_by
        )
        writer = balanced.write.format(self.format).options(**self.options)
        return writer.partitionBy(*self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append the rows as new files."""
        # Use a random attempt ID: a job commits all finished tasks with its ID, even a killed job's.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").save(str(self.path))

    def replace_partitions(self, df: DataFrame, covering: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        A partition listed in ``covering`` is truncated if ``df`` has no rows for it.
        """
        storage = Storage(self.spark)
        old_files = {
            path: storage.part_files(path) for path in map(self._folder_of, covering)
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(str(self.path))
        for folder, files in old_files.items():
            if files and storage.exists(files[0]):
                empty_df = empty_dataframe(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.save(folder, self.format, "overwrite", **self.options)

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not yet in their partition, without rewriting any files."""
        if self.exists():
            partitions = self.partitions_of(df)
            if not partitions:
                return
            df = join_null_safe(
                df, self.read(partitions).select(*key), key, "left_anti"
            )
        self.append(df)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows, replacing all existing rows with the same key. Matching is null-safe."""
        if not self.exists():
            self.replace_partitions(df)
            return
        with cached(df.selectExpr(*column_names(self.schema))) as changes:
            partitions = self.partitions_of(changes)
            if partitions:
                changed_keys = changes.select(*key).distinct()
                unchanged = join_null_safe(
                    self.read(partitions), changed_keys, key, "left_anti"
                )
                self.replace_partitions(unchanged.unionByName(changes))

    def record(self, df: DataFrame, key: Sequence[str], time_col: str) -> None:
        """Like :meth:`upsert`, for a log table in which each key has a fixed ``time_col`` value.

        Reads only the input's time range, and rewrites files only if an existing row changes.
        """
        if not self.exists():
            self.append(df)
            return
        start, end = df.selectExpr(
            f"string(min({time_col}))", f"string(max({time_col}))"
        ).first()
        existing = self.read(self.partitions_of(df)).filter(
            F.col(time_col).between(start, end)
        )
        with cached(
            df.selectExpr(*column_names(self.schema)).subtract(existing)
        ) as changes:
            if not join_null_safe(
                changes, existing.select(*key), key, "left_semi"
            ).isEmpty():
                self.upsert(df, key)
            elif not changes.isEmpty():
                self.append(changes)

    def remove(self, keys: DataFrame, partitions: Collection[str]) -> None:
        """Delete the rows matching any row of ``keys`` by rewriting the given partitions."""
        if partitions:
            remaining = join_null_safe(
                self.read(partitions), keys, keys.columns, "left_anti"
            )
            self.replace_partitions(remaining, covering=partitions)

    def _writes_into(self, partition: str) -> int:
        """Count the writes with files in a partition. One write's file names differ only by index."""
        files = Storage(self.spark).part_files(self._folder_of(partition))
        return len({re.sub(r"part-\d+|\.c\d+", "", path) for path in files})

    def extend(self, df: DataFrame) -> None:
        """Append to a date-partitioned table in which duplicate rows can safely be dropped.

        When a new date partition appears, the previous one is deduplicated and compacted.
        Compaction is skipped if that partition had only a few writes, as during a backfill.
        """
        existing_dates = self.stored_partitions()
        self.append(df)
        new_dates = set(self.stored_partitions()) - set(existing_dates)
        earlier_dates = (
            [date for date in existing_dates if date < new] for new in new_dates
        )
        closed_dates = {max(dates) for dates in earlier_dates if dates}
        if fragmented := {
            date for date in closed_dates if self._writes_into(date) > FEW_WRITES
        }:
            self.replace_partitions(self.read(fragmented).distinct())


@dataclass(frozen=True)
class BatchLog(StoredTable):
    """A table partitioned by date and batch ID, so a replayed batch overwrites its own output."""

    partition_by: Sequence[str] = ("date", "batch_id")

    def put_batch(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write a batch and return the date partitions that contain its rows."""
        self.replace_partitions(df.withColumn("batch_id", F.lit(batch_id)))
        return self.stored_partitions(f"batch_id={batch_id}")

    def read_batch(self, batch_id: int, dates: Collection[str]) -> DataFrame:
        """Read one batch from the given date partitions, each of which must contain that batch."""
        return self._load(
            [self._folder_of(date, f"batch_id={batch_id}") for date in dates]
        )
