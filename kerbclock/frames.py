"""Shared DataFrame utilities, mostly for skew handling and performance."""

from collections.abc import Sequence
from functools import reduce
from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Maximum rows a single task may sort: about 600 MB of bus records.
MAX_TASK_ROWS = 2_500_000

_BLOCKS_PER_TASK = 256
_BLOOM_FILTER_WORDS = 1 << 20


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = (column.split() for column in schema.split(","))
    null_columns = [
        f"cast(NULL AS {data_type}) AS {name}" for name, data_type in fields
    ]
    return spark.range(1).selectExpr(*null_columns).limit(0)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Set an unbounded frame, keeping the ordering to share one sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Predicate pushdown inlines a projected expression into each filter. Spark doesn't push
    filters through a generator, even one that yields a single row.
    """
    return F.explode(F.array(value))


def get_scan_size_bytes(scan: DataFrame) -> int:
    """Return the total input size of a plain file scan, in bytes."""
    return scan._jdf.queryExecution().analyzed().stats().sizeInBytes()


def parallelize_scan(scan: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a file scan across all cores if it would leave most of them idle.

    JSON text compresses so well that a single split can take minutes to parse. Large inputs
    already have enough splits and are not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, unique_key)
        if 2 * scan.rdd.getNumPartitions() < cores
        else scan
    )


def _read_round_robin(
    scan: DataFrame, num_readers: int, rows_per_block: int
) -> DataFrame:
    """Read each Parquet split with several tasks, assigning row blocks to them round-robin."""
    # Offset by the file path hash so that small files don't all go to the first reader.
    block_id = f"hash(_metadata.file_path) + _metadata.row_index div {rows_per_block}"
    shards = (
        scan.filter(f"pmod({block_id}, {num_readers}) = {i}")
        for i in range(num_readers)
    )
    return reduce(DataFrame.union, shards)


def limit_rows_per_task(
    scan: DataFrame, fan_out: int = 1, target_rows: float = inf
) -> DataFrame:
    """Distribute a Parquet scan over more tasks if any task would have too many rows to sort.

    Splits don't bound row counts: they are based on compressed size and never divide a row group.
    A scan within the limit is not shuffled. Larger scans are repartitioned in blocks of adjacent
    rows, which avoids key skew. ``fan_out`` is the number of rows produced per input row before
    the sort.

    ``target_rows`` requests even smaller tasks. A split within the limit but above this target is
    read by several tasks, which is cheaper than a shuffle as long as there are few of them.
    """
    partition_counts = scan.groupBy(F.spark_partition_id()).count()
    max_partition_rows, total_rows = partition_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    limit = min(MAX_TASK_ROWS / fan_out, target_rows)
    if not total_rows or max_partition_rows <= limit:
        return scan
    if max_partition_rows * fan_out <= MAX_TASK_ROWS:
        return _read_round_robin(
            scan, ceil(max_partition_rows / limit), ceil(limit / _BLOCKS_PER_TASK)
        )
    # Blocks are hash-partitioned. Target half the limit to allow for uneven partitions.
    rows_per_task = limit / 2
    block_id = f"_metadata.row_index div {ceil(rows_per_task / _BLOCKS_PER_TASK)}"
    return scan.repartition(
        ceil(total_rows / rows_per_task),
        F.expr(f"xxhash64(_metadata.file_path, {block_id})"),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality. Each join key appears once in the result."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {name}" for key, name in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    if how in ("full", "right"):
        joined = joined.withColumns(
            {k: F.coalesce(k, name) for k, name in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may be null. Collisions are possible."""
    return F.expr(f"xxhash64({', '.join(keys)}) AS key_hash")


def filter_by_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose :func:`key_hash` is in ``hashes``, or drop them with ``left_anti``.

    Far more hashes than string keys fit under Spark's broadcast threshold, and below it rows are
    filtered without a shuffle. Use only where it is safe for collisions to match a few extra
    complete groups.
    """
    return df.select("*", key_hash(keys)).join(hashes, "key_hash", how).drop("key_hash")


def bloom_filter_by_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> DataFrame:
    """Keep rows whose :func:`key_hash` is in ``hashes``, plus false positives, without a shuffle.

    The hashes are broadcast as a Bloom filter of at most a million 64-bit words. Each hash sets
    three bits in one word. Ten million hashes give a false positive rate of about 6%.
    """
    word_index = f"key_hash & {_BLOOM_FILTER_WORDS - 1} AS sieve_word"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {n}) & 63))" for n in (40, 46, 52)
    )
    hash_masks = hashes.selectExpr(word_index, f"{mask} AS bits")
    bloom_filter = hash_masks.groupBy("sieve_word").agg(
        F.bit_or("bits").alias("sieve_bits")
    )
    return (
        df.select("*", key_hash(keys))
        .selectExpr("*", word_index)
        .join(F.broadcast(bloom_filter), "sieve_word")
        .filter(f"(({mask}) & ~sieve_bits) = 0")
        .select(*df.columns)
    )


def repartition_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to possibly skewed data on its grouping keys.

    Spark would otherwise reuse the aggregate's partitioning and be unable to split the skewed
    partition: skew join optimization requires both sides to come directly from a shuffle.
    """
    return aggregated.hint("rebalance")


def with_group_aggregates(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Join group aggregates onto each row, for groups that may be too large for a window."""
    return df.join(repartition_for_skew_join(df.groupBy(key).agg(*aggs)), key)


def get_grouping_id(grouping_set: Sequence[str], keys: Sequence[str]) -> int:
    """Return the ``grouping_id()`` value of a grouping set over ``keys``."""
    return int("".join("0" if key in grouping_set else "1" for key in keys), 2)


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count each group's rows per value, as ``frequency``, ``at_or_below`` and ``group_total``.

    Equal values are pre-aggregated before the shuffle, so an exact percentile sorts only a group's
    distinct values and never buffers its rows. ``extra_aggs`` are additional aggregates per value.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("frequency"), *extra_aggs
    )
    return value_counts.withColumns(
        {
            "at_or_below": F.sum("frequency").over(cumulative_window(window)),
            "group_total": F.sum("frequency").over(unbounded_window(window)),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`histogram` to the nearest-rank percentile given by ``percent``."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE at_or_below * 100 >= group_total * {percent})"
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in ``rank_col``. Only these move to one task."""
    row_number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")
