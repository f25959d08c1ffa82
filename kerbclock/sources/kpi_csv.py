"""Read and write the daily KPIs as a single sorted CSV file for dashboards."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.frames import empty_dataframe
from kerbclock.schemas import DAILY_KPIS, REPORT_ORDER, column_names
from kerbclock.sources.scratch import cached, materialize
from kerbclock.sources.storage import Storage, join_path

FILE_NAME = "daily_kpis.csv"

# Use RFC 4180 quoting, preserve whitespace, and write nulls and empty strings as empty fields.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_kpi_csv(kpis: DataFrame, folder: str) -> str | None:
    """Replace ``daily_kpis.csv`` in the folder and return its path. Without rows, write nothing.

    The cluster sorts and formats the rows into ordered parts. All that is left to do in one place
    is to join their bytes, and the result takes the old file's place only once it is whole.
    """
    columns = column_names(DAILY_KPIS)
    storage = Storage(kpis.sparkSession)
    with cached(kpis.select(*columns)) as df:
        if df.isEmpty():
            return None
        with storage.staging_folder(folder) as staging:
            parts_dir = join_path(staging, "parts")
            merged_file = join_path(staging, FILE_NAME)
            df.orderBy(*REPORT_ORDER).write.options(**_CSV_OPTIONS).csv(parts_dir)
            header = ",".join(columns) + "\n"
            storage.concatenate(
                header.encode(), storage.part_files(parts_dir), merged_file
            )
            storage.publish(merged_file, join_path(folder, FILE_NAME))
    return join_path(folder, FILE_NAME)


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check whether any line has an odd number of quotes, meaning it ends inside a quoted field."""
    quote_count = F.regexp_count("value", F.lit('"'))
    return (
        not spark.read.text(path, lineSep="\n").filter(quote_count % 2 == 1).isEmpty()
    )


def _number_in_file_order(scan: DataFrame) -> DataFrame:
    """Add ``row_no`` to a single-file scan, using per-split row counts to avoid a sort."""
    # Materialize first, because input splits are recomputed whenever the executor count changes.
    df = materialize(
        scan.selectExpr(
            "*",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS id",
        )
    )
    splits = sorted(df.groupBy("split").agg(F.min("id"), F.count("*")).collect())
    first_rows = accumulate((row_count for _, _, row_count in splits), initial=1)
    offsets = [
        first_row - first_id for (_, first_id, _), first_row in zip(splits, first_rows)
    ]
    offset_by_split = F.map_from_arrays(
        F.lit([block_start for block_start, _, _ in splits]).cast("array<bigint>"),
        F.lit(offsets).cast("array<bigint>"),
    )
    return df.select(
        (F.col("id") + offset_by_split[F.col("split")]).alias("row_no"), *scan.columns
    )


def read_kpi_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's KPI file, adding each row's 1-based position as ``row_no``.

    The file is read in parallel splits unless a field contains a line break, because multiline
    CSV is not splittable.
    """
    path = join_path(folder, FILE_NAME)
    if not Storage(spark).exists(path):
        return empty_dataframe(spark, f"row_no bigint, {DAILY_KPIS}")
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=_has_multiline_records(spark, path)
    )
    return _number_in_file_order(
        reader.csv(path, DAILY_KPIS, header=True, mode="FAILFAST")
    )
