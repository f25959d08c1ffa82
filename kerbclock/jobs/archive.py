"""Lossless compaction of many small raw files into a few large archive files."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbclock.functions.clock import format_date
from kerbclock.schemas import FILE_KEY
from kerbclock.sources.raw_folder import packed_files, superseded_files


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived files don't match the source files."""


def _totals_by_date(files: DataFrame) -> list[Row]:
    checksum = F.xxhash64("file_path", "content").cast("decimal(20,0)")
    totals = files.groupBy("landing_date").agg(
        F.count("*").alias("files"),
        F.sum(F.octet_length("content")).alias("bytes"),
        F.sum(checksum).alias("checksum"),
    )
    return sorted(totals.collect())


def archive_files(files: DataFrame, archive_folder: str) -> DataFrame:
    """Add files to the archive, reconcile it with the source, and return the archive's manifest.

    Corrupt and duplicate files are included. The archive is append-only, and source files are not
    modified. It can be read as a raw folder in the ``packed`` layout, which exposes only the latest
    version of a file that was archived more than once.
    """
    archive = packed_files(files.sparkSession, archive_folder)
    dated_files = files.withColumn("landing_date", format_date("modified_at"))
    archive.insert_missing(dated_files, FILE_KEY)
    versions = archive.read().select(*FILE_KEY).join(files, "file_path", "left_semi")
    latest_modified_at = F.max("modified_at").over(Window.partitionBy("file_path"))
    old_versions = (
        versions.withColumn("newest", latest_modified_at)
        .filter("modified_at < newest")
        .drop("newest")
    )
    superseded = superseded_files(files.sparkSession, archive_folder)
    if not (newly_superseded := old_versions.subtract(superseded.read())).isEmpty():
        superseded.append(newly_superseded)

    expected_totals = _totals_by_date(dated_files)
    archived = archive.read([totals.landing_date for totals in expected_totals])
    actual_totals = _totals_by_date(archived.join(files, list(FILE_KEY), "left_semi"))
    if actual_totals != expected_totals:
        raise ArchiveMismatchError(
            f"{archive_folder} holds {actual_totals} but was given {expected_totals}"
        )

    content = F.col("content").cast("binary")
    return archive.read().select(
        *FILE_KEY,
        "landing_date",
        F.octet_length(content).cast("bigint").alias("content_bytes"),
        F.sha2(content, 256).alias("content_sha256"),
    )
