"""Feed monitoring jobs. Each expects all records for the dates it processes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.time_parsing import is_real_date
from kerbclock.operators.quality import check_records, failing_records, quality_report
from kerbclock.operators.sketches import estimate_polls, sketch_polls
from kerbclock.sources.scratch import materialize
from kerbclock.sources.warehouse import Warehouse


def check_quality(records: DataFrame, output_folder: str) -> DataFrame:
    """Write records that fail a quality check to ``failing_records``; return a report per date."""
    checked = materialize(check_records(records))
    table = Warehouse(records.sparkSession, output_folder).failing_records
    checked_partitions = table.partitions_of(checked) if table.exists() else ()
    table.replace_partitions(failing_records(checked), checked_partitions)
    return quality_report(checked)


def summarise_polls(records: DataFrame, output_folder: str) -> DataFrame:
    """Write the records' daily ``poll_sketches``, and return estimates over all stored dates."""
    table = Warehouse(records.sparkSession, output_folder).poll_sketches
    day = F.when(is_real_date("date"), F.col("date")).otherwise("unreadable")
    table.replace_partitions(sketch_polls(records).withColumn("day", day))
    return estimate_polls(table.read())
