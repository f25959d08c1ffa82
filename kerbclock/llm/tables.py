"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbclock.frames import get_scan_size_bytes
from kerbclock.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table because it may be a single row group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if get_scan_size_bytes(docs) < cores * _SMALL_BYTES_PER_CORE
        else docs
    )
