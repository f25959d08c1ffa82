"""Helpers shared by the ARC and WARC readers: gzip, bounded reads and HTTP message splitting."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbclock.shipping import ship_library

_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 1 << 22
_RECORD_OVERHEAD_BYTES = 512


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file's ``path`` and ``content``. Files are not split across tasks."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    return files.select("path", "content")


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks to avoid over-allocating if the stream is shorter."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(content: bytes) -> dict[str, bytes | None]:
    """Split into ``http_head`` (with blank line) and ``payload``. Non-HTTP data is all payload."""
    if not content.startswith(b"HTTP/"):
        return {"http_head": None, "payload": content}
    blank_line = _END_OF_HTTP_HEAD.search(content)
    end = blank_line.end() if blank_line else len(content)
    return {"http_head": content[:end], "payload": content[end:]}


def _iter_records(
    content: bytes, parse: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from parse(
            gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
        )
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield {"fault": "bad_gzip"}


def parse_files(
    files: DataFrame, parse: Callable[[BinaryIO], Iterator[dict]], columns_ddl: str
) -> DataFrame:
    """Stream the records from each file, plain or gzipped, in batches of bounded size.

    Besides ``columns_ddl``, a record has its file's ``path``, its ``offset`` in the decompressed
    bytes, an ``http_head``, a ``payload`` and a ``fault``. Corrupt or truncated gzip data ends the
    file with a row whose fault is ``bad_gzip``. A null or empty file yields no records.
    """
    ship_library(files.sparkSession)
    schema = StructType.fromDDL(
        f"path string, offset long, {columns_ddl}, http_head binary, payload binary, fault string"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(content.as_py() or b"", parse):
                    buffer.append({"path": path, **record})
                    n_bytes += len(record.get("payload", b"")) + _RECORD_OVERHEAD_BYTES
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.select("path", "content").mapInArrow(read_records, schema)
