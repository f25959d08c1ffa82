"""Deduplicate, write and read WARC 1.1 records (ISO 28500).

A record is a row with the columns of ``HEADER_FIELDS``, a nullable ``http_head``, and a
``payload``. Digests are SHA-1, hex-encoded in columns and Base32-encoded in files.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.frames import repartition_for_skew_join
from kerbclock.llm.archive_files import parse_files, read_up_to, split_http
from kerbclock.llm.batches import iter_slices
from kerbclock.llm.columns import unique_column_name
from kerbclock.shipping import ship_library
from kerbclock.sources.scratch import materialize
from kerbclock.sources.storage import Storage

# Maps each column name to its WARC header field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_COLUMN_BY_HEADER = {field.lower(): column for column, field in HEADER_FIELDS.items()}
_DIGESTS = ("payload_digest", "block_digest")
_SHA1 = re.compile("sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
# Rename in parallel: each rename is a copy on an object store, and a crawl has many files.
_MAX_CONCURRENT_RENAMES = 32


def mark_revisits(
    records: DataFrame, precedence: Column | None = None, min_bytes: int = 1000
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes`` by digest.

    The response with the highest ``precedence`` (by default the earliest) keeps its payload. Nulls
    rank lowest and the record id breaks ties. The others become revisits that refer to it and keep
    their own HTTP headers. Duplicate rows of the selected record all remain responses.
    """
    if precedence is None:
        precedence = -F.unix_seconds(F.col("date").try_cast("timestamp"))
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    temp_col = unique_column_name(records, "original")
    candidate = F.struct(
        precedence.alias("rank"), "record_id", "target_uri", "date", "payload_digest"
    )
    by_digest = records.filter(is_eligible).groupBy("payload_digest")
    originals = by_digest.agg(
        F.when(F.count("*") > 1, F.max(candidate)).alias(temp_col)
    ).select(temp_col)

    original = F.col(temp_col)
    is_duplicate = (
        is_eligible
        & (F.col("payload_digest") == original["payload_digest"])
        & (F.col("record_id") != original["record_id"])
    )
    joined = records.join(
        materialize(originals.filter(original.isNotNull())), is_duplicate, "left"
    )
    is_revisit = original.isNotNull()
    revisit_columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": original["record_id"],
        "refers_to_uri": original["target_uri"],
        "refers_to_date": original["date"],
    }
    return joined.withColumns(revisit_columns).drop(temp_col)


def _gzip_record(record: dict, compression_level: int) -> bytes:
    """Serialise a record as a separate gzip member, so an index can reference it by offset."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    record["block_digest"] = hashlib.sha1(block).hexdigest()
    lines = ["WARC/1.1"]
    for column, field in HEADER_FIELDS.items():
        if (value := record.get(column)) is not None:
            if column in _DIGESTS:
                value = f"sha1:{base64.b32encode(bytes.fromhex(value)).decode()}"
            lines.append(f"{field}: {value.translate(_LINE_BREAK_ESCAPES)}")
    lines += [f"Content-Length: {len(block)}", "", ""]
    return gzip.compress(
        "\r\n".join(lines).encode() + block + b"\r\n\r\n", compression_level, mtime=0
    )


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's final zero byte, which Spark's text writer restores as the separator.

    This is the most significant byte of the uncompressed size. If it is nonzero, an empty gzip
    member is appended first.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 20_000,
    compression_level: int = 4,
) -> None:
    """Write ``.warc.gz`` files to a new directory using Spark's commit protocol.

    Failed or retried tasks therefore leave no partial or duplicate output. Null and missing header
    columns are omitted, a null payload is written as empty, and non-WARC columns are ignored.
    """
    spark = records.sparkSession
    ship_library(spark)

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                members = (
                    _gzip_record(record, compression_level)
                    for record in batch[row_slice].to_pylist()
                )
                yield pa.record_batch(
                    {"member": list(map(_strip_trailing_zero_byte, members))}
                )

    header_columns = [column for column in HEADER_FIELDS if column in records.columns]
    serialised = records.select(*header_columns, "http_head", "payload").mapInArrow(
        serialise, "member binary"
    )
    writer = serialised.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        str(output_dir), "none", lineSep="\0"
    )
    storage = Storage(spark)
    part_files = storage.part_files(output_dir)
    warc_paths = (f"{file.removesuffix('.txt')}.warc.gz" for file in part_files)
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(storage.rename, part_files, warc_paths))


def _sha1_digest_to_hex(digest: str | None) -> str | None:
    """Convert a ``sha1:``-prefixed digest to plain hex. Return None for other algorithms."""
    match = _SHA1.fullmatch((digest or "").lower())
    return match and (match[1] or base64.b32decode(match[2].upper()).hex())


def _read_fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Return the header fields up to the next blank line and the number of bytes consumed."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    header = b"".join(lines)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (field.partition(":") for field in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}, len(header) + len(
        line
    )


def _parse(stream: BinaryIO) -> Iterator[dict]:
    position, is_resyncing = 0, False
    while line := stream.readline():
        fields, n_bytes = _read_fields(stream) if line.startswith(b"WARC/") else ({}, 0)
        offset = position
        position = position + len(line) + n_bytes
        if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "fault": "bad_header"}
            continue
        block = read_up_to(stream, int(length))
        position = position + len(block)
        is_resyncing = False
        record = {
            _COLUMN_BY_HEADER[name]: value
            for name, value in fields.items()
            if name in _COLUMN_BY_HEADER
        }
        record |= {
            column: _sha1_digest_to_hex(record.get(column)) for column in _DIGESTS
        }
        if len(block) < int(length):
            record["fault"] = "truncated"
        elif record["block_digest"] not in (None, hashlib.sha1(block).hexdigest()):
            record["fault"] = "bad_digest"
        is_http = record.get("content_type", "").startswith("application/http")
        yield {
            "offset": offset,
            **record,
            **(split_http(block) if is_http else {"payload": block}),
        }


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files, given as ``path`` and ``content`` columns, into one row per record.

    ``fault`` is null for a valid record, otherwise ``bad_header``, ``truncated``, ``bad_digest`` or
    ``bad_gzip``. After a bad header, parsing resumes at the next record.
    """
    return parse_files(
        files, _parse, ", ".join(f"{column} string" for column in HEADER_FIELDS)
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a revisit refers to, or null."""
    key_col = unique_column_name(records, "key")
    values_col = unique_column_name(records, "values")
    originals = (
        records.groupBy("record_id")
        .agg(F.max(F.struct(*columns)))
        .toDF(key_col, values_col)
    )
    # refers_to is null for most records, so fall back to record_id to avoid null-key skew.
    join_key = F.coalesce("refers_to", "record_id")
    joined = records.join(
        repartition_for_skew_join(originals), join_key == F.col(key_col), "left"
    )
    original = F.when(F.isnotnull("refers_to"), F.col(values_col))
    return joined.withColumn("original", original).drop(key_col, values_col)
