"""Convert legacy ARC web archives, versions 1 and 2, to WARC records.

An ARC file starts with a ``filedesc://`` record whose content declares the version. Every record
has a header line of version-specific fields, ending with the length of the content that follows.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.llm.archive_files import parse_files, read_up_to, split_http
from kerbclock.llm.columns import let

# Header line fields. Old crawlers left spaces in URLs and content types.
_FIRST_FIELDS = rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.*?) "
_VERSION_2_FIELDS = (
    rb"(?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ "
)
_LAST_FIELD = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(_FIRST_FIELDS + _LAST_FIELD),
    2: re.compile(_FIRST_FIELDS + _VERSION_2_FIELDS + _LAST_FIELD),
}
_COLUMNS = (
    "version int, url string, ip string, date string, content_type string, "
    "status string, checksum string, location string"
)
_FILEDESC_PREFIX = "filedesc:"


def _parse(stream: BinaryIO) -> Iterator[dict]:
    version, position, resyncing = 1, 0, False
    while line := stream.readline():
        offset, position = position, position + len(line)
        is_filedesc = line.startswith(_FILEDESC_PREFIX.encode())
        header = _HEADER_LINES[1 if is_filedesc else version].fullmatch(line)
        if not header:
            if line.strip() and not resyncing:
                resyncing = True
                yield {"offset": offset, "fault": "bad_header"}
            continue
        content = read_up_to(stream, int(header["length"]))
        position = position + len(content)
        resyncing = False
        if is_filedesc:
            version = 2 if content.startswith(b"2 ") else 1
            header = _HEADER_LINES[version].fullmatch(line) or header
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
            if value != b"-"
        }
        fault = "truncated" if len(content) < int(fields.pop("length")) else None
        record = {"offset": offset, "version": version, "fault": fault}
        yield record | fields | split_http(content)


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC files, given as ``path`` and ``content``, into records with their header fields.

    Malformed data is never silently dropped. Each unparseable section yields one row with ``fault``
    set to ``bad_header``, and parsing resumes at the next header line. Incomplete records are
    flagged ``truncated``, and those with an invalid date ``bad_date``. Fields given as ``-`` are
    null. ``captured_at`` is the date as an ISO 8601 string in UTC.
    """
    records = parse_files(files, _parse, _COLUMNS)
    iso_timestamp = F.regexp_replace(
        F.rpad("date", 14, "0"), r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    is_valid_date = iso_timestamp.try_cast("timestamp_ntz").isNotNull()
    return records.withColumns(
        {
            "captured_at": F.when(is_valid_date, F.concat(iso_timestamp, F.lit("Z"))),
            "fault": F.coalesce("fault", F.when(~is_valid_date, "bad_date")),
        }
    )


def _uuid5(name: Column) -> Column:
    """Return a version 5 UUID in the URL namespace (RFC 4122)."""
    namespace = F.unhex(F.lit("6ba7b8119dad11d180b400c04fd430c8"))

    def format_uuid(digest: Column) -> Column:
        variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        groups = [
            digest.substr(*part)
            for part in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return F.format_string("%s-%s-5%s-%s%s-%s", *groups[:3], variant, *groups[3:])

    return let(F.sha1(F.concat(namespace, name.cast("binary"))), format_uuid)


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Convert each :func:`read_arc` record that has a header and a valid date to a WARC record.

    A ``filedesc`` record becomes a ``warcinfo``, an HTTP or DNS response a ``response``, and
    anything else a ``resource``. The id is derived from the file name and the record's offset, URL
    and date, so converting a file again, even from another folder, produces the same ids.
    """
    is_filedesc = F.col("url").startswith(_FILEDESC_PREFIX)
    is_http = F.isnotnull("http_head")
    record_key = F.concat_ws(
        " ", F.substring_index("path", "/", -1), "offset", "url", "date"
    )
    record_type = (
        F.when(is_filedesc, "warcinfo")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = F.when(is_http, "application/http; msgtype=response").otherwise(
        F.coalesce(
            F.nullif("content_type", F.lit("no-type")),
            F.lit("application/octet-stream"),
        )
    )
    return arc_records.filter("captured_at IS NOT NULL").select(
        F.concat(F.lit("<urn:uuid:"), _uuid5(record_key), F.lit(">")).alias(
            "record_id"
        ),
        record_type.alias("record_type"),
        F.col("captured_at").alias("date"),
        F.when(~is_filedesc, F.replace("url", F.lit(" "), F.lit("%20"))).alias(
            "target_uri"
        ),
        F.when(~is_filedesc, F.nullif("ip", F.lit("0.0.0.0"))).alias("ip"),
        content_type.alias("content_type"),
        F.when(F.col("fault") == "truncated", "unspecified").alias("truncated"),
        F.when(~is_filedesc, F.sha1("payload")).alias("payload_digest"),
        "http_head",
        "payload",
    )
