import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbclock.llm.arc import read_arc, to_warc_records
from kerbclock.llm.archive_files import read_archive_files
from kerbclock.llm.warc import mark_revisits, read_warc, with_originals, write_warc
from tests.llm.corpus import with_clashing_columns
from tests.support.comparison import collect_sorted_column, collect_sorted_rows

# All captures in this file are synthetic, and some are deliberately corrupted.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FAKE_RECORD_HEADERS = b"\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\0"


def record(url, content, version=1, date="19961104142103", content_type="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 crawl.arc" if version == 2 else ""
    )
    header = f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n"
    return header.encode() + content + b"\n"


def description(version=1):
    content = (
        b"%d 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
        % version
    )
    return record("filedesc://crawl.arc", content, version, content_type="text/plain")


def make_files_df(spark, *contents):
    rows = [(f"folder/{index}.arc", content) for index, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary")


def convert_arc_to_warc(spark, *records):
    return to_warc_records(
        read_arc(make_files_df(spark, description() + b"".join(records)))
    )


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_arc_v1_and_v2_using_declared_record_lengths(spark, version, pack):
    records = [
        description(version),
        record(
            "http://a.example/with space", HTTP_HEADER + FAKE_RECORD_HEADERS, version
        ),
        record(
            "dns:a.example",
            b"192.0.2.1",
            version,
            content_type="text/dns; charset=ascii",
        ),
    ]
    content = b"".join(map(pack, records))
    _, page, dns_lookup = (
        read_arc(make_files_df(spark, content)).orderBy("offset").collect()
    )
    assert (page.version, page.offset, page.fault) == (version, len(records[0]), None)
    assert (page.url, page.http_head, page.payload) == (
        "http://a.example/with space",
        HTTP_HEADER,
        FAKE_RECORD_HEADERS,
    )
    assert (page.status, page.location) == ("200" if version == 2 else None, None)
    assert page.captured_at == "1996-11-04T14:21:03Z"
    assert (dns_lookup.content_type, dns_lookup.http_head) == (
        "text/dns; charset=ascii",
        None,
    )


def test_reports_corrupt_arc_records_and_continues_reading(spark):
    valid_record = record("http://good.example/", HTTP_HEADER + b"fine")
    corrupt_files = make_files_df(
        spark,
        description() + b"not a header\nnor this\n" + valid_record,
        description()
        + record("http://late.example/", b"x", date="19970231000000")
        + valid_record[:-3],
        gzip.compress(description()) + gzip.compress(valid_record)[:12],
        b"",
        None,
    )
    records = read_arc(with_clashing_columns(corrupt_files)).filter("NOT offset <=> 0")
    assert collect_sorted_rows(records, "path", "url", "fault") == [
        ("folder/0.arc", None, "bad_header"),
        ("folder/0.arc", "http://good.example/", None),
        ("folder/1.arc", "http://good.example/", "truncated"),
        ("folder/1.arc", "http://late.example/", "bad_date"),
        ("folder/2.arc", None, "bad_gzip"),
    ]
    assert collect_sorted_column(to_warc_records(records), "truncated") == [
        None,
        "unspecified",
    ]


def test_warc_conversion_generates_ids_dates_types_and_digests(spark):
    page = record("http://a.example/x y", HTTP_HEADER + b"hi")
    download = record("ftp://b/", b"f")
    records = convert_arc_to_warc(spark, page, download)
    by_type = {row.record_type: row for row in records.collect()}
    uuid_name = f"0.arc {len(description())} http://a.example/x y 19961104142103"
    assert by_type.keys() == {"warcinfo", "response", "resource"}
    assert by_type["response"][:8] == (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "response",
        "1996-11-04T14:21:03Z",
        "http://a.example/x%20y",
        "192.0.2.1",
        "application/http; msgtype=response",
        None,
        hashlib.sha1(b"hi").hexdigest(),
    )


def test_large_duplicate_payloads_become_revisits_of_earliest_or_preferred_capture(
    spark,
):
    large = HTTP_HEADER + b"x" * 1000
    small = HTTP_HEADER + b"x" * 999
    captures = {
        "a": (large, 1999),
        "b": (large, 1997),
        "c": (large, 1998),
        "d": (small, 1997),
    }
    captures["e"] = captures["d"]
    records = convert_arc_to_warc(
        spark,
        *(
            record(f"http:{url}", content, date=f"{year}01010000")
            for url, (content, year) in captures.items()
        ),
    )
    for precedence, original_url in ((None, "b"), (F.col("target_uri"), "c")):
        marked = mark_revisits(with_clashing_columns(records), precedence)
        marked = with_originals(marked, "target_uri")
        revisits = marked.filter("record_type = 'revisit'")
        assert collect_sorted_rows(
            revisits, "target_uri", "original.target_uri", "http_head", "payload"
        ) == [
            (f"http:{url}", f"http:{original_url}", HTTP_HEADER, b"")
            for url in "abc"
            if url != original_url
        ]


def test_tied_duplicates_keep_exactly_one_response(spark):
    records = convert_arc_to_warc(
        spark, *[record("http://a.example/", HTTP_HEADER + b"x" * 1000)] * 3
    )
    types = collect_sorted_column(
        mark_revisits(records, F.lit(None).cast("int")), "record_type"
    )
    assert types == ["response", "revisit", "revisit", "warcinfo"]


def test_warc_files_use_standard_gzip_members_and_round_trip(spark, output):
    payloads = [b"", FAKE_RECORD_HEADERS, b"long " * 3_500_000]
    records = convert_arc_to_warc(
        spark,
        *(record("http://a.example/", HTTP_HEADER + payload) for payload in payloads),
    )
    write_warc(with_clashing_columns(records), output, records_per_file=3)

    members = []
    for path in Path(output).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    (fake_header_member,) = (
        member for member in members if FAKE_RECORD_HEADERS in member
    )
    digest = base64.b32encode(hashlib.sha1(FAKE_RECORD_HEADERS).digest())
    assert fake_header_member.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Payload-Digest: sha1:%s\r\n" % digest in fake_header_member
    block = HTTP_HEADER + FAKE_RECORD_HEADERS
    assert fake_header_member.endswith(
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    )

    reloaded = read_warc(read_archive_files(spark, output))
    columns = [*records.drop("payload").columns, "sha1(payload)"]
    assert collect_sorted_rows(reloaded, *columns) == collect_sorted_rows(
        records, *columns
    )
    assert set(collect_sorted_column(reloaded, "fault")) == {None}


def test_reports_corrupt_warc_records(spark):
    digest = b"WARC-Block-Digest: sha1:" + b"A" * 32
    bad_digest_record = b"WARC/1.0\r\n%s\r\nContent-Length: 1\r\n\r\nx\r\n\r\n" % digest
    content = (
        b"junk\n%sWARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: 9\r\n\r\nx"
        % bad_digest_record
    )
    assert collect_sorted_rows(
        read_warc(make_files_df(spark, content)), "offset", "record_type", "fault"
    ) == [
        (0, None, "bad_header"),
        (5, None, "bad_digest"),
        (5 + len(bad_digest_record), "resource", "truncated"),
    ]


def test_empty_input_produces_no_records(spark, output):
    write_warc(mark_revisits(to_warc_records(read_arc(make_files_df(spark)))), output)
    assert read_warc(read_archive_files(spark, output)).collect() == []
