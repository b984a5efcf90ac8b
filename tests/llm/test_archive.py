"""Round-trip tests for the archive and WARC files, using synthetic records."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from reeltally.llm import archive, queries, warc
from tests.support import make_dataframe, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type: bytes, content_type: bytes, block: bytes) -> bytes:
    header_template = (
        b"WARC/1.0\r\nwarc-type:  %s\r\nContent-Type: %s\r\nCONTENT-LENGTH: %d\r\n\r\n"
    )
    return (
        header_template % (record_type, content_type, len(block)) + block + b"\r\n\r\n"
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_duplicate_payloads_become_revisits_of_smallest_page_id(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:1:0>\r\n\r\n"
    html_by_id = {
        7: warc_like_html,
        -3: warc_like_html,
        5: None,
        6: "",
        2: "other",
        None: "other",
    }
    rows = [
        (page_id, "http://a/\r\nWARC-Type: x", html)
        for page_id, html in html_by_id.items()
    ]
    make_dataframe(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    size = len(warc_like_html.encode())
    sha1 = digest(warc_like_html.encode())
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == [
        (None, 5, digest(b"other"), "revisit", 2),
        (-3, size, sha1, "response", None),
        (2, 5, digest(b"other"), "response", None),
        (5, 0, digest(b""), "response", None),
        (6, 0, digest(b""), "revisit", 5),
        (7, size, sha1, "revisit", -3),
    ]


def test_page_is_rebuilt_as_standard_warc_record(spark, tmp_path):
    pages = make_dataframe(spark, [(1, "http://a/b c", "<p>é")], PAGE_SCHEMA)
    archive.archive_pages(pages, str(tmp_path), datetime(2024, 5, 1, tzinfo=UTC))
    content_hash = hashlib.sha256("<p>é".encode()).hexdigest().upper()
    http_response = "HTTP/1.1 200 OK\nContent-Type: text/html; charset=utf-8\nContent-Length: 5\n\n<p>é"
    expected = (
        f"WARC/1.1\nWARC-Type: response\nWARC-Record-ID: <urn:page:1:{content_hash[:16]}>\n"
        "WARC-Date: 2024-05-01T00:00:00Z\nWARC-Target-URI: http://a/b%20c\n"
        f"WARC-Payload-Digest: sha1:{digest('<p>é'.encode())}\n"
        f"Content-Type: application/http; msgtype=response\nContent-Length: 83\n\n{http_response}\n\n"
    )
    ((rebuilt, _),) = collect_sorted_rows(archive.read_archive(spark, str(tmp_path)))
    assert rebuilt == expected.replace("\n", "\r\n").encode()


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_bytes_and_deduplicates_payloads(
    spark, tmp_path, compress
):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    responses = (
        b"HTTP/1.1 200 OK\r\nAge: %d\r\n\r\n%s" % (age, body) for age in (1, 2, 2)
    )
    records = [
        *(
            make_warc_record(b"response", b"application/http", block)
            for block in responses
        ),
        make_warc_record(b"resource", b"image/png", body),
        make_warc_record(b"warcinfo", b"text/plain", b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    archive.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/*.warc*"), f"{tmp_path}/kept"
    )
    assert spark.read.parquet(f"{tmp_path}/kept/payloads").count() == 2

    rebuilt = archive.read_archive(spark, f"{tmp_path}/kept")
    warc.write_warc_files(rebuilt, f"{tmp_path}/out", compress)
    rows = collect_sorted_rows(warc.read_warc_files(spark, f"{tmp_path}/out"))
    assert sorted(b"".join(row) + warc.RECORD_END for row in rows) == sorted(records)


def test_reading_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"resource", b"text/plain", b"payload")[:-6]
    )
    with pytest.raises(Exception, match="does not end where its length says"):
        warc.read_warc_files(spark, str(tmp_path)).count()


@pytest.mark.parametrize("damage", ["altered", "missing"])
def test_reading_corrupt_archive_raises(spark, tmp_path, damage):
    archive.archive_pages(
        make_dataframe(spark, [(1, None, "page")], PAGE_SCHEMA), f"{tmp_path}/good"
    )
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    payloads = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        "payload", lit(b"pagE")
    )
    payloads.limit(int(damage == "altered")).write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.read_archive(spark, f"{tmp_path}/bad").collect()


def test_digest_collision_raises(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        archive, "_address", lambda payload: payload.substr(1, 1).alias("address")
    )
    pages = make_dataframe(spark, [(1, "", "ab"), (2, "", "ac")], PAGE_SCHEMA)
    with pytest.raises(ValueError, match="same digest"):
        archive.archive_pages(pages, str(tmp_path))
