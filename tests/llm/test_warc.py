"""Tests for WARC reading and writing. All records are synthetic, and some files are deliberately corrupted."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from gristwork.llm.queries import SCHEMAS
from gristwork.llm.warc import archive_pages, read_pages, read_warc, write_warc
from gristwork.llm.warc_records import compress_record
from gristwork.sources.tables import create_small_df
from tests.helpers import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TABLES, generate_prose, with_edge_case_rows

RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\nX-Note: two\r\n lines\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 25\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\na\r\n\r\nb\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Target-URI: http://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, either_join):
    pages = EDGE_CASE_TABLES["pages"]
    archive_pages(
        with_edge_case_rows(create_small_df(spark, pages, SCHEMAS["pages"])),
        str(tmp_path),
        file_bytes=1000,
    )
    pages_by_id = {
        page.page_id: page for page in read_pages(spark, str(tmp_path)).collect()
    }
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Date: ") == len(pages)
    for page_id, url, html in pages:
        page, payload = pages_by_id[page_id], (html or "").encode()
        first_id = (
            min(other_id for other_id, _, other_html in pages if other_html == html)
            if len(payload) >= 100
            else page_id
        )
        assert (page.record_type, page.refers_to) == (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        assert pages_by_id[first_id].payload == payload and (page.payload is None) == (
            first_id != page_id
        )
        assert (page.stated_bytes, page.stated_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        assert page.url == (url and url.replace("\r\n", "%0D%0A"))


def test_reads_third_party_files_into_balanced_partitions(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / ".left-by-a-lost-task.warc.gz").write_bytes(b"\x1f")
    records_df = read_warc(spark, tmp_path.as_uri(), min_partitions=2)
    assert records_df.rdd.getNumPartitions() == 2
    assert rows(
        records_df.select(
            "record_type", "target_uri", "headers.`x-note`", "http_head", "payload"
        )
    ) == rows(
        [
            ("warcinfo", None, None, None, b"info"),
            (
                "response",
                "http://a.example/",
                "two lines",
                "HTTP/1.1 200 OK",
                b"a\r\n\r\nb",
            ),
            ("metadata", "http://b.example/", None, None, b""),
        ]
        * 3
    )


@pytest.mark.parametrize(
    "condition, expected",
    [
        (
            "record_type IN ('warcinfo', 'metadata') AND content_length > 0",
            ["warcinfo"],
        ),
        ("NOT target_uri LIKE 'http://a%'", ["metadata"]),
        ("target_uri IS NULL", ["warcinfo"]),
        ("target_uri LIKE '%example%' AND length(payload) > 0", ["response"]),
    ],
)
def test_filter_pushdown_follows_sql_semantics(spark, tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    assert [
        row.record_type
        for row in read_warc(spark, f"{tmp_path}/a.warc", where=condition).collect()
    ] == expected


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    records_df = read_warc(spark, str(tmp_path), ["record_type"])
    union_df = records_df.filter("record_type = 'response'").union(
        records_df.filter("record_type = 'metadata'")
    )
    assert rows(union_df) == [("metadata",), ("response",)]
    assert records_df.count() == 3


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = (
        compress_record({"WARC-Type": "request"}, generate_prose(1, 5000).encode(), 6)[
            :-100
        ]
        + b"\xff" * 100
    )
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + compress_record({"WARC-Type": "resource"}, b"sound", 6)
    )
    filtered_df = read_warc(
        spark,
        str(tmp_path),
        ["record_type", "payload"],
        F.col("record_type") == "resource",
    )
    assert rows(filtered_df) == [("resource", b"sound")]
    assert ") Filter" not in physical_plan(filtered_df)
    assert rows(read_warc(spark, str(tmp_path), ["record_type"])) == [
        ("request",),
        ("resource",),
    ]
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_archives_are_append_only(spark, tmp_path):
    records_df = spark.sql(
        "SELECT 'resource' AS record_type, map('X-Note', 'n') AS headers, X'00FF' AS payload"
    )
    for _ in range(2):
        write_warc(records_df, str(tmp_path))
    with pytest.raises(Exception, match="never overwritten"):
        records_df.write.format("warc").mode("overwrite").save(str(tmp_path))
    assert (
        rows(read_warc(spark, str(tmp_path), records_df.columns))
        == [("resource", ("n",), b"\x00\xff")] * 2
    )
