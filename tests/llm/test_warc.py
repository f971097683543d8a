"""Tests WARC write/read round trips and the assembly of records into captures. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabledger.llm.corpus import PAGE_SCHEMA
from cabledger.llm.warc import (
    archived_pages,
    assemble_captures,
    list_archives,
    read_records,
    write_archives,
)
from tests.llm.support import generate_unique_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAYLOAD_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né\x00"


def expected_pages(pages):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    for page_id, payload in payloads:
        original_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )


def record(record_type, record_id, *concurrent_to, block=""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}"
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_sample_matches_reference(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert_same_rows(archived_pages(spark, sample_dir), expected_pages(pages))


def test_handles_revisits_and_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/\r\nWARC-Type: x", PAYLOAD_WITH_WARC_HEADER),
    ]
    rows += [
        (4, "http://b.example/ü", generate_unique_text(1, 400_000)),
        (None, "http://c.example", "same"),
    ]
    rows += [(page_id, "http://c.example", "same") for page_id in range(5, 60)]
    table = make_df(spark, rows, PAGE_SCHEMA).toArrow()
    pq.write_table(
        pa.concat_tables([table, table.slice(1, 2)]), tmp_path / "pages.parquet"
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)), expected_pages(table.to_pylist())
    )


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(
        make_df(spark, [], PAGE_SCHEMA).toArrow(), tmp_path / "pages.parquet"
    )
    assert archived_pages(spark, str(tmp_path)).isEmpty()


def test_payloads_round_trip_with_per_record_gzip(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", f"{page_id}{PAYLOAD_WITH_WARC_HEADER}")
        for page_id in range(20)
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA)).coalesce(1)
    output_dir = tmp_path / "an archive"
    manifest_df = write_archives(pages_df, str(output_dir), archive_bytes=4000)
    files = list(output_dir.glob("*.warc.gz"))
    assert manifest_df.count() == len(files) > 1
    first_member = zlib.decompressobj(31).decompress(files[0].read_bytes())
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and b"response" not in first_member
    )

    (output_dir / "left-by-a-lost-task.warc.gz").write_bytes(
        files[0].read_bytes()[:500]
    )
    captures_df = assemble_captures(read_records(manifest_df))
    result = captures_df.selectExpr(
        "response.target_uri",
        "response.payload",
        "requests.http_head",
        "metadata.payload",
    )
    expected = [
        (
            url,
            html.encode(),
            [f"GET /{page_id} HTTP/1.1\r\nHost: a.example"],
            [b"page-id: %d\r\n" % page_id],
        )
        for page_id, url, html in rows
    ]
    assert_same_rows(result, expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(1, "u1", "ab"), (2, "u2", "ab"), (3, "u3", "abc"), (4, "u4", "abc")],
        PAGE_SCHEMA,
    )
    records_df = read_records(
        write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    )
    assert_same_rows(
        records_df.where("record_type = 'revisit'").select("target_uri"), [("u3",)]
    )


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    first_records = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("response", "r1", "q1", "m1", "absent"),
    ]
    second_records = [
        record("metadata", "m1", "r1"),
        record("metadata", "m2", "r1", "r2"),
        record("request", "q2", "r2"),
    ]
    second_records += [
        record("revisit", "r2"),
        record("response", "r3"),
        record("request", "q4", "lost"),
        *first_records,
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*first_records, record("request", "alone")])
    )
    (tmp_path / "b c.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))
    captures_df = assemble_captures(
        read_records(list_archives(spark, f"{tmp_path}/*.warc*"))
    )
    result = captures_df.select(
        "capture_id", "response.record_type", "requests.record_id", "metadata.record_id"
    )
    expected = [
        ("<r1>", "response", ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", "revisit", ["<q2>"], ["<m2>"]),
        ("<r3>", "response", [], []),
        ("<lost>", None, ["<q4>"], []),
        ("<alone>", None, ["<alone>"], []),
    ]
    assert_same_rows(result.toDF("id", "type", "requests", "metadata"), expected)


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record("response", "r", block="0123456789")[:-9])
    with pytest.raises(Exception, match="cut off"):
        read_records(list_archives(spark, str(tmp_path))).collect()
