"""Tests for reading and writing WARC files. The hand-built archives are synthetic, and most are deliberately corrupt."""

import gzip
import hashlib
import http.client
import io
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import pytest

from ledgersift.llm import queries
from ledgersift.llm.warc import read_captures, write_archives
from ledgersift.llm.warc.framing import (
    build_chunked_response,
    format_record,
    extract_http_payload,
    parse_records,
)
from ledgersift.llm.warc.streams import read_file_chunks, open_files
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import make_df, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
PAYLOAD = bytes(range(256)) * 4


def segments(page_id, total_off_by=0):
    block = build_chunked_response(PAYLOAD, 70)
    first_segment, *continuations = (
        block[start : start + 100] for start in range(0, len(block), 100)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{page_id}>",
        "Page-ID": page_id,
    }
    records = [format_record(headers | {"WARC-Segment-Number": 1}, first_segment)]
    for number, segment in enumerate(continuations, 2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": f"<{page_id}>",
            "WARC-Segment-Number": number,
        }
        total_length = (
            len(block) + total_off_by if number == len(continuations) + 1 else None
        )
        records.append(
            format_record(
                headers | {"WARC-Segment-Total-Length": total_length}, segment
            )
        )
    return records


@pytest.mark.parametrize(
    "message, payload",
    [
        (
            CHUNKED_HEADERS
            + b"3;note=x\r\na\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n",
            b"a\r\n0123456789",
        ),
        (CHUNKED_HEADERS + b"0\r\n\r\n", b""),
        (CHUNKED_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_HEADERS + b"f" * 40 + b"\r\nabc", None),
        (b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (b"not http", b"not http"),
    ],
)
def test_extract_http_payload_handles_transfer_encoding(message, payload):
    assert extract_http_payload(message) == payload


def test_stdlib_http_client_parses_chunked_response():
    response = http.client.HTTPResponse(
        SimpleNamespace(
            makefile=lambda _: io.BytesIO(build_chunked_response(PAYLOAD, 70))
        )
    )
    response.begin()
    assert response.chunked and response.read() == PAYLOAD


def test_edge_case_pages_round_trip(spark, large_plans, tmp_path):
    duplicate_html = "é" * 50
    long_html = random_text(random.Random(0), 100_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\x00"
    pages = [
        (page_id, f"http://a.example/{page_id}", duplicate_html)
        for page_id in range(20, 60)
    ] + [(None, "x", duplicate_html)]
    pages += [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "x" * 99),
        (4, "u", "x" * 99),
        (5, "a b\r\nc", warc_like_html),
    ]
    pages += [(6, "u", long_html), (6, "u", long_html), (7, "v", long_html)]
    write_archives(
        make_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "out"),
        segment_bytes=3000,
        chunk_bytes=700,
    )
    captures = read_captures(spark, str(tmp_path / "out"))
    expected = Counter()
    for page_id, url, html in pages:
        original_id = {duplicate_html: 20, long_html: 6}.get(html, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[
            page_id,
            "a%20b%0D%0Ac" if page_id == 5 else url,
            (html or "").encode(),
            *record_fields,
            None,
        ] += 1
    columns = ("page_id", "url", "payload", "record_type", "refers_to", "problem")
    assert Counter(collect_rows(captures.select(*columns))) == expected

    type_counts = Counter()
    for archive in (tmp_path / "out").glob("part-*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            [(headers, block, _)] = parse_records(
                io.BufferedReader(io.BytesIO(decompressor.decompress(remaining)))
            )
            assert decompressor.eof and len(block) <= 3000
            type_counts[headers["warc-type"]] += 1
            remaining = decompressor.unused_data
    assert (
        type_counts["response"] == 8
        and type_counts["revisit"] == 41
        and type_counts["continuation"] > 400
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    revisit_headers = {"WARC-Type": "revisit", "WARC-Refers-To": "<1>", "Page-ID": 8}
    bad_digest_headers = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": "sha256:" + "0" * 64,
        "Page-ID": 10,
    }
    records = [
        *segments(1),
        *segments(2),
        *segments(2)[1:] * 30,
        *segments(3)[:4],
        *segments(3)[5:],
    ]
    records += [
        *segments(4)[:-1],
        *segments(5, total_off_by=1),
        *segments(6)[1:],
        *segments(7),
        segments(11)[0],
    ]
    records += [
        segments(7)[3][:-6] + b"??\r\n\r\n",
        format_record(revisit_headers, b""),
        format_record(bad_digest_headers, b"abc"),
    ]
    records += [
        format_record(revisit_headers | {"WARC-Refers-To": "<3>", "Page-ID": 9}, b"")
    ]
    records += [format_record({"WARC-Type": "warcinfo"}, b"software: none")]
    random.Random(1).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(
        b"junk\nmore junk\n" + b"".join(records[::3]) + segments(12)[0][:-30]
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[1::3])))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2::3])) + b"\x1f\x8b\x08"
    )
    actual = collect_rows(
        read_captures(spark, str(tmp_path)).select("page_id", "payload", "problem")
    )
    assert Counter(actual) == Counter(
        [
            (1, PAYLOAD, None),
            (2, PAYLOAD, None),
            (3, None, "missing segment"),
            (4, None, "missing segment"),
            (5, None, "wrong total length"),
            (None, None, "missing first segment"),
            (7, None, "conflicting segments"),
            (8, PAYLOAD, None),
            (9, None, "missing original"),
            (10, b"abc", "wrong digest"),
            (11, None, "missing segment"),
            (12, None, "truncated record"),
            (None, None, "bytes outside a record"),
            (None, None, "broken compression"),
        ]
    )


def test_files_are_streamed_losslessly_in_small_chunks(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 50_000})
    random_bytes = random.Random(2).randbytes(1 << 20)
    files = {
        "a.warc": random_bytes,
        "b.warc.gz": random_bytes + b"\r",
        "c.gz": b"\r\r\n\r\r",
        "d.warc": b"\n",
        "e": random_bytes[:900],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks_df = read_file_chunks(spark, str(tmp_path), (".warc", ".gz"))
    streams = open_files(chunks_df.toArrow().to_batches(max_chunksize=3))
    assert {path.rpartition("/")[2]: stream.read() for path, stream in streams} == files
    max_chunk_size, num_file_tasks = (
        chunks_df.selectExpr("*", "spark_partition_id() AS task")
        .selectExpr("max(length(piece))", "count(DISTINCT file, task)")
        .first()
    )
    assert max_chunk_size < 10_000 and num_file_tasks == len(files)


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert collect_rows(read_captures(spark, str(tmp_path / "out"))) == []


def test_query_returns_every_payload(spark, medium_dir):
    expected, first_id_by_payload = [], {}
    for page_id, payload in run_sql(
        medium_dir, "SELECT page_id, encode(html) FROM pages ORDER BY page_id"
    ):
        is_original = (
            len(payload) < 100
            or first_id_by_payload.setdefault(payload, page_id) == page_id
        )
        record_fields = (
            ("response", None)
            if is_original
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
                None,
            )
        )
    assert sorted(collect_rows(queries.archived_pages(spark, medium_dir))) == expected
