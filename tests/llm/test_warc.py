"""Tests for writing and reading WARC archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quarterbook.llm import warc, warc_format
from quarterbook.llm.corpus import TABLES
from quarterbook.sources.tables import create_literal_table
from tests.llm.samples import index_by_id

SHARED_TEXT = "é" * 500
WARC_LIKE_PAYLOAD = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 300


def segments_of(name, payload=b"x" * 250):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return list(
        warc_format.format_records(
            headers, warc_format.format_response({}, payload, 64), 100
        )
    )


def test_round_trip_with_revisits_segments_and_edge_case_rows(spark, tmp_path):
    pages = [
        *[
            (page_id, f"http://a.example/{page_id}", SHARED_TEXT)
            for page_id in (1, 2, 2, 9, 9, None)
        ],
        *[(page_id, "http://b.example/", "s" * 999) for page_id in (3, 4, 4)],
        (5, None, None),
        (6, "http://c.example/a b\r\nWARC-Type: revisit", ""),
        (7, "http://d.example/語", WARC_LIKE_PAYLOAD),
    ]
    pages_df = (
        create_literal_table(spark, pages, TABLES["pages"])
        .repartition(3)
        .withColumn("payload", lit(1))
    )
    warc.write_archives(
        pages_df, str(tmp_path / "out"), segment_bytes=700, archive_bytes=2100
    )
    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    rows = records_df.collect()
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}

    assert Counter(
        (row.page_id, row.record_type, row.refers_to) for row in rows
    ) == Counter(
        [(page_id, "revisit", 9) for page_id in (1, 2, 2, 9, None)]
        + [(page_id, "response", None) for page_id in (9, 3, 4, 4, 5, 6, 7)]
    )
    assert len({row.record_id for row in rows}) == len(pages)
    for row in warc.resolve_revisits(records_df).collect():
        payload = payloads[row.page_id]
        assert (row.payload, row.payload_bytes, row.problem) == (
            payload,
            len(payload),
            None,
        )
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
    assert max(row.segments for row in rows) > 10

    archives = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(archives) > 5
    assert all(
        gzip.decompress(path.read_bytes()).endswith(b"\r\n\r\n") for path in archives
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete, with_gap, no_end, no_start, wrong_length = map(
        segments_of, ["whole", "gap", "no end", "no start", "short"]
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: 3", b"Total-Length: 4")
    bad_framing = [
        record.replace(b"40\r\n", b"41\r\n", 1) for record in segments_of("unframed")
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [*complete[:1:-1], with_gap[0], *with_gap[2:], *no_end[:-1], *no_start[1:]]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join([*complete[:3], *wrong_length, *bad_framing, complete[0][:-30]])
        )
    )
    rows = index_by_id(warc.read_archives(spark, str(tmp_path)), "record_id")
    assert {record_id: row.problem for record_id, row in rows.items()} == {
        "whole": None,
        "gap": "segments missing or in conflict",
        "no start": "segments missing or in conflict",
        "no end": "last segment missing",
        "short": "wrong total length",
        "unframed": "broken chunked framing",
        None: "record cut off",
    }
    assert rows["whole"].payload == b"x" * 250


def test_segments_without_origin_id_are_reported_individually(spark, tmp_path):
    missing_origin_id = [
        record.replace(b"WARC-Segment-Origin-ID: lost\r\n", b"")
        for record in segments_of("lost")[1:]
    ]
    missing_record_id = [
        segments_of(None, payload)[0] for payload in (b"y" * 250, b"z" * 250)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [*missing_origin_id, *missing_record_id, *segments_of("repeated") * 500]
        )
    )
    problem_counts = Counter(
        row.problem for row in warc.read_archives(spark, str(tmp_path)).collect()
    )
    assert problem_counts == {
        "segment without an origin": len(missing_origin_id) + len(missing_record_id),
        None: 1,
    }


def test_parses_and_validates_base32_digests(spark, tmp_path):
    digest = hashlib.sha1(b"payload")
    digest_header = f"sha1:{base64.b32encode(digest.digest()).decode()}"
    blocks = {
        "right": ("resource", b"payload"),
        "wrong": ("resource", b"changed"),
        "again": ("revisit", b""),
    }
    with (tmp_path / "a.warc").open("wb") as archive:
        for record_id, (record_type, block) in blocks.items():
            headers = {
                "WARC-Type": record_type,
                "WARC-Record-ID": record_id,
                "WARC-Payload-Digest": digest_header,
            }
            archive.writelines(warc_format.format_records(headers, block, 100))
    rows = index_by_id(warc.read_archives(spark, str(tmp_path)), "record_id")
    assert {record_id: row.problem for record_id, row in rows.items()} == {
        "right": None,
        "wrong": "wrong digest",
        "again": None,
    }
    assert (
        rows["again"].payload_digest
        == rows["right"].payload_digest
        == digest.hexdigest()
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        create_literal_table(spark, [], TABLES["pages"]), str(tmp_path / "out")
    )
    assert warc.read_archives(spark, str(tmp_path / "out")).collect() == []


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        warc_format.parse_message(
            warc_format.format_response({}, payload, chunk_bytes)
        )[1]
        == payload
    )


def test_parses_chunk_extensions_trailers_and_folded_headers():
    head = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING:\r\n Chunked\r\n\r\n"
    body = b"3;n=v\r\nabc\r\nA\r\n0123456789\r\n0\r\nX: y\r\n\r\n"
    assert warc_format.parse_message(head + body)[1] == b"abc0123456789"
    with pytest.raises(warc_format.MalformedRecordError):
        warc_format.parse_message(head + b"3\r\nabc\r\n")
