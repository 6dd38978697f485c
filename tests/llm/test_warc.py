"""Test writing WARC files and reading them back at various split sizes. All pages are synthetic."""

import gzip
import random
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    TextGenerator,
    row_multiset,
    with_clashing_columns,
    write_corpus,
)
from tillbook.llm import queries, sql
from tillbook.llm.warc import read_warc, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
FETCH_TIME = datetime(2026, 5, 4, 3, 2, 1, tzinfo=UTC)


def edge_case_pages() -> list[tuple]:
    at_limit, under_limit = "é" * 500, "x" * 999
    return [
        *((n, f"http://a.example/{n}", at_limit) for n in (3, 1, 2, 3, 1)),
        *((n, None, under_limit) for n in (4, 5)),
        (None, "http://a.example/none", at_limit),
        (None, "http://a.example/alone", "y" * 1000),
        (6, "http://a.example/ü b\r\nWARC-Type: revisit", None),
        (7, "", ""),
        (
            8,
            "http://a.example/framing",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0\r\n",
        ),
        (9, "http://a.example/long", TextGenerator(0).words(400_000)),
    ]


def member(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-TYPE: resource\r\nX-Note: two\r\n\tlines\r\nContent-Length: %d\r\n\r\n"
    return gzip.compress(header % len(block) + block + b"\r\n\r\n", compresslevel=0)


def test_round_trip_preserves_payloads_and_revisit_references(spark, frame, tmp_path):
    folder = tmp_path / "an archive 100%"
    pages = with_clashing_columns(frame(PAGES_SCHEMA, edge_case_pages())).coalesce(2)
    manifest = write_warc(pages, str(folder), FETCH_TIME, file_bytes=1000).collect()
    file_contents = {path.name: path.read_bytes() for path in folder.iterdir()}
    assert {name: size for name, _, size in manifest} == {
        n: len(d) for n, d in file_contents.items()
    }
    assert len(file_contents) > 2
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\n")
        for data in file_contents.values()
    )

    records = read_warc(spark, str(folder), split_bytes=20_000).collect()
    payloads = {
        r.record_id: bytes(r.payload) for r in records if r.record_type == "response"
    }
    restored = []
    for record in records:
        payload = payloads[record.refers_to or record.record_id]
        headers = record.headers
        assert (
            headers["warc-payload-digest"]
            == f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        )
        assert headers["warc-date"] == "2026-05-04T03:02:01Z"
        assert record.record_type == "response" or not record.payload
        restored.append((headers.get("warc-page-id"), payload.decode()))
    assert row_multiset(restored) == row_multiset(
        (n and str(n), html or "") for n, _, html in edge_case_pages()
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(folder), FETCH_TIME)


@pytest.mark.parametrize("split_bytes", [61, 4099, 1 << 20])
def test_each_record_is_read_once_and_nested_archives_are_not_parsed(
    spark, tmp_path, split_bytes
):
    random_bytes = random.Random(0).randbytes
    nested_member = member(b"inner")
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        nested_member * 3,
        random_bytes(70_000),
        gzip.compress(b"x"),
        nested_member,
    ]
    members = [member(block) for block in blocks]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    records = (
        read_warc(spark, str(tmp_path), split_bytes=split_bytes)
        .orderBy("offset")
        .collect()
    )
    assert [bytes(record.payload) for record in records] == blocks
    assert [record.offset for record in records] == [
        0,
        *accumulate(map(len, members[:-1])),
    ]
    assert {(r.record_type, r.headers["x-note"]) for r in records} == {
        ("resource", "two lines")
    }


def test_corrupt_record_at_split_start_raises(spark, tmp_path):
    # The middle record is corrupted on purpose.
    valid_member = member(b"some payload")
    (tmp_path / "one.warc.gz").write_bytes(
        valid_member + valid_member.replace(b"some", b"torn") + valid_member
    )
    with pytest.raises(
        PythonException, match=f"No record at byte {len(valid_member)} "
    ):
        read_warc(spark, str(tmp_path), split_bytes=len(valid_member)).collect()


def test_round_trip_matches_reference_sql(spark, corpus, tmp_path):
    duplicate_pages = [(100 + n, None, "z" * 1200) for n in range(3000)]
    for folder in (
        corpus,
        write_corpus(tmp_path, pages=edge_case_pages() + duplicate_pages),
    ):
        assert_matches_sql(
            queries.warc_round_trip(spark, folder), sql.WARC_ROUND_TRIP, folder
        )
