"""Test WARC round trips and the handling of deliberately corrupted archives."""

import gzip
import hashlib
from datetime import datetime

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.warc import gzip_members, parse_record, read_warc, write_warc
from tests.comparison import to_multiset
from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns

FIXED_TIMESTAMP = datetime(2025, 1, 1)


def record(block, length=None, digest=None):
    digest = digest or hashlib.sha256(block).hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest:\r\n sha-256:{digest}\r\n"
        f"Content-Length: {len(block) if length is None else length}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_through_standard_gzip_files(spark, frame, tmp_path):
    rows = [
        (1, "http://a.example/ü", "<p>é😀\0\r\n\r\nWARC/1.1\r\n"),
        (2, "http://a.example/a b\r\nX: y", ""),
        (None, None, None),
        (3, "http://a.example/long", "long " * 3_500_000),
    ]
    folder = tmp_path / "crawl"
    write_warc(
        with_conflicting_columns(frame(PAGES_SCHEMA, rows)).coalesce(1),
        str(folder),
        FIXED_TIMESTAMP,
        records_per_file=3,
    )
    records = read_warc(spark, str(folder)).collect()
    urls = [
        "http://a.example/ü",
        "http://a.example/a%20b%0D%0AX:%20y",
        "about:blank",
        rows[3][1],
    ]
    expected = {url: (row[2] or "").encode() for url, row in zip(urls, rows)}
    assert {row.url: row.payload for row in records} == expected
    assert len(list(folder.glob("*.warc.gz"))) == 2
    for warc_record in records:
        archive = (folder / warc_record.path.rpartition("/")[2]).read_bytes()
        header = gzip.decompress(archive[warc_record.offset :]).partition(b"\r\n\r\n")[
            0
        ]
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and warc_record.record_id.encode() in header
        )


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, frame, tmp_path
):
    large = "é" * 500
    other_large = "y" * 1000
    small = "x" * 999
    cases = [
        (1, large, "revisit", 7),
        (7, large, "response", None),
        (7, large, "response", None),
        (None, large, "revisit", 7),
        (2, small, "response", None),
        (3, small, "response", None),
        (None, other_large, "response", None),
        (None, other_large, "response", None),
        (4, None, "response", None),
    ]
    frame(
        PAGES_SCHEMA, [(page_id, "u", html) for page_id, html, *_ in cases]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(html or "").encode() for _, html, *_ in cases]
    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == to_multiset(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *rest)
        for (page_id, _, *rest), payload in zip(cases, payloads)
    )


def test_empty_input_produces_no_records(spark, frame, tmp_path):
    frame(PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_reader_recovers_after_corrupt_gzip_member(chunk_size):
    first, second, third = (
        gzip.compress(text * 50, mtime=0) for text in (b"one", b"two", b"three")
    )
    stream = first + second[:-6] + b"\xff" + second[-5:] + third + first[:-3]
    chunks = [
        stream[start : start + chunk_size]
        for start in range(0, len(stream), chunk_size)
    ]
    assert list(gzip_members(chunks)) == [
        (0, b"one" * 50),
        (len(first), None),
        (len(first + second), b"three" * 50),
        (len(first + second + third), None),
    ]


def test_validates_records_from_third_party_writers(spark, tmp_path):
    assert parse_record(record(b"a\r\n\r\nb"))["payload"] == b"a\r\n\r\nb"
    records = [
        record(b"ok"),
        record(b"ok", length=1),
        record(b"ok", digest="0" * 64),
        b"junk",
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert [
        row.error for row in read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    ] == [
        None,
        "the block doesn't end where Content-Length says",
        "the block doesn't match its digest",
        "the member holds no WARC header",
    ]
