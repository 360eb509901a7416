import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    prose,
    sorted_rows,
    run_reference_query,
    table,
    with_conflicting_columns,
)
from trowel.llm import capture_index, queries
from trowel.llm.capture_index import IndexReader, list_index_shards
from trowel.llm.warc import fetch_pages, fetch_site, fetch_urls, url_key, write_archives
from trowel.llm.warc_records import Capture, build_capture_record, parse_record

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
NOON = datetime(2026, 9, 17, 12, tzinfo=UTC)

# Synthetic pages, each with its expected revisit target. Some deliberately mimic WARC record boundaries and headers.
CASES = [
    (number, f"https://s{number % 7}.example.com/{number}", prose(number), None)
    for number in range(100, 200)
]
CASES += [
    (number, "http://hot.example.org/", "é" * 50, None if number == 9 else 9)
    for number in range(9, 70)
]
CASES += [
    (1, "http://example.com/short", "x" * 99, None),
    (2, "http://example.com:8080/short", "x" * 99, None),
    (3, None, None, None),
    (4, "", "", None),
    (
        5,
        "http://example.community/a b\r\nWARC-Type: revisit/屋",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
        None,
    ),
    (6, "not a url", prose("long", 300_000), None),
    *[(7, "http://twice.example.org/", prose("twice"), None)] * 2,
    (7, "http://twice.example.org/", prose("same id"), None),
    (8, "http://later.example.org/", prose("same id"), 7),
    (None, None, prose("twice"), 7),
    (None, "http://nameless.example.org/", prose("nameless"), None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    session = spark.newSession()
    output_dir = str(tmp_path_factory.mktemp("archives"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_archives(
        with_conflicting_columns(table(session, CASES, PAGES_SCHEMA)),
        output_dir,
        NOON,
        block_lines=4,
    )
    return output_dir


def test_pages_round_trip_through_index(spark, folder):
    lookup_df = table(
        spark,
        [*CASES, (1, "http://example.com/absent"), (100, CASES[1][1])],
        PAGES_SCHEMA,
    )
    actual_df = fetch_pages(lookup_df, folder).select(
        "page_id", "payload", "record_type", "refers_to"
    )
    expected = [
        (
            page_id,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in CASES
    ]
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_sequential_reader_parses_valid_warc_records(folder):
    records = []
    for archive in Path(folder).glob("*.warc.gz"):
        with gzip.open(archive) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append(
                    headers
                    | {
                        "body": stream.read(int(headers["Content-Length"])).partition(
                            b"\r\n\r\n"
                        )[2]
                    }
                )
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2026-09-17T12:00:00Z"
    responses, revisits = (
        [rec for rec in records if rec["WARC-Type"] == kind]
        for kind in ("response", "revisit")
    )
    digests = {
        rec["WARC-Record-ID"]: f"sha256:{hashlib.sha256(rec['body']).hexdigest()}"
        for rec in responses
    }
    assert len(responses) + len(revisits) == len(CASES)
    assert all(
        rec["WARC-Payload-Digest"] == digests[rec["WARC-Record-ID"]]
        for rec in responses
    )
    assert all(
        rec["WARC-Payload-Digest"] == digests[rec["WARC-Refers-To"]] and not rec["body"]
        for rec in revisits
    )


def test_fetch_urls_matches_canonical_url_across_blocks_and_shards(spark, folder):
    lookup_df = table(
        spark,
        [(None, "HTTPS://www.Hot.example.org:443#top"), (None, "hot.example.org")],
        PAGES_SCHEMA,
    )
    assert sorted(
        row.page_id for row in fetch_urls(lookup_df, folder).collect()
    ) == list(range(9, 70))


def test_fetch_site_includes_subdomains_but_not_domains_with_same_prefix(spark, folder):
    assert sorted(
        row.page_id for row in fetch_site(spark, folder, "example.com").collect()
    ) == [1, 2, *range(100, 200)]


def test_index_lookup_reads_at_most_two_blocks_and_matches_full_scan(
    spark, folder, monkeypatch
):
    shards = sorted(Path(folder, "index").glob("*.cdx.gz"))
    lines = [
        line
        for shard in shards
        for line in gzip.decompress(shard.read_bytes()).decode().splitlines()
    ]
    assert len(shards) > 4 and len(lines) == len(CASES) and lines == sorted(lines)

    reader = IndexReader(f"{folder}/index", list_index_shards(spark, f"{folder}/index"))
    reads, read_range = [], capture_index.read_range
    monkeypatch.setattr(
        capture_index,
        "read_range",
        lambda *args: reads.append(args) or read_range(*args),
    )
    assert len(list(reader.lines("com,example,s3)/150 "))) == 1 <= len(reads) <= 2
    for prefix in {
        "",
        "!",
        "~",
        *(line[:length] for line in lines for length in (14, 20, None)),
    }:
        assert list(reader.lines(prefix)) == [
            line for line in lines if line.startswith(prefix)
        ]


def test_url_key_reverses_host_and_sorts_query_params():
    assert (
        url_key("http://me@www.News.example.com.:81/A?z=1&b=2#part")
        == "com,example,news:81)/a?b=2&z=1"
    )


@given(st.text())
def test_url_key_is_printable_ascii_without_whitespace(url):
    assert all("!" <= character <= "~" for character in url_key(url))


def test_rejects_payload_digest_mismatch():
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            build_capture_record(
                Capture(1, "about:blank", "00"), b"changed", None, NOON
            )
        )


def test_empty_archive_returns_no_rows(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        fetch_pages(table(spark, CASES[:3], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert fetch_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert sorted_rows(
        queries.warc_round_trip(spark, sample_dir)
    ) == run_reference_query("archived_pages", sample_dir, "pages")
