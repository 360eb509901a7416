"""Write web pages to WARC archives with a capture index, and use the index to fetch captures with range reads.

An archive folder contains ``archive-NNNNNN.warc.gz`` files and an ``index``, which is written last. Each index line is

    <url key> <page id> <payload digest> <record type> <archive number> <offset> <length>

where the key has the host reversed ("com,example,news)/a?b=1"), so that a site and its subdomains sort together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trowel.llm.capture_index import (
    BLOCK_LINES,
    IndexReader,
    list_index_shards,
    write_index,
)
from trowel.llm.cluster import Columns, literal_table, skew_join, map_batches, stored
from trowel.llm.shared_files import (
    create_file,
    read_range,
    require_empty_folder,
    resolve_path,
)
from trowel.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    Record,
    build_capture_record,
    build_info_record,
    parse_record,
    target_uri,
)

MIN_REVISIT_BYTES = 100

_URL_PATTERN = re.compile(
    r"(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?P<host>[^/?#]*)(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_BATCH_BYTES = 1 << 20


def url_key(url: str | None) -> str:
    """Return the canonical sort key of a URL: lowercased, with the host reversed, the query parameters sorted, and the
    scheme, user info, "www.", default port and fragment removed. Accepts any string, including malformed URLs.
    """
    host, path, query = _URL_PATTERN.match(target_uri(url).lower()).groups()
    host, port = re.fullmatch(r"(?:www\.)?(.*?)\.?(?::80|:443|(:\d+))?", host).groups(
        ""
    )
    query = "&".join(sorted(query.split("&")))
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{'?' if query else ''}{query}"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) and build the capture index.

    ``folder`` must be empty and accessible to all executors. The payload is the UTF-8 encoded ``html``, or empty if it
    is null. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is written as
    the response and the others as revisit records. Null ids sort last, and rows that tie for the smallest id are all
    responses. A null or empty URL becomes "about:blank". Records are timestamped with ``captured_at`` (default: now).
    Other columns are ignored, and empty input produces a folder that reads as empty.
    """
    require_empty_folder(folder := resolve_path(pages.sparkSession, folder))
    captured_at = captured_at or datetime.now(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        archive_id = TaskContext.get().partitionId()
        with create_file(f"{folder}/{_archive_name(archive_id)}") as stream:
            offset = stream.write(
                build_info_record(_archive_name(archive_id), captured_at)
            )
            for batch in chain([first_batch], batches):
                lines = []
                for page_id, url, digest, payload, original in _iter_rows(batch):
                    capture = Capture(page_id, target_uri(url), digest)
                    original = original and Capture(
                        original["page_id"], target_uri(original["url"]), digest
                    )
                    length = stream.write(
                        build_capture_record(capture, payload, original, captured_at)
                    )
                    record_type = REVISIT if original else RESPONSE
                    lines.append(
                        f"{_page_prefix(url, page_id)}{digest} {record_type} {archive_id} {offset} {length}"
                    )
                    offset += length
                yield {"line": lines}

    # Sorting makes retries idempotent: every task attempt writes the same bytes, so any attempt's file can be kept.
    sorted_pages = _with_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "digest"
    )
    index_lines = stored(map_batches(sorted_pages, write_partition, "line string"))
    write_index(index_lines, f"{folder}/index", block_lines)


def fetch_pages(requests: DataFrame, folder: str) -> DataFrame:
    """Fetch the captures that match ``requests`` on ``url`` key and ``page_id``, ignoring duplicate requests.

    Returns one row per capture with ``page_id``, the recorded ``url``, ``record_type``, ``refers_to`` (for a revisit,
    the page id of the original response) and the full ``payload``, which for a revisit is read from that response.
    """
    return _fetch_captures(
        requests.select("url", col("page_id").cast("long")), _page_prefix, folder
    )


def fetch_urls(requests: DataFrame, folder: str) -> DataFrame:
    """Fetch all captures that match ``requests`` on ``url`` key, in the same format as ``fetch_pages``."""
    return _fetch_captures(
        requests.select("url"), lambda url: f"{url_key(url)} ", folder
    )


def fetch_site(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    """Fetch all captures of a domain and its subdomains, in the same format as ``fetch_pages``."""
    host = url_key(domain).partition(")")[0]
    return _fetch_captures(
        literal_table(
            spark, [{"prefix": host + sep} for sep in "),:"], "prefix string"
        ),
        str,
        folder,
    )


def _archive_name(archive_id: int | str) -> str:
    return f"archive-{archive_id:0>6}.warc.gz"


def _page_prefix(url: str | None, page_id: int | None) -> str:
    return f"{url_key(url)} {'-' if page_id is None else page_id} "


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload digest and, for revisits, the ``original`` page that it duplicates."""
    hashed_pages = (
        pages.selectExpr(
            "BIGINT(page_id) AS page_id", "url", "BINARY(coalesce(html, '')) AS payload"
        )
        .selectExpr("*", "sha2(payload, 256) AS digest")
        .selectExpr(
            "*", f"IF(length(payload) >= {min_revisit_bytes}, digest, NULL) AS content"
        )
    )
    first_page_expr = (
        "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS first"
    )
    duplicates = stored(
        hashed_pages.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(expr(first_page_expr), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    return skew_join(
        hashed_pages, duplicates, "content", "copies", spread="page_id"
    ).selectExpr(
        "page_id",
        "url",
        "digest",
        "payload",
        "IF(first.page_id <=> page_id, NULL, first) AS original",
    )


def _fetch_captures(
    requests: DataFrame, prefix_fn: Callable[..., str], folder: str
) -> DataFrame:
    """Resolve requests to index blocks, then read the matching records. Site-wide requests are parallelized by block."""
    spark, folder = requests.sparkSession, resolve_path(requests.sparkSession, folder)
    index_path = f"{folder}/index"
    shards = spark.sparkContext.broadcast(list_index_shards(spark, index_path))

    def build_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {"prefix": [prefix_fn(*request) for request in _iter_rows(batch)]}

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reader = IndexReader(index_path, shards.value)
        matches = (
            (*block, prefix)
            for batch in batches
            for (prefix,) in _iter_rows(batch)
            for block in reader.blocks(prefix)
        )
        for rows in batched(matches, 10_000):
            yield dict(zip(("shard", "offset", "length", "prefix"), zip(*rows)))

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reader = IndexReader(index_path, shards.value)
        matches = (
            reader.lines_in(block, prefix)
            for batch in batches
            for *block, prefix in _iter_rows(batch)
        )
        return _read_captures(folder, reader, chain.from_iterable(matches))

    prefixes = stored(
        map_batches(requests, build_prefixes, "prefix string").distinct()
    ).orderBy("prefix")
    blocks = map_batches(
        prefixes, find_blocks, "shard int, offset long, length long, prefix string"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        blocks.repartition(num_partitions, "shard", "offset").sortWithinPartitions(
            "shard", "offset"
        ),
        read_records,
        _CAPTURE_SCHEMA,
    )


def _read_captures(
    folder: str, reader: IndexReader, index_lines: Iterator[str]
) -> Iterator[Columns]:
    def read_record(line: str) -> Record:
        archive_id, offset, length = line.split(" ")[-3:]
        return parse_record(
            read_range(
                f"{folder}/{_archive_name(archive_id)}", int(offset), int(length)
            )
        )

    @lru_cache(maxsize=16)
    def read_payload(original: Capture) -> bytes:
        return read_record(
            next(
                reader.lines(
                    f"{_page_prefix(original.uri, original.page_id)}{original.digest} "
                )
            )
        ).payload

    def to_columns(rows: list[tuple]) -> Columns:
        return dict(
            zip(("page_id", "url", "record_type", "refers_to", "payload"), zip(*rows))
        )

    rows, buffered_bytes = [], 0
    for capture, payload, original in map(read_record, index_lines):
        details = (
            (REVISIT, original.page_id, read_payload(original))
            if original
            else (RESPONSE, None, payload)
        )
        rows.append((capture.page_id, capture.uri, *details))
        if (
            buffered_bytes := buffered_bytes + len(capture.uri) + len(details[-1])
        ) > _BATCH_BYTES:
            yield to_columns(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield to_columns(rows)
