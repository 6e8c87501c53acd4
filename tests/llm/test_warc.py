"""Test WARC round trips and check the merged capture index against a global sort."""

import base64
import gzip
import hashlib
import re
import shutil
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, unix_seconds

from tallyfold.llm.capture_index import build_capture_index, loser_tree_merge
from tallyfold.llm.queries import archived_captures
from tallyfold.llm.urls import url_key
from tallyfold.llm.warc import read_crawl, read_warc, write_warc
from tallyfold.llm.warc_records import parse_record
from tallyfold.sources.tables import create_summary_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_key,
    documents,
    read_column_by_key,
)
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string, seen timestamp"
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def brute_force(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        matching_ids = (
            key
            for key, other in payloads
            if other == payload and None not in (key, page_id)
        )
        original_id = min((key for key in matching_ids if key < page_id), default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    # The record header embedded in a page and the header line injected into a URL are synthetic.
    html_pages = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *["<p>hot"] * 60,
        *map(str, range(60)),
    ]
    urls = ["http://a.test/hot"] * 3 + [
        None,
        "http://é.test/ \r\nPage-ID: 7",
        "http://b.test/?z&a",
    ]
    rows = [
        (-n, urls[n % 6], html, NOON.replace(day=n % 5 + 1))
        for n, html in enumerate(html_pages)
    ]
    rows += [rows[3], (None, None, "x", None)]
    archive_dir = tmp_path_factory.mktemp("odd place%")
    pages_df = create_summary_df(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 sha1", "2 original"
    )
    write_warc(
        pages_df,
        str(archive_dir),
        captured_at="seen",
        file_bytes=4_000,
        split_bytes=2_500,
    )
    return archive_dir, rows


@settings(max_examples=300)
@given(st.lists(st.lists(st.integers(-5, 5)), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(list(map(sorted, runs)))) == sorted(sum(runs, []))


def test_pages_round_trip_and_orphan_files_are_ignored(spark, archive):
    archive_dir, rows = archive
    shutil.copy(next(archive_dir.glob("*.warc.gz")), archive_dir / "part-lost.warc.gz")
    records = read_warc(spark, str(archive_dir))
    records = records.withColumn("at", unix_seconds("captured_at")).collect()
    metadata = Counter(
        tuple(record[name] for name in METADATA_COLUMNS) for record in records
    )
    assert metadata == Counter(brute_force((row[0], row[2]) for row in rows))
    pages = {
        key: (html or "", captured_at.timestamp() if captured_at else 0)
        for key, _, html, captured_at in rows
    }
    record_ids, referenced_ids = set(), set()
    for record in records:
        html, epoch_seconds = pages[record.page_id]
        assert record.at == epoch_seconds
        assert record.payload == (html.encode() if record.refers_to is None else None)
        content = (archive_dir / record.file).read_bytes()
        raw_record = gzip.decompress(content[record.offset :][: record.length])
        header, _, block = raw_record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        record_ids.update(re.findall(rb"WARC-Record-ID: (\S+)", header))
        referenced_ids.update(re.findall(rb"WARC-Refers-To: (\S+)", header))
    assert referenced_ids and referenced_ids <= record_ids


def test_capture_index_is_globally_ordered_across_range_partitions(spark, archive):
    archive_dir, rows = archive
    index_df = build_capture_index(read_warc(spark, str(archive_dir)), range_rows=12)
    sorted_captures = index_df.orderBy(
        "url_key", "captured_at", "page_id", "file", "offset"
    ).collect()
    assert [capture.ordinal for capture in sorted_captures] == list(range(len(rows)))
    capture_counts = Counter()
    for capture in sorted_captures:
        capture_counts[capture.url_key] += 1
        assert capture.capture_no == capture_counts[capture.url_key]


def test_equivalent_urls_have_same_canonical_key(spark):
    urls_df = documents(
        spark, ["https://WWW.a.test?y=2&x=1#top", "http://a.test/?x=1&y=2", None]
    )
    keys = collect_ordered_by_key(
        urls_df.withColumn("key", url_key(col("text"))), "key"
    )
    assert keys == ["test,a)/?x=1&y=2", "test,a)/?x=1&y=2", ")/"]


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    pages_df = create_summary_df(
        spark, [(1, "http://a.test/", "intact", None)], PAGE_SCHEMA
    )
    write_warc(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
    # Simulate two kinds of corruption: a modified payload and a truncated file.
    [warc_path] = tmp_path.glob("*.warc.gz")
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            gzip.decompress(warc_path.read_bytes()).replace(b"intact", b"broken")
        )
    warc_path.write_bytes(warc_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends within"):
        read_warc(spark, str(tmp_path)).collect()


def make_crawler_record(
    record_type,
    day,
    block,
    *extra_headers,
    url="<http://a.test/>",
    content="application/http",
):
    """Build a synthetic WARC record that mimics a third-party crawler's output."""
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_type}{day}>",
        *extra_headers,
    ]
    lines += [f"WARC-Date: 2025-03-0{day}T12:00:00Z", f"WARC-Target-URI: {url}"]
    lines += [
        f"Content-Type: {content}",
        f"Content-Length: {len(block)}",
        "",
        block,
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def test_third_party_captures_merge_into_one_index(spark, tmp_path):
    http_ok = "HTTP/1.1 200 OK\r\n\r\n"
    digest_header = "WARC-Payload-Digest: sha256:ab"
    files = {
        "late crawl%/b.warc.gz": [
            make_crawler_record(
                "warcinfo", 1, "software: any", content="application/warc-fields"
            ),
            make_crawler_record("request", 3, "GET / HTTP/1.1\r\n\r\n"),
            make_crawler_record("revisit", 3, "", digest_header),
            make_crawler_record("response", 1, http_ok + "old"),
        ],
        "a.warc.gz": [
            make_crawler_record("response", 2, http_ok + "newer", digest_header),
            make_crawler_record(
                "response", 2, "a\r\n\r\nb", url="dns:a.test", content="text/dns"
            ),
        ],
        "empty.warc.gz": [],
        "notes.gz": [b"no archive"],
    }
    assert_rows(read_crawl(spark, str(tmp_path)), [])
    for name, records in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records)))
    dns_digest, old_digest = (
        metadata[2] for metadata in brute_force([(1, "a\r\n\r\nb"), (2, "old")])
    )
    index_df = build_capture_index(read_crawl(spark, str(tmp_path)))
    assert_rows(
        index_df.select("url", "capture_no", *METADATA_COLUMNS),
        [
            ("dns:a.test", 1, None, 6, dns_digest, "response", None),
            ("http://a.test/", 1, None, 3, old_digest, "response", None),
            ("http://a.test/", 2, None, 5, "sha256:ab", "response", None),
            ("http://a.test/", 3, None, None, "sha256:ab", "revisit", None),
        ],
    )


def test_rejects_archive_compressed_as_single_gzip_member(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_crawler_record("warcinfo", 1, "") * 2)
    )
    with pytest.raises(PythonException, match="gzip member"):
        read_crawl(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_warc(create_summary_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert_rows(build_capture_index(read_warc(spark, str(tmp_path))), [])


def test_query_matches_brute_force(spark, sample_dir):
    pages = read_column_by_key(sample_dir, "pages", "page_id", "html").items()
    assert_rows(
        archived_captures(spark, sample_dir).select(*METADATA_COLUMNS),
        brute_force(pages),
    )
