"""Tests for WARC archives and the capture index. Pages and the truncated archive are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import random
from collections import Counter
from operator import itemgetter

import pytest
from pyspark.errors import PythonException

from loanloom.llm import jobs
from loanloom.llm.capture_index import ORDER, build_index, loser_tree_merge, url_key
from loanloom.llm.warc import read_archives, write_archives
from loanloom.sizing import create_local_df
from tests.llm.support import generate_text
from tests.support import read_rows, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_SCHEMA = "url string, captured_at string, file string, offset bigint"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=itemgetter(0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


@pytest.mark.usefixtures("nothing_is_small")
def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    bodies = [
        None,
        "",
        "é😀\r\n\r\nWARC/1.1\r\n",
        generate_text(1, 50_000),
        *["hot"] * 40,
        *"abcdefgh",
    ]
    urls = itertools.cycle(
        [None, "", "http://example.test/a b\r\nWARC-Type: x", "http://é.test/"]
    )
    pages = [(100 - i, url, html) for i, (url, html) in enumerate(zip(urls, bodies))]
    pages_df = create_local_df(spark, pages, PAGE_SCHEMA)
    manifest = write_archives(pages_df, str(tmp_path), archive_bytes=2_000)
    assert manifest.count() > 5 and rows(manifest, "sum(records)") == [(len(pages),)]
    records_df = read_archives(spark, str(tmp_path), payloads=True)
    assert rows(records_df, *SUMMARY_COLUMNS) == list(expected_records(pages))
    for record in records_df.collect():
        gzip_member = (tmp_path / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1\r\nWARC-Type: re")
        body = (bodies[100 - record.page_id] or "").encode()
        assert record.payload == (None if record.record_type == "revisit" else body)


def test_handles_small_payloads_timestamps_and_dirty_input(spark, tmp_path):
    pages = [
        (1, "u", "long"),
        (1, "u", "long"),
        (None, "u", "long"),
        (2, "u", "x"),
        (3, "u", "x"),
    ]
    pages_df = create_local_df(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "timestamp_seconds(60 * page_id) AS seen", "1 AS digest", "1 AS capture"
    )
    write_archives(pages_df, str(tmp_path), "seen", min_revisit_bytes=2)
    records_df = read_archives(spark, str(tmp_path))
    assert rows(records_df, "page_id", "refers_to", "right(captured_at, 6)") == [
        (None, 1, "00:00Z"),
        *[(1, None, "01:00Z")] * 2,
        (2, None, "02:00Z"),
        (3, None, "03:00Z"),
    ]
    assert write_archives(pages_df.limit(0), str(tmp_path)).isEmpty()
    assert build_index(read_archives(spark, str(tmp_path))).isEmpty()


def test_truncated_archive_raises(spark, tmp_path):
    manifest = write_archives(
        create_local_df(spark, [(1, "u", "body")], PAGE_SCHEMA), str(tmp_path)
    )
    archive = tmp_path / manifest.first().file
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merge_is_stable(count):
    rng = random.Random(count)
    runs = [
        [(key, run) for key in sorted(rng.choices(range(20), k=rng.randrange(9)))]
        for run in range(count)
    ]
    assert list(loser_tree_merge(runs, itemgetter(0))) == sorted(itertools.chain(*runs))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.test/a?y=2&x=1#top", "test,example)/a?x=1&y=2"),
        ("http://me@example.test:80", "test,example)/"),
        ("http://m.example.test:8080/?", "test,example,m:8080)/"),
        ("About:Blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_url(url, key):
    assert url_key(url) == key


def test_index_is_sorted_across_runs_and_range_partitions(spark):
    rng = random.Random(0)
    urls = [f"http://{host}.test/{i}" for host in "aé😀z" for i in range(50)]
    urls += ["http://hot.test/"] * 200
    captures = [
        (rng.choice(urls), f"{rng.randrange(99):02}", "f", i) for i in range(4_000)
    ]
    captures += [captures[0], (None, None, None, None)]
    captures_df = create_local_df(spark, captures, CAPTURE_SCHEMA).selectExpr(
        "*", "1 AS details", "1 AS index_no"
    )
    index_df = build_index(captures_df.repartition(5), run_rows=150)
    keys = sorted(
        [("", "", "", -1), *((url_key(url), *rest) for url, *rest in captures[:-1])]
    )
    capture_counts, expected = Counter(), []
    for index_no, key in enumerate(keys, 1):
        capture_counts[key[0]] += 1
        expected.append((index_no, *key, capture_counts[key[0]], 1))
    assert rows(index_df, "index_no", *ORDER, "capture_no", "details") == expected


def test_archive_pages_job_lists_every_page(spark, given):
    pages = [tuple(page.values()) for page in read_rows(given, "pages")]
    assert rows(jobs.archive_pages(spark, given), *SUMMARY_COLUMNS) == list(
        expected_records(pages)
    )
