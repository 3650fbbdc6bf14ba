"""Pages round-trip through WARC archives and the merged index is sorted. Pages are synthetic."""

import gzip
import hashlib
import itertools
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.errors import SettingsError
from patronage.llm.capture_index import (
    INDEX_KEY,
    capture_history,
    index_archives,
    url_key,
)
from patronage.llm.kernels.files import write_file_atomically
from patronage.llm.kernels.loser_tree import merge_runs
from patronage.llm.warc import fetch_records, read_archives, write_archives
from patronage.runtime import create_local_df
from tests.llm.corpora import as_multiset, random_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string, fetched_at timestamp"
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
PAGES = [
    (1, "http://a.example/x y\r\nPage-ID: 9", "é" * 50, None),
    (-2, None, "é" * 50, None),
    (None, "http://b.example/", "é" * 50, None),
    (3, "", "z" * 99, None),
    (4, "http://b.example/語", "z" * 99, None),
    (5, "http://b.example/", None, None),
    (6, "http://b.example/", FAKE_WARC_RECORD + random_text(6, 80_000), None),
    *[(7, "http://c.example/", random_text(7, 40), None)] * 2,
    *[
        (
            100 - n,
            f"{site}hot.example/#{n}",
            f"day {n}",
            datetime(2024, 3, n, 2, tzinfo=UTC),
        )
        for n, site in zip(range(1, 31), itertools.cycle(["http://", "HTTPS://www."]))
    ],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("crawl") / "50% of a crawl"
    write_archives(
        with_clashing_columns(create_local_df(spark, PAGES, PAGES_SCHEMA)), str(path)
    )
    return path


@pytest.fixture(scope="module")
def index(spark, folder):
    return index_archives(spark, str(folder), str(folder / "index"), range_captures=6)


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(itertools.chain(*runs))


def test_payloads_round_trip_and_large_payloads_are_deduplicated(spark, folder):
    records = read_archives(spark, str(folder)).collect()
    payload_by_digest = {
        row.payload_digest: row.payload
        for row in records
        if row.record_type == "response"
    }
    actual = [
        (row.page_id, payload_by_digest[row.payload_digest].decode(), row.payload_bytes)
        for row in records
    ]
    assert as_multiset(actual) == as_multiset(
        (n, html or "", len((html or "").encode())) for n, _, html, _ in PAGES
    )
    revisits = [
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ]
    assert as_multiset(revisits) == as_multiset([(1, -2), (None, -2), (7, 7)])
    assert len({row.record_id for row in records}) == len(PAGES)


def test_archives_are_standard_gzipped_warc(folder):
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.gz")
    )
    count = 0
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        size = int(header.rpartition(b"Content-Length: ")[2])
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: re")
        assert remaining[size : size + 4] == b"\r\n\r\n"
        remaining = remaining[size + 4 :]
        count = count + 1
    assert count == len(PAGES)


def test_index_is_globally_sorted_and_splits_hot_url_across_files(folder, index):
    parts = [
        pq.read_table(file).to_pylist()
        for file in sorted(folder.glob("index/*.parquet"))
    ]
    keys = [
        [row[name] for name in (*INDEX_KEY, "position")]
        for part in parts
        for row in part
    ]
    assert keys == sorted(keys) == sorted(keys, key=lambda key: key[-1]) and len(
        keys
    ) == len(PAGES)
    assert max(map(len, parts)) < 15


def test_capture_history_and_random_access_to_records(index):
    history = capture_history(index, "http://www.HOT.example:80")
    timestamps = [f"202403{day:02}020000" for day in range(1, 31)]
    assert [row.timestamp for row in history.collect()] == timestamps
    pages = fetch_records(history).select("page_id", F.col("payload").cast("string"))
    assert as_multiset(pages) == as_multiset(
        (100 - day, f"day {day}") for day in range(1, 31)
    )


def test_url_key_returns_canonical_surt(spark):
    expected_keys = {
        "https://user@www2.Example.com:443/A/b?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://m.example.com:8080?": "com,example,m:8080)/",
        "": ")/",
    }
    actual = (
        spark.range(1).select(*(url_key(F.lit(url)) for url in expected_keys)).first()
    )
    assert list(actual) == list(expected_keys.values())


@pytest.mark.parametrize(
    ("payload", "cut", "message"), [(b"no", None, "digest"), (b"ok", -9, "cut")]
)
def test_rejects_corrupt_archive(spark, tmp_path, payload, cut, message):
    # Deliberately corrupt the record with a digest mismatch or by truncating it.
    digest = hashlib.sha256(b"ok").hexdigest()
    fields = f"WARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha256:{digest}"
    header = f"WARC/1.1\r\nWARC-Type: response\r\n{fields}\r\nContent-Length: 10\r\n\r\nHTTP\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(header.encode() + payload + b"\r\n\r\n")[:cut]
    )
    with pytest.raises(Exception, match=f"ValueError.*{message}"):
        read_archives(spark, str(tmp_path)).collect()


def test_failed_and_retried_writes_leave_one_complete_file(tmp_path):
    def fail_mid_write(stream):
        stream.write(b"half")
        raise OSError("staged outage")

    with pytest.raises(OSError, match="staged outage"):
        write_file_atomically(f"file:{tmp_path}/part", fail_mid_write)
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        write_file_atomically(
            f"file:{tmp_path}/part", lambda stream: stream.write(b"whole")
        )
    assert [file.read_bytes() for file in tmp_path.glob("part*")] == [b"whole"]


def test_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(SettingsError, match="not empty"):
        write_archives(create_local_df(spark, PAGES, PAGES_SCHEMA), str(folder))


def test_empty_table(spark):
    assert (
        index_archives(
            spark, write_archives(create_local_df(spark, [], PAGES_SCHEMA))
        ).collect()
        == []
    )
