"""Test WARC archives with an exact round trip and the capture index against an in-memory sort."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from perilgrid.llm import capture_index, warc
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.rows import BASE_TIME, time_at, create_df, values

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"

# Synthetic pages, skewed on one URL and one payload, with WARC header and delimiter injection.
ROWS = [
    *(
        (n, "http://hot.example/", f"<p>{n}</p>", time_at(hours=n * 7 % 60))
        for n in range(60)
    ),
    *(
        (n, f"https://s{n % 7}.example/{n}", "<p>même 山</p>", None)
        for n in range(100, 140)
    ),
    (200, "http://a.example/x y\r\nWARC-Type: evil", "\r\n\r\nWARC/1.1\r\n\r\n", None),
    *[(201, "http://twice.example", "repeated row", None)] * 2,
    (202, None, None, None),
    (203, "", "another payload under the same id, URL and time", None),
    (203, "", "", None),
    (None, "http://nobody.example", "long " * 600_000, None),
]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive") / "collection"
    pages = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, ROWS)).coalesce(3)
    warc.write_collection(
        pages,
        str(path),
        BASE_TIME,
        "fetched_at",
        archive_records=9,
        entries_per_range=25,
    )
    return path


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 20))), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    merged = capture_index.loser_tree_merge(list(map(sorted, runs)))
    assert list(merged) == sorted(item for run in runs for item in run)


def test_pages_round_trip_and_revisits_refer_to_max_page_id(spark, collection):
    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        max_page_id = max(row[0] or 0 for row in ROWS if (row[2] or "") == (html or ""))
        type_and_reference = (
            ("response", None)
            if max_page_id == (page_id or 0)
            else ("revisit", max_page_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, payload, len(payload), digest, *type_and_reference

    columns = [
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    actual = values(warc.read_collection(spark, str(collection)), *columns)
    assert actual == sort_rows(
        build_expected_row(page_id, html) for page_id, _, html, _ in ROWS
    )


def test_index_is_globally_sorted_and_numbers_captures_per_url(spark, collection):
    parts = sorted((collection / "index").glob("*.parquet"))
    entries = [row for part in parts for row in pq.read_table(part).to_pylist()]
    keys = [
        tuple(entry[name] for name in capture_index.SORT_COLUMNS) for entry in entries
    ]
    assert len(parts) > 3 and len(keys) == len(ROWS) and keys == sorted(keys)

    index = warc.read_index(spark, str(collection)).sort("position").collect()
    assert [(row.position, row.file, row.offset) for row in index] == [
        (position, *key[2:]) for position, key in enumerate(keys)
    ]
    history = [
        (row.capture_no, row.n_captures)
        for row in index
        if row.url_key == "example,hot)/"
    ]
    assert history == [(n, 60) for n in range(1, 61)]


def test_archives_are_standard_gzipped_warc(collection):
    record_types = []
    for archive in (collection / "archives").iterdir():
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header_block, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header_block.decode("ascii").split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            record_types.append(headers["WARC-Type"])
            remaining = remaining[length + 4 :]
    assert (record_types.count("revisit"), record_types.count("response")) == (
        40,
        len(ROWS) - 40,
    )


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "http://www.Example.org:80/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "https://user@example.org./a?a=1&b=2": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "no url": "no url)/",
    }
    df = create_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(values(df, "url", capture_index.url_key(F.col("url")))) == expected_keys


def test_stores_small_payloads_ignores_orphan_files_and_detects_corruption(
    spark, tmp_path
):
    path = str(tmp_path / "collection")
    pages = create_df(spark, PAGES_SCHEMA, ROWS[60:63]).coalesce(1)
    warc.write_collection(pages, path, BASE_TIME, min_revisit_bytes=100)
    (archive,) = Path(path, "archives").iterdir()
    archive.with_name("left-by-a-lost-attempt.warc.gz").write_bytes(
        archive.read_bytes()
    )
    assert values(warc.read_collection(spark, path), "record_type") == ["response"] * 3

    with pytest.raises(FileExistsError):
        warc.write_collection(pages, path, BASE_TIME)
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(PythonException):
        warc.read_collection(spark, path).collect()


def test_handles_empty_input(spark, tmp_path):
    warc.write_collection(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "empty"), BASE_TIME
    )
    assert warc.read_collection(spark, str(tmp_path / "empty")).isEmpty()
