"""Writing, indexing and reading web archives. The pages and damage are made up for the tests."""

import gzip
import io
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import run_sql_definition, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, rows_of
from viewloom.llm import queries, warc
from viewloom.llm.warc_format import split_members

PAGES_SCHEMA = "page_id long, url string, html string"
LONG, SHORT = "é" * 50, "x" * 99
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
ROWS = [
    (5, "https://example.org/later", LONG, "revisit", 2),
    (2, "https://example.org/first", LONG, "response", None),
    (2, "https://example.org/first", LONG, "response", None),
    (None, None, LONG, "revisit", 2),
    (3, "https://example.org/a b\r\nWARC-Type: revisit", SHORT, "response", None),
    (4, "", SHORT, "response", None),
    (6, "https://example.org/é", None, "response", None),
    (7, "https://example.org/", EMBEDDED_WARC_HEADER, "response", None),
    (7, "https://example.org/huge", generate_text(1, 200_000), "response", None),
    *(
        (n, f"https://example.org/{n}", generate_text("hot", 40), "revisit", 10)
        for n in range(11, 300)
    ),
    (10, "https://example.org/10", generate_text("hot", 40), "response", None),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in ROWS], PAGES_SCHEMA)
    )
    return warc.write_archives(
        pages_df, str(tmp_path_factory.mktemp("warc") / "my crawl"), archive_bytes=5000
    )


def test_edge_case_pages_round_trip_with_full_payloads(index):
    actual = rows_of(
        warc.read_pages(index), "page_id", "payload", "record_type", "refers_to"
    )
    expected = [
        (page_id, (html or "").encode(), *rest) for page_id, _, html, *rest in ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_index_covers_each_archive_with_contiguous_gzip_members(index):
    end_offsets = {}
    for archive, offset, length, digest in rows_of(
        index, "archive", "offset", "length", "payload_digest"
    ):
        path = Path(urlparse(archive).path)
        assert offset == end_offsets.get(path, 0)
        end_offsets[path] = offset + length
        record = gzip.decompress(path.read_bytes()[offset : offset + length])
        assert (
            record.startswith(b"WARC/1.1\r\n") and f"sha256:{digest}".encode() in record
        )
    assert len(end_offsets) > 8 and all(
        path.stat().st_size == end for path, end in end_offsets.items()
    )


def test_revisit_resolves_to_original_outside_selection(index):
    selected_df = index.filter("url LIKE '%/later'")
    assert rows_of(warc.read_records(selected_df), "page_id", "payload") == [(5, b"")]
    assert rows_of(warc.read_pages(index, selected_df), "page_id", "payload") == [
        (5, LONG.encode())
    ]


def test_revisit_without_original_has_null_payload(index):
    assert rows_of(warc.read_pages(index.filter("page_id = 5")), "payload") == [(None,)]


def test_index_can_be_rebuilt_from_archives(spark, index):
    archive_dir = index.first().archive.rpartition("/")[0]
    columns = [name for name in index.columns if name != "url"]
    assert_same_rows(
        warc.index_archives(spark, archive_dir).select(columns), index.select(columns)
    )


def test_split_members_rejects_truncated_archive():
    members = [gzip.compress(generate_text(n, 20_000 * n).encode()) for n in range(3)]
    assert list(split_members(io.BytesIO(b"".join(members)))) == members
    with pytest.raises(ValueError, match="cut off"):
        list(split_members(io.BytesIO(b"".join(members)[:-1])))


def test_coalesces_nearby_byte_ranges():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 5),
        ("a", 36, 4),
        ("a", 40, 50),
        ("b", 90, 1),
    ]
    batches = warc.coalesce_ranges(byte_ranges, largest_gap=5, largest_read=40)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_corrupt_record_error_includes_archive_and_offset(spark, tmp_path):
    index = warc.write_archives(
        spark.createDataFrame([(1, "u", LONG)], PAGES_SCHEMA), str(tmp_path)
    )
    (path,) = tmp_path.glob("archives/*.warc.gz")
    content = bytearray(path.read_bytes())
    content[60] ^= 1
    path.write_bytes(content)
    with pytest.raises(PythonException, match=f"{path.name} at 0"):
        warc.read_records(index).collect()


def test_sample_round_trip_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir),
        run_sql_definition(sample_dir, "page_payloads"),
    )


def test_empty_input_produces_no_archives(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert warc.read_pages(index).isEmpty()
