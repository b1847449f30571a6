"""Tests for chunked WARC reads and writes. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc

import pytest
from pyspark.errors import PySparkException

from starforge.errors import ConflictingWriteError
from starforge.llm.warc import (
    extract_archived_pages,
    get_header_field,
    pages_to_chunks,
    read_warc,
    write_warc,
)
from starforge.llm.warc_streams import read_chunks, write_archives
from tests.comparing import assert_rows_equal
from tests.llm.corpus import table, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
BASE_URL = "https://pages.example/"


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


def make_resource_record(payload):
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
    header += b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n" % (
        digest,
        len(payload),
    )
    return header + payload + b"\r\n\r\n"


def test_duplicate_large_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, BASE_URL, large_html),
        *[(9, "a b\r\n\r\n", large_html)] * 2,
        (None, None, large_html),
    ]
    rows += [
        (3, BASE_URL, small_html),
        (4, BASE_URL, small_html),
        (5, BASE_URL, None),
        (6, BASE_URL, ""),
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "digest", "original", "payload"
    )
    write_warc(pages_to_chunks(pages_df), f"{tmp_path}/a b")
    assert_rows_equal(
        extract_archived_pages(read_warc(spark, f"{tmp_path}/a b")),
        [(page_id, 1000, sha1(large_html), "revisit", 9) for page_id in (1, None)]
        + [(9, 1000, sha1(large_html), "response", None)] * 2
        + [(page_id, 999, sha1(small_html), "response", None) for page_id in (3, 4)]
        + [(page_id, 0, sha1(""), "response", None) for page_id in (5, 6)],
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("a b/*.gz")
    )
    assert (
        archive_bytes.count(b"WARC/1.1\r\n") == 8
        and archive_bytes.count(large_html.encode()) == 2
    )


def test_chunks_have_running_digest_and_round_trip(spark, tmp_path):
    html = "𝒜\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 3000
    pages_df = table(
        spark, [(n, BASE_URL, f"{n}{html}") for n in range(6)], PAGES_SCHEMA
    )
    chunks_df = pages_to_chunks(pages_df, chunk_bytes=7001)
    archives_df = write_warc(chunks_df, f"{tmp_path}/a", max_archive_bytes=1)
    assert [row.n_records for row in archives_df.collect()] == [1] * 6
    single_record_df = read_warc(spark, f"{tmp_path}/a", 999).filter(
        get_header_field("page-id") == "4"
    )
    write_warc(single_record_df, f"{tmp_path}/b")

    chunks = read_warc(spark, f"{tmp_path}/b", 4096).orderBy("chunk_no").collect()
    payload = b""
    for i, chunk in enumerate(chunks):
        payload += chunk.data
        assert (chunk.chunk_no, chunk.is_last) == (i, chunk is chunks[-1])
        assert chunk.bytes_so_far == len(payload) <= 4096 * (i + 1)
        assert chunk.digest_so_far == hashlib.sha1(payload).hexdigest()
    assert payload.decode() == f"4{html}"


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc").write_bytes(make_resource_record(bytes(20_000_000)))
    tracemalloc.start()
    with open(tmp_path / "huge.warc", "rb") as archive:
        payload_size = max(n_bytes for _, n_bytes, _ in read_chunks(archive, 100_000))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert payload_size == 20_000_000 and peak_memory < 1_000_000


@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", make_resource_record(b"payload")[:-6]),
        (
            "changed.warc",
            make_resource_record(b"payload").replace(b"\npayload", b"\npaiload"),
        ),
        (
            "longer.warc",
            make_resource_record(b"payload").replace(b"\npayload", b"\npayloads"),
        ),
        ("other.warc", b"<html>"),
        ("cut.warc.gz", gzip.compress(make_resource_record(b"payload"))[:-12]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(PySparkException, match=f"cannot read .*{name}"):
        read_warc(spark, str(tmp_path)).count()


def test_write_rejects_incomplete_records_and_overwrites(spark, tmp_path):
    chunks_df = pages_to_chunks(
        table(spark, [(1, BASE_URL, "abcdef")], PAGES_SCHEMA), chunk_bytes=2
    )
    with pytest.raises(PySparkException, match="chunk 1 .* is missing"):
        write_warc(chunks_df.filter("chunk_no <> 1"), f"{tmp_path}/a")
    assert not list(tmp_path.glob("a/part*"))
    write_warc(chunks_df, f"{tmp_path}/b")
    with pytest.raises(ConflictingWriteError):
        write_warc(chunks_df, f"{tmp_path}/b")


def test_task_retry_is_idempotent(spark, tmp_path):
    chunks_df = pages_to_chunks(
        table(spark, [(1, BASE_URL, "a"), (2, BASE_URL, "b")], PAGES_SCHEMA)
    )
    batches = chunks_df.selectExpr("*", "0 AS task").toArrow().to_batches()
    for _ in range(2):
        list(
            write_archives(
                iter(batches), tmp_path.as_uri(), max_archive_bytes=1, level=1
            )
        )
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("data"), [(b"a",), (b"b",)]
    )


def test_empty_input_writes_empty_directory(spark, tmp_path):
    assert (
        write_warc(
            pages_to_chunks(table(spark, [], PAGES_SCHEMA)), f"{tmp_path}/a"
        ).count()
        == 0
    )
    assert extract_archived_pages(read_warc(spark, f"{tmp_path}/a")).count() == 0
