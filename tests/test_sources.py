"""Tests for reading CSV in three forms, JSON and typed tables. The corrupt inputs are synthetic."""

import csv
import gzip
import io
import random
from functools import partial
from http.client import HTTPResponse
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from starforge.errors import MissingColumnsError, UnclosedQuoteError
from starforge.frames import create_literal_df
from starforge.functions.delimited import BYTE_ORDER_MARK, NULL_MARKERS
from starforge.intake.inference import HEADER_NAME, load_csv_inferred
from starforge.sinks.scratch import materialize
from starforge.sources import csv_records, download
from starforge.sources.csv_files import land_csv_files, read_csv_files
from starforge.sources.json_arrays import (
    explode_elements,
    read_documents,
    with_parsed_elements,
)
from starforge.sources.layouts import REAL, TEXT, WHOLE, SourceSchema, AlternateColumn
from starforge.sources.locations import read_source
from starforge.sources.quote_states import follow_quotes
from starforge.sources.urls import fetch_csv_files, fetch_documents
from tests.comparing import assert_rows_equal

TYPED_SCHEMA = SourceSchema("readings", {"a": TEXT, "b": WHOLE, "c": REAL})
STRING_SCHEMA = SourceSchema("readings", {"a": TEXT, "b": TEXT, "c": TEXT})
DATED_SCHEMA = SourceSchema(
    "readings", {"day": TEXT, "c": REAL}, {"day": AlternateColumn("year", WHOLE)}
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CSV_URL = "https://files.example/readings.csv"


def write_files(folder, files, line_end="\n"):
    paths = [folder / f"{index}.csv" for index in range(len(files))]
    for path, lines in zip(paths, files):
        path.write_bytes("".join(line + line_end for line in lines).encode())
    return paths


def from_a_folder(spark, folder, layout, files, line_end="\n"):
    write_files(folder, files, line_end)
    return read_csv_files(spark, str(folder), layout, skip_incomplete_files=True)


def from_split_files(spark, folder, layout, files, line_end="\n"):
    def materialize_and_reset_split_size(df, label):
        materialized_df = materialize(df, label)
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        return materialized_df

    # Use small input splits only for the raw text; derived tables are read with the default size.
    spark.conf.set(MAX_PARTITION_BYTES_KEY, get_small_block_size(files))
    with patch.object(csv_records, "materialize", materialize_and_reset_split_size):
        return from_a_folder(spark, folder, layout, files, line_end)


def fetch_test_files(spark, paths, **options):
    rows = [(file_id, "readings", path.as_uri()) for file_id, path in enumerate(paths)]
    urls_df = create_literal_df(
        spark, rows, file_id="bigint", source_name="string", url="string"
    )
    return fetch_csv_files(urls_df, **options)


def from_urls(spark, folder, layout, files, line_end="\n", **options):
    return fetch_test_files(
        spark, write_files(folder, files, line_end), **options
    ).scan(layout, keep=())


def from_url_ranges(spark, folder, layout, files, line_end="\n"):
    return from_urls(
        spark, folder, layout, files, line_end, block_bytes=get_small_block_size(files)
    )


def get_small_block_size(files):
    """Return a block size that splits the files into about ten blocks."""
    return sum(len(line) + 1 for lines in files for line in lines) // 10 + 1


FILE_READERS = [from_a_folder, from_split_files, from_urls, from_url_ranges]
parametrize_file_readers = pytest.mark.parametrize("read", FILE_READERS)


@parametrize_file_readers
def test_reads_crlf_line_endings(spark, tmp_path, read):
    files = [["b;c;a", '1;2;"x\ny"', "3;4;z", "5;6;7;8", "9"], []]
    df = read(spark, tmp_path, TYPED_SCHEMA, files, line_end="\r\n")
    assert_rows_equal(df, [("x\ny", 1, 2.0), ("z", 3, 4.0), (None, 9, None)])


def test_empty_source_without_header_raises(spark, tmp_path):
    (path,) = write_files(tmp_path, [[]])
    with pytest.raises(MissingColumnsError):
        read_source(spark, str(path), TYPED_SCHEMA)
    with pytest.raises(MissingColumnsError):
        fetch_test_files(spark, [path]).require_accepted(TYPED_SCHEMA)


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({MAX_PARTITION_BYTES_KEY: "2000"})
    df = from_a_folder(
        spark, tmp_path, TYPED_SCHEMA, [["c;b;a", *[f'0;{n};"x"' for n in range(2000)]]]
    )
    assert df.rdd.getNumPartitions() > 5
    assert_rows_equal(df, [("x", n, 0.0) for n in range(2000)])


def test_landed_records_size_is_close_to_gzipped_input(spark, tmp_path):
    rng = random.Random(14)
    coordinate_lists = (
        [round(rng.uniform(40, 50), 4) for _ in range(200)] for _ in range(2000)
    )
    text = "\n".join(
        ["a;b;c", *(f"{coordinates};1;2" for coordinates in coordinate_lists)]
    )
    gzip_size = (tmp_path / "in.csv.gz").write_bytes(gzip.compress(text.encode()))
    records_df = land_csv_files(spark, {"s": [str(tmp_path)]}).records
    landed_files = [Path(urlparse(file).path) for file in records_df.inputFiles()]
    assert records_df.count() == 2000
    assert sum(file.stat().st_size for file in landed_files) < 1.3 * gzip_size


def test_multiline_record_can_span_multiple_blocks(spark, tmp_path):
    value = "looks like;1;2\n" * 60
    df = from_split_files(
        spark, tmp_path, TYPED_SCHEMA, [["a;b;c", f'"{value}";3;4', "last;5;6"]]
    )
    assert_rows_equal(df, [(value, 3, 4.0), ("last", 5, 6.0)])


@parametrize_file_readers
def test_parsed_rows_are_independent_of_block_size_and_reader(spark, tmp_path, read):
    files = [
        [
            'a;b;"x\ny\nlong enough\nto cross\nblocks";c;z',
            "broken header;1;;2",
            "again;3;;4",
        ],
        ["a;b;c", "lone;5;6\rreturn;7;8", "plain;9;10"],
        ["a;b;c", '5" pipe;1;2', 'x""y;3;4', '7" pipe;5;6'],
    ]
    expected = [("broken header", 1, 2.0), ("again", 3, 4.0)]
    expected += [("lone", 5, 6.0), ("return", 7, 8.0), ("plain", 9, 10.0)]
    expected += [('5" pipe', 1, 2.0), ('x""y', 3, 4.0), ('7" pipe', 5, 6.0)]
    assert_rows_equal(read(spark, tmp_path, TYPED_SCHEMA, files), expected)


@parametrize_file_readers
def test_unclosed_quote_raises_with_file_name(spark, tmp_path, read):
    files = [["a;b;c"], ["a;b;c", "ok;0;0", '"abc;1;2', "x;3;4", "y;5;6"]]
    with pytest.raises(UnclosedQuoteError, match="/1.csv ends inside"):
        read(spark, tmp_path, TYPED_SCHEMA, files)


def test_record_boundaries_match_python_csv_on_random_input(spark, tmp_path):
    rng = random.Random(12)
    texts = ["".join(rng.choices('""";;\n\n\rx', k=60)) + '"x"\nend' for _ in range(60)]
    paths = write_files(tmp_path, [[text] for text in texts])
    expected = []
    for path, text in zip(paths, texts):
        lines = io.StringIO(f"{text}\n", newline="").readlines()
        reader = csv.reader(lines, delimiter=";")
        end_lines = [reader.line_num for _ in reader]
        records = [
            "".join(lines[start:end]).rstrip("\r\n")
            for start, end in zip([0, *end_lines], end_lines)
        ]
        if records[-1] == "end":
            expected += [(path.name, *record) for record in enumerate(records)]
    path_landing = land_csv_files(spark, {"s": [str(tmp_path)]})
    for landing in (path_landing, fetch_test_files(spark, paths, block_bytes=5)):
        headers_df = landing.files.filter("NOT unclosed").selectExpr(
            "file_id", "0", "header_text"
        )
        joined_df = landing.records.union(headers_df).join(landing.files, "file_id")
        actual_df = joined_df.selectExpr(
            "substring_index(url, '/', -1)", "record_no", "record_text"
        )
        assert_rows_equal(actual_df, expected)


def test_quote_state_tracking_is_independent_of_batch_size():
    rng = random.Random(13)
    columns = [pa.array(sorted(rng.choices(range(9), k=200)))]
    columns += [pa.array(rng.choices([False, True], k=200)) for _ in range(2)]

    def get_quote_states(size):
        batches = (
            tuple(column[start : start + size] for column in columns)
            for start in range(0, 200, size)
        )
        return pa.concat_arrays(follow_quotes(batches))

    assert get_quote_states(1) == get_quote_states(7) == get_quote_states(200)


@pytest.mark.parametrize("sep", [";", ",", "|", "\t"])
def test_schema_is_inferred_from_all_values_across_files(spark, tmp_path, sep):
    files = [
        ["n;x;N;;none", '01;1;"a;b";7;NA', "too;many;fields;;;"],
        ["x;n;n;file_id", "2.5;2;z;9"],
    ]
    write_files(
        tmp_path, [[line.replace(";", sep) for line in lines] for lines in files]
    )
    df = load_csv_inferred(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out", "things", sep)
    header_names = [field.metadata[HEADER_NAME] for field in df.schema[2:]]
    assert dict(zip(header_names, df.dtypes[2:])) == {
        "n": ("n", "bigint"),
        "x": ("x", "double"),
        "N": ("N_2", "string"),
        "": ("_2", "bigint"),
        "file_id": ("file_id_2", "bigint"),
        "none": ("none", "double"),
    }
    saved_df = spark.read.parquet(f"{tmp_path}/out/things").drop("file_id", "record_no")
    assert_rows_equal(
        saved_df, [(1, 1.0, f"a{sep}b", 7, None, None), (2, 2.5, None, None, 9, None)]
    )


def test_source_format_is_detected_from_file_extension(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b"a;b;c\n01;01;1e1\n"))
    assert_rows_equal(
        read_source(spark, f"{tmp_path}/*.csv.gz", TYPED_SCHEMA), [("01", 1, 10.0)]
    )


def test_source_with_missing_column_raises(spark, tmp_path):
    (path,) = write_files(tmp_path, [["a;c", "1;2"]])
    create_literal_df(spark, [], a="string", c="double").write.parquet(
        f"{tmp_path}/table"
    )
    for location in (str(path), f"{tmp_path}/table"):
        with pytest.raises(MissingColumnsError, match="lacks columns: b"):
            read_source(spark, location, TYPED_SCHEMA)
    with pytest.raises(MissingColumnsError, match="0.csv lacks columns: b"):
        fetch_test_files(spark, [path]).require_accepted(TYPED_SCHEMA)


def test_typed_table_is_conformed_to_schema(spark):
    df = spark.createDataFrame(
        [(float("nan"), 7, "10.0", True), (1.5, None, "2F", False)],
        "` c` double, `a ` int, b string, extra boolean",
    )
    assert_rows_equal(TYPED_SCHEMA.conform(df), [("7", 10, None), (None, None, 1.5)])
    assert DATED_SCHEMA.conform(df.withColumnRenamed("b", "year")).columns == [
        "c",
        "year",
    ]


def make_requests_df(spark, urls):
    return create_literal_df(spark, enumerate(urls), key="bigint", url="string")


def test_unreadable_url_fails_job(spark, tmp_path):
    url = (tmp_path / "absent.csv").as_uri()
    with pytest.raises(OSError, match="cannot read file:.*absent.csv"):
        download.probe(url)
    with pytest.raises(PySparkException, match="cannot read file:.*absent.csv"):
        fetch_csv_files(make_requests_df(spark, [url]).toDF("file_id", "url"))


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a function that mocks every HTTP response and returns the captured requests."""

    def mock_response(status, body, length=None):
        headers = (
            f"HTTP/1.1 {status} -\r\nContent-Length: {length or len(body)}\r\n\r\n"
        )
        connection = SimpleNamespace(
            makefile=lambda mode: io.BytesIO(headers.encode() + body)
        )
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            response = HTTPResponse(connection)
            response.begin()
            return response

        monkeypatch.setattr(download, "urlopen", fake_urlopen)
        return requests

    return mock_response


@pytest.mark.parametrize(
    "pieces",
    [
        download.whole_text,
        partial(download.lines_of_range, start=0, end=None, version=None),
        partial(download.lines_of_range, start=0, end=99, version=None),
    ],
)
def test_truncated_download_raises(answer_with, pieces):
    answer_with(206, b"a;b\n1;", length=18)
    with pytest.raises(OSError, match="cannot read .*12"):
        list(pieces(CSV_URL))
    answer_with(206, b"a;b\n1;")
    assert "\n".join(pieces(CSV_URL)) == "a;b\n1;"


def test_range_request_fails_when_file_version_changes(answer_with):
    requests = answer_with(200, b"the whole new file\n")
    assert download.probe(CSV_URL) == (0, None)
    with pytest.raises(OSError, match="has changed"):
        list(download.lines_of_range(CSV_URL, 5, 9, "v1"))
    assert requests[-1].headers == {"Range": "bytes=5-", "If-range": "v1"}


def test_byte_ranges_of_any_size_yield_each_line_once(tmp_path):
    lines = ["é;b", "", "a long line", "", "", "x"]
    (path,) = write_files(tmp_path, [lines])
    file_size = path.stat().st_size
    for range_size in range(1, file_size + 2):
        ranges = [
            (start, start + range_size) for start in range(0, file_size, range_size)
        ]
        chunks = [
            download.lines_of_range(path.as_uri(), *bounds, None) for bounds in ranges
        ]
        assert [line for chunk in chunks for line in chunk] == lines


def test_download_is_streamed_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(download, "CHARACTERS_PER_BATCH", 100)
    (path,) = write_files(tmp_path, [["123456789"] * 95])
    request_batches = make_requests_df(spark, [path.as_uri()]).toArrow().to_batches()
    read_lines = partial(download.lines_of_range, start=0, end=None, version=None)
    batches = download.download(request_batches, read_lines)
    assert [batch.num_rows for batch in batches] == [*[10] * 9, 5]


def test_json_arrays_are_read_from_paths_and_urls(spark, tmp_path):
    schema = SourceSchema("things", {"name": TEXT, "tags": "array<string>"})
    bodies = [
        '\n[\n {"tags": [], "name": "caf\\u00e9", "other": {"name": 1}},'
        '\n {"tags": ["a", null]}\n]\n',
        "[]",
        '[{"tags": "not a list", "name": "kept"}]',
        '[{"name": "followed by another array"}], []',
        '{"name": "a lone object"}',
        '[{"name": "cut off"}, {"na',
        '[{"name": "followed by more"}][]',
        '[{"name": "followed by a field"}], "more": []',
        '[{"name": "beside a null"}, null]',
        '[{"name": "closes an enclosing object"}]],"complete":true} <html>',
        '[{"name": "closes an enclosing list"}],[{"_seal": ""}]] <html>',
        "[{'name': 'single quotes'}]",
    ]
    paths = [tmp_path / f"{index}.json" for index in range(len(bodies))]
    for path, body in zip(paths, bodies):
        path.write_text(body)
    fetched_df = fetch_documents(
        make_requests_df(spark, [path.as_uri() for path in paths]), "key"
    )
    for documents_df in (read_documents(spark, str(tmp_path)), fetched_df):
        df = explode_elements(with_parsed_elements(documents_df, schema), keep=[])
        assert_rows_equal(
            df, [(1, "café", []), (2, None, ["a", None]), (1, "kept", None)]
        )
