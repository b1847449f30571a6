"""Test what readers see after successful, failed and retried writes."""

import csv
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from starforge.errors import ConflictingWriteError, MissingTablesError, StarforgeError
from starforge.frames import create_literal_df
from starforge.functions.delimited import BYTE_ORDER_MARK
from starforge.parallel import run_in_parallel
from starforge.sinks import scratch
from starforge.sinks.catalog import (
    create_database,
    register_external_table,
    qualified_name,
)
from starforge.sinks.folders import Folder
from starforge.sinks.formats import CSV, JSON_LINES, PARQUET
from starforge.sinks.manifests import ManifestLog
from starforge.sinks.publication import Publication
from starforge.sinks.table_set import TableSet
from starforge.sinks.versioned import MicroBatch, VersionedTable
from tests.comparing import assert_rows_equal

EDGE_CASE_STRINGS = [
    " a ",
    "NA",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "大",
]


@pytest.fixture
def numbers(spark):
    return lambda *values: create_literal_df(
        spark, [(value,) for value in values], n="bigint"
    )


def inject_failure(df):
    return df.withColumn("n", expr("IF(n = 2, raise_error('stopped'), n)"))


def test_csv_round_trips_strings_for_spark_and_python_readers(spark, tmp_path):
    expected = [[text, text] for text in EDGE_CASE_STRINGS]
    df = create_literal_df(spark, expected, **{"a / b": "string", "c-d": "string"})
    assert_rows_equal(CSV.save(df, f"{tmp_path}/t"), expected)
    (part_file,) = (tmp_path / "t").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as stream:
        assert list(csv.reader(stream)) == [df.columns, *expected]


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES])
def test_random_strings_round_trip(spark, tmp_path, file_format):
    rng = random.Random(4)
    alphabet = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        BYTE_ORDER_MARK,
        "𝒜",
        "x",
    ]
    expected = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(2)]
        for _ in range(20_000)
    ]
    df = spark.createDataFrame(expected, "a string, b string")
    assert_rows_equal(file_format.save(df, f"{tmp_path}/t"), expected)


@pytest.mark.parametrize("types", [{"a": "bigint"}, {"a": "bigint", "b": "string"}])
def test_csv_preserves_all_null_rows(spark, tmp_path, types):
    null_rows = [[None] * len(types)] * 2
    assert_rows_equal(
        CSV.save(create_literal_df(spark, null_rows, **types), f"{tmp_path}/t"),
        null_rows,
    )


def test_json_output_includes_null_fields(spark, tmp_path):
    JSON_LINES.write(
        create_literal_df(spark, [(None, "")], a="string", b="string"), f"{tmp_path}/t"
    )
    assert [part_file.read_text() for part_file in tmp_path.glob("t/*.json")] == [
        '{"a":null,"b":""}\n'
    ]


def test_status_counts_only_complete_expected_tables(spark, tmp_path, numbers):
    tables = TableSet(spark, str(tmp_path))
    for name, df in {
        "full": numbers(1, None),
        "empty": numbers(),
        "extra": numbers(1),
    }.items():
        tables.write(name, df)
    (tmp_path / "half").mkdir()
    (tmp_path / "half" / "part-0.csv").write_text("n\n1\n")

    status_df = tables.status(["full", "empty"])
    assert_rows_equal(status_df, [("full", True, 2, True), ("empty", True, 0, True)])
    assert_rows_equal(
        tables.status(["empty", "half", "absent"]),
        [
            ("empty", True, 0, False),
            ("half", False, None, False),
            ("absent", False, None, False),
        ],
    )
    with pytest.raises(MissingTablesError, match="half, absent"):
        tables.require(["full", "half", "absent"])


def test_incomplete_table_is_rewritten_without_deleting_partial_files(
    spark, tmp_path, numbers
):
    partial_file = tmp_path / "t" / "part-0.csv"
    partial_file.parent.mkdir()
    partial_file.write_text("n\n9\n")
    tables = TableSet(spark, str(tmp_path))
    tables.write("t", numbers(1))
    assert_rows_equal(tables.read("t"), [("1",)])
    assert partial_file.exists()
    with pytest.raises(ConflictingWriteError):
        tables.write("t", numbers(2))


def test_publication_is_replaced_atomically(spark, tmp_path, numbers):
    publication = Publication(spark, str(tmp_path))
    assert publication.tables() == {}
    previous_tables = publication.publish(
        {"a": numbers(1), "stale": numbers(1)}
    ).tables()

    with pytest.raises(PySparkException, match="stopped"):
        publication.publish({"a": numbers(5), "b": inject_failure(numbers(1, 2))})
    assert list(publication.tables()) == ["a", "stale"]
    assert_rows_equal(publication.tables()["a"], [(1,)])

    Publication(spark, str(tmp_path)).publish({"a": numbers(7), "b": numbers(8)})
    assert list(publication.tables()) == ["a", "b"]
    assert_rows_equal(publication.tables()["a"], [(7,)])
    assert_rows_equal(previous_tables["a"], [(1,)])


def test_external_readers_see_latest_complete_version_at_stable_path(
    spark, tmp_path, numbers
):
    def read_published_values():
        reader = spark.read.options(header=True, recursiveFileLookup=True)
        return [row.n for row in reader.csv(f"{tmp_path}/a.csv").collect()]

    (tmp_path / "neighbour.csv").write_text("kept")
    publication = Publication(spark, str(tmp_path)).publish(
        {"a": numbers(1), "stale": numbers()}
    )
    with pytest.raises(PySparkException, match="stopped"):
        publication.publish({"a": numbers(5), "b": inject_failure(numbers(2))})
    with pytest.raises(ConflictingWriteError, match="neighbour.csv exists"):
        publication.publish({"a": numbers(6), "neighbour": numbers(6)})
    assert read_published_values() == ["1"]

    publication.publish({"a": numbers(7)})
    assert read_published_values() == ["7"]
    assert sorted(path.name for path in tmp_path.glob("*.csv")) == [
        "a.csv",
        "neighbour.csv",
    ]
    assert (tmp_path / "neighbour.csv").read_text() == "kept"


def test_publication_supports_hadoop_filesystem_root(spark, tmp_path, numbers):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./out", tmp_path.as_uri()
    )
    Publication(spark, "viewfs://store/out/root").publish({"a": numbers(1, None)})
    assert_rows_equal(CSV.read(spark, f"{tmp_path}/root/a.csv"), [("1",), (None,)])


def test_concurrent_manifest_commits_conflict(spark, tmp_path):
    first_writer = ManifestLog(spark, str(tmp_path))
    second_writer = ManifestLog(spark, str(tmp_path))
    base_manifest = second_writer.latest()
    first_writer.commit(first_writer.latest(), {"by": "first"})
    with pytest.raises(ConflictingWriteError):
        second_writer.commit(base_manifest, {"by": "second"})
    assert second_writer.latest() == (1, {"by": "first"})


def test_failed_write_leaves_table_unchanged(spark, tmp_path, numbers):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(MissingTablesError):
        table.read()
    table.append(numbers(1))
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="stopped"):
            write(inject_failure(numbers(1, 2)))
    table.create_if_absent(numbers().schema)
    table.replace(table.read().selectExpr("n + 1 AS n"))
    assert_rows_equal(VersionedTable(spark, str(tmp_path)).read(), [(2,)])


def test_micro_batch_append_is_idempotent_per_stream(spark, tmp_path, numbers):
    batches = [
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("b", 0),
        None,
        MicroBatch("a", 0),
    ]
    for value, batch in enumerate(batches):
        VersionedTable(spark, str(tmp_path)).append(numbers(value), batch)
    assert_rows_equal(VersionedTable(spark, str(tmp_path)).read(), [(0,), (2,), (3,)])


def test_compaction_preserves_rows_and_applied_batches(spark, tmp_path, numbers):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in range(3):
        table.append(numbers(batch_id), MicroBatch("a", batch_id))
    table.compact()
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert len(table.read().inputFiles()) == 1
    assert table.has_applied(MicroBatch("a", 2))


def test_appends_auto_compact_and_preserve_commit_metadata(spark, tmp_path, numbers):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in range(17):
        table.append(numbers(batch_id), MicroBatch("a", batch_id), {"last": batch_id})
        assert table.notes() == {"last": batch_id}
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(17)])
    assert len(ManifestLog(spark, str(tmp_path)).latest().content["folders"]) == 3
    table.append(numbers(99))
    assert table.notes() == {}


def test_partition_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    def make_df(*rows):
        return create_literal_df(spark, rows, year="bigint", value="string")

    VersionedTable(spark, str(tmp_path), "year").replace(
        make_df((1, "a"), (2, "b"), (None, "c"))
    )
    table = VersionedTable(spark, str(tmp_path))
    files_before = set(table.read().inputFiles())
    table.replace_slices(make_df((2, "B"), (None, "C"), (3, "D")))

    assert_rows_equal(table.read(), [(1, "a"), (2, "B"), (None, "C"), (3, "D")])
    retained_files = files_before & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in retained_files] == ["year=1"]


def test_external_table_accepts_relative_path(spark, tmp_path, numbers):
    root = os.path.relpath(tmp_path)
    saved_df = PARQUET.save(numbers(1), f"{root}/files")
    create_database(spark, "relative", f"{root}/database")
    register_external_table(spark, "relative.numbers", f"{root}/files", saved_df.schema)
    assert_rows_equal(spark.table("relative.numbers"), [(1,)])


def test_external_table_location_is_updated_without_dropping_table(spark, tmp_path):
    create_database(spark, "moving", f"{tmp_path}/database")
    for load_id, rows in enumerate(
        [[(1, 1), (2, 2), (3, None)], [(4, 2), (5, 3), (6, None)], []]
    ):
        df = create_literal_df(spark, rows, n="bigint", year="bigint")
        PARQUET.write(df, f"{tmp_path}/{load_id}", "year")
        register_external_table(
            spark, "moving.t", f"{tmp_path}/{load_id}", df.schema, "year"
        )
        assert_rows_equal(spark.table("moving.t"), rows)
        if load_id == 0:
            spark.sql("ALTER TABLE moving.t SET TBLPROPERTIES (survives = 'yes')")
    assert_rows_equal(
        spark.sql("SHOW TBLPROPERTIES moving.t (survives)"), [("survives", "yes")]
    )


def test_managed_table_is_never_replaced(spark, tmp_path, numbers):
    create_database(spark, "owned", f"{tmp_path}/database")
    table_name = qualified_name("owned", "numbers")
    numbers(1).write.saveAsTable(table_name)
    with pytest.raises(ConflictingWriteError, match="not external"):
        register_external_table(spark, table_name, f"{tmp_path}/new", numbers().schema)
    assert_rows_equal(spark.table(table_name), [(1,)])


def test_scratch_scope_cleans_up_only_its_own_tables(spark, numbers):
    unscoped_df = scratch.materialize(numbers(1), "outside")
    with scratch.scratch_scope(spark):
        scoped_df = run_in_parallel(
            spark, ["t"], lambda name: scratch.materialize(numbers(2), name)
        )["t"]
        folder = Folder(spark, scoped_df.inputFiles()[0].rpartition("/")[0])
        assert folder.names()
    assert not folder.names()
    assert_rows_equal(unscoped_df, [(1,)])


def test_iterate_until_deletes_intermediate_results(numbers):
    seen_files = []

    def has_converged(df):
        seen_files.extend(df.inputFiles())
        return df.first().n == 3

    result_df = scratch.iterate_until(
        numbers(0), lambda df: df.selectExpr("n + 1 AS n"), has_converged
    )
    assert_rows_equal(result_df, [(3,)])
    assert len(seen_files) == 4 and not any(
        Folder(result_df.sparkSession, file).has("") for file in seen_files[1:3]
    )


def test_scratch_tables_require_shared_storage_on_cluster():
    assert scratch.resolve_shared_folder("hdfs:///shared", "yarn") == "hdfs:///shared"
    assert scratch.resolve_shared_folder("/shared", "local[2]") == "/shared"
    assert scratch.resolve_shared_folder(None, "local[2]").startswith("file:")
    with pytest.raises(StarforgeError, match="spark.checkpoint.dir"):
        scratch.resolve_shared_folder(None, "yarn")
