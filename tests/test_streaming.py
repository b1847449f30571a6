"""Test that streaming jobs match batch results across restarts and micro-batch replays."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from starforge.jobs.sql import WAREHOUSE_DAILY_BUILD
from starforge.plans.layouts import (
    BIOMETHANE,
    CONSO_DEPT,
    CONSO_REGION,
    ENERGY_SOURCES,
    GAZ_DEPT,
)
from starforge.sinks.publication import Publication
from starforge.sinks.versioned import VersionedTable
from starforge.sources.landing import LANDED_FILES
from starforge.sources.layouts import SourceSchema
from starforge.streaming import ingest, sql, upserts
from starforge.streaming.arrivals import IngestionLog, create_file_stream_source
from starforge.streaming.progress import Progress
from starforge.streaming.refresh import stream_warehouse_refresh
from starforge.university import responses
from tests.comparing import assert_rows_equal
from tests.made_up import BASE_TIMESTAMP, generate_edge_case_tables, write_table

EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)


def delete_last_commit(progress):
    """Delete the latest checkpoint commit to simulate a crash after a batch writes its output."""
    commits_dir = Path(progress.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def progress(tmp_path):
    return Progress(f"{tmp_path}/progress")


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, partition_by=None: VersionedTable(
        spark, f"{tmp_path}/{name}", partition_by
    )


@pytest.fixture
def stream(spark, tmp_path, progress):
    """Stream edge-case rows to a job in two files, simulating a crash that replays the first."""

    def run(schema, job, after_each_file=lambda: None, tables=EDGE_CASE_TABLES):
        rows = tables[schema.name]
        for file_index, file_rows in enumerate(
            [rows[len(rows) // 2 :], rows[: len(rows) // 2]]
        ):
            if file_index:
                delete_last_commit(progress)
            write_table(tmp_path / "inbox" / f"{file_index}.parquet", schema, file_rows)
            job(
                create_file_stream_source(spark, f"{tmp_path}/inbox", schema),
                progress=progress,
            ).awaitTermination()
            after_each_file()

    return run


def test_csv_stream_parses_each_file_using_its_own_header(
    spark, tmp_path, progress, table
):
    input_dir = tmp_path / "inbox"
    target_table = table("gas")
    input_dir.mkdir()

    def write_and_ingest(file_name, *lines):
        (input_dir / file_name).write_text("\n".join(lines))
        source = create_file_stream_source(spark, f"{input_dir}/*.csv", GAZ_DEPT)
        upserts.upsert_yearly_gas_stats(
            source, target_table, progress
        ).awaitTermination()

    header = ";".join(GAZ_DEPT.columns)
    write_and_ingest(
        "1.csv",
        header,
        '2020-01;01;1;"a\nb";',
        "2020-02;01;3",
        "2020-03;01;9;;;",
        "NA;01;9;;",
    )
    assert_rows_equal(target_table.read(), [("01", 2020, 2, 2.0, 1.0, 3.0)])
    write_and_ingest(
        "2 [x].csv", " ; ".join(reversed(GAZ_DEPT.columns)), ";;5;01;2020-04"
    )
    write_and_ingest("3.csv", header.replace("date", "date_annee"), "2020;01;7")
    assert_rows_equal(target_table.read(), [("01", 2020, 4, 4.0, 1.0, 7.0)])


def test_parquet_files_are_validated_individually(spark, tmp_path, progress, table):
    row = {
        "date": "2020-01",
        "date_annee": 2021,
        "code_officiel_departement": "01",
        "igrm": 1.0,
    }
    for missing_column in ("date", "date_annee", "igrm"):
        columns = {
            name: dtype
            for name, dtype in GAZ_DEPT.possible_columns.items()
            if name != missing_column
        }
        write_table(
            tmp_path / "inbox" / missing_column, SourceSchema("sent", columns), [row]
        )
    (tmp_path / "inbox" / "page").write_text("<html>a made-up error page</html>")
    source = create_file_stream_source(
        spark, f"{tmp_path}/inbox", GAZ_DEPT, log_root=str(tmp_path)
    )
    upserts.upsert_yearly_gas_stats(source, table("gas"), progress).awaitTermination()

    assert_rows_equal(
        table("gas").read().select("annee", "n_values"), [(2020, 1), (2021, 1)]
    )
    log_entries = IngestionLog(spark, str(tmp_path)).files.read().collect()
    assert {Path(entry.url).name: entry.problem for entry in log_entries} == {
        "date": None,
        "date_annee": None,
        "igrm": "missing_columns",
        "page": "not_parquet",
    }


def test_invalid_files_are_rejected_and_audit_counts_all_records(
    spark, tmp_path, progress
):
    input_dir = tmp_path / "inbox"
    output_root = f"{tmp_path}/tables"
    header = ",".join(GAZ_DEPT.columns)
    file_batches = [
        {
            "lacking": "date,igrm\n1,2\n3,4",
            "cut": f'{header}\n"open\n1',
            "bare": header,
        },
        {"good": f"{header}\n2020-01,01,1.5,x,x\n\n1,2,3,4,5,6\nNA,01,2"},
    ]
    input_dir.mkdir()
    for files in file_batches:
        for file_name, content in files.items():
            (input_dir / file_name).write_text(content)
        query = ingest.stream_files_to_tables(
            spark, {"gaz_dept": str(input_dir)}, output_root, progress, ","
        )
        query.awaitTermination()
        delete_last_commit(progress)

    audit_df = ingest.build_file_audit_report(spark, output_root)
    assert_rows_equal(
        audit_df.select(
            "status", "problem", "n_rows", "n_skipped", "n_null_cells", "double_sum"
        ),
        [
            ("rejected", "missing_columns", 0, 2, 0, None),
            ("rejected", "unclosed_quote", 0, 0, 0, None),
            ("loaded", None, 0, 0, 0, None),
            ("loaded", None, 2, 2, 3, 3.5),
        ],
    )


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path, progress, configure):
    open_cost_key = "spark.sql.files.openCostInBytes"
    configure({open_cost_key: "4m", "spark.sql.files.maxPartitionBytes": "16m"})
    input_dir = tmp_path / "inbox"
    output_root = f"{tmp_path}/tables"
    n_files = 200
    input_dir.mkdir()
    for file_index in range(n_files):
        (input_dir / f"{file_index}.csv").write_text(
            f"{';'.join(GAZ_DEPT.columns)}\n2020-01;01;{file_index}"
        )
    query = ingest.stream_files_to_tables(
        spark, {"gaz_dept": str(input_dir)}, output_root, progress
    )
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < n_files / 10
    assert spark.conf.get(open_cost_key) == "4m"
    audit_df = ingest.build_file_audit_report(spark, output_root).select(
        "n_rows", "double_sum"
    )
    assert_rows_equal(
        audit_df, [(1, float(file_index)) for file_index in range(n_files)]
    )


def test_delivery_times_out_after_one_day_and_only_affected_partitions_are_rewritten(
    stream, table
):
    def make_landed_files(delivery_id, sources, offset_seconds):
        landed_at = BASE_TIMESTAMP + timedelta(seconds=offset_seconds)
        return [
            {"delivery_id": delivery_id, "source_name": s, "landed_at": landed_at}
            for s in sources
        ]

    *early_sources, late_source = ENERGY_SOURCES
    next_range_id = upserts.DELIVERIES_PER_RANGE
    files = (
        make_landed_files(1, [late_source], 86_400)
        + make_landed_files(2, [late_source], 86_401)
        + make_landed_files(1, [late_source], 99_999)
    )
    files += (
        make_landed_files(1, early_sources, 0)
        + make_landed_files(2, early_sources, 0)
        + make_landed_files(next_range_id, early_sources, 0)
    )
    target_table = table("deliveries", partition_by=upserts.DELIVERY_RANGE)
    file_snapshots = []
    job = partial(upserts.track_deliveries, table=target_table)
    tables = {"landed_files": files}
    stream(
        LANDED_FILES,
        job,
        lambda: file_snapshots.append(set(target_table.read().inputFiles())),
        tables,
    )

    assert_rows_equal(
        upserts.get_delivery_status(target_table.read()),
        [
            (1, 8, [], 86_400, "ready"),
            (2, 7, [], 86_401, "timed_out"),
            (next_range_id, 6, [late_source], None, "incomplete"),
        ],
    )
    assert {
        Path(file).parent.name for file in file_snapshots[0] & file_snapshots[1]
    } == {"delivery_range=1"}


def test_header_only_csv_counts_as_delivered_but_rejected_file_does_not(
    spark, tmp_path, progress
):
    source_paths = {name: f"{tmp_path}/{name}/*.csv" for name in ENERGY_SOURCES}
    publication = Publication(spark, f"{tmp_path}/warehouse")

    def write_headers_and_refresh(file_name, headers):
        for name, header in headers.items():
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / file_name).write_text(";".join(header))
        stream_warehouse_refresh(
            spark, source_paths, publication.root, progress
        ).awaitTermination()

    valid_headers = {name: schema.columns for name, schema in ENERGY_SOURCES.items()}
    write_headers_and_refresh("1.csv", {**valid_headers, "biomethane": ["annee"]})
    assert publication.folders() == {}
    write_headers_and_refresh("2.csv", {"biomethane": BIOMETHANE.columns})
    assert len(publication.folders()) == 13
