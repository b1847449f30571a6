"""End-to-end tests for the batch jobs: published output, failures, resumption and reruns."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from starforge.errors import (
    AmbiguousKeysError,
    ConflictingWriteError,
    MissingColumnsError,
    MissingTablesError,
)
from starforge.jobs.build import Build, get_source_locations
from starforge.jobs.mart import build_mart, publish_mart
from starforge.jobs.warehouse import (
    build_warehouse,
    build_warehouse_from_landing,
    load_typed_tables,
)
from starforge.plans.layouts import (
    BIOMETHANE,
    ENERGY_SOURCES,
    GAZ_DEPT,
    ENERGY_INJECTED_COLUMN,
)
from starforge.plans.queries import mart_stage_conso_region
from starforge.plans.sql import MART_TABLES, WAREHOUSE_TABLES
from starforge.plans.stars import WAREHOUSE
from starforge.sinks.publication import Publication
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb


def assert_published(publication, sql_by_table, data_dir):
    tables = publication.tables()
    assert list(tables) == list(sql_by_table)
    for name, query in sql_by_table.items():
        assert_matches_sql(tables[name], query, data_dir)


def make_site_row(year, project_id, mwh):
    return {
        "annee": year,
        "id_unique_projet": project_id,
        "code_insee_departement": "1",
        ENERGY_INJECTED_COLUMN: mwh,
    }


def test_warehouse_from_semicolon_csv_matches_table_sources(
    spark, sample_dir, tmp_path
):
    locations = {name: f"{tmp_path}/{name}.csv" for name in ENERGY_SOURCES}
    with connect_duckdb(sample_dir) as connection:
        for name, location in locations.items():
            connection.execute(f"COPY {name} TO '{location}' (DELIMITER ';')")
    publication = build_warehouse(spark, locations, f"{tmp_path}/out")
    assert_published(publication, WAREHOUSE_TABLES, sample_dir)


def test_failed_run_publishes_nothing_and_resumes_from_failed_table(
    spark, sample_dir, tmp_path
):
    locations = get_source_locations(sample_dir)
    root = str(tmp_path)
    previous_publication = Publication(spark, root).publish({"earlier": spark.range(1)})
    failing_fact = replace(
        WAREHOUSE.facts["fact_prod_gaz"],
        rows=lambda biomethane: biomethane.filter(raise_error("disk full").isNull()),
    )
    star = replace(WAREHOUSE, facts={**WAREHOUSE.facts, "fact_prod_gaz": failing_fact})
    failed_build = Build(spark, star, root, "monday")
    with pytest.raises(PySparkException, match="disk full"):
        failed_build.publish(failed_build.stage_locations(locations))
    assert list(previous_publication.folders()) == ["earlier"]

    # Simulate a partial file left behind by the failed write.
    partial_file = Path(failed_build.draft.root, "fact_prod_gaz", "part-leftover.csv")
    partial_file.parent.mkdir(exist_ok=True)
    partial_file.write_text("annee\n1999\n")
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("runs/**/part-*")
    }

    with pytest.raises(ConflictingWriteError, match="other inputs"):
        build_warehouse(spark, get_source_locations("elsewhere"), root, "monday")
    resumed_publication = build_warehouse(spark, locations, root, "monday")
    assert_published(resumed_publication, WAREHOUSE_TABLES, sample_dir)
    mtimes_after = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("runs/**/part-*")
    }
    assert mtimes_before.items() <= mtimes_after.items()
    assert {path.parent.name for path in mtimes_after.keys() - mtimes_before} == {
        "fact_prod_gaz.attempt-2"
    }
    assert not Build(spark, WAREHOUSE, root, "tuesday").staged.has("biomethane")


def test_invalid_input_fails_before_publishing(spark, sample_dir, tmp_path):
    locations = get_source_locations(sample_dir)
    root = str(tmp_path)
    with pytest.raises(MissingTablesError, match="no location for: conso_region"):
        build_warehouse(spark, {}, root)
    with pytest.raises(
        MissingColumnsError, match="gaz_dept lacks columns: code_officiel_dep"
    ):
        build_warehouse(spark, {**locations, "gaz_dept": locations["gaz_region"]}, root)
    with pytest.raises(AmbiguousKeysError):
        build_warehouse(spark, locations, root, unique_codes=True)
    assert Publication(spark, root).folders() == {}


def test_mart_replaces_previous_publication_only_when_complete(
    spark, sample_dir, tmp_path
):
    build_root = f"{tmp_path}/built"
    publish_root = f"{tmp_path}/published"
    publication = Publication(spark, publish_root).publish({"stale": spark.range(1)})
    with pytest.raises(MissingTablesError):
        publish_mart(spark, build_root, publish_root)

    folders = build_mart(spark, get_source_locations(sample_dir), build_root).folders()
    success_marker = Path(folders["dim_region"], "_SUCCESS")
    success_marker.unlink()
    with pytest.raises(MissingTablesError, match="dim_region"):
        publish_mart(spark, build_root, publish_root)
    assert list(publication.folders()) == ["stale"]

    success_marker.touch()
    publish_mart(spark, build_root, publish_root)
    publish_mart(spark, build_root, publish_root)
    assert_published(publication, MART_TABLES, sample_dir)


def test_csv_build_quarantines_malformed_records(spark, tmp_path):
    csv_path = tmp_path / "gas.csv"
    csv_path.write_text(
        "\n".join([",".join(GAZ_DEPT.columns), "2020-01,01,1", "1,2,3,4,5,6"])
    )
    build = Build(spark, WAREHOUSE, f"{tmp_path}/out")
    assert (
        build.stage_locations({"gaz_dept": str(csv_path)}, sep=",")["gaz_dept"].count()
        == 1
    )
    assert_rows_equal(
        build.skipped.read("gaz_dept"),
        [(2, "too_many", "1,2,3,4,5,6", f"file:{csv_path}")],
    )
