"""Tests for the CLI, run in the shared test Spark session. All names and values are synthetic."""

import json

import pytest

from starforge.cli import main
from starforge.jobs.build import get_source_locations
from starforge.plans.layouts import CONSO_REGION
from starforge.sinks.publication import Publication
from starforge.sinks.versioned import VersionedTable
from tests.comparing import assert_rows_equal
from tests.made_up import make_csv_lines


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main(list(map(str, args))) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_build_and_publish_mart(spark, run, sample_dir, tmp_path):
    sources_path = tmp_path / "sources.json"
    sources_path.write_text(json.dumps(get_source_locations(sample_dir)))
    build_dir = tmp_path / "built"
    publish_dir = tmp_path / "published"

    assert "error: not complete" in run(
        "publish-mart", build_dir, publish_dir, status=1
    )
    run("build-mart", sources_path, build_dir, "--run-id", "first")
    staging_dir = build_dir / "runs" / "first" / "tables"
    assert "true" in run("status", staging_dir, "dim_annee", "dim_region")
    assert "absent" in run("status", staging_dir, "dim_annee", "absent", status=1)
    assert "place_code" in run("publish-mart", build_dir, publish_dir)
    assert len(Publication(spark, str(publish_dir)).folders()) == 12


def test_land_and_apply_deliveries(spark, run, tmp_path):
    csv_path = tmp_path / "sent.csv"
    urls_path = tmp_path / "urls.json"
    landing_dir = tmp_path / "landing"
    urls_path.write_text(json.dumps({"conso_region": csv_path.as_uri()}))
    for rows in ([("Z", 1.0)], [("Z", 2.0), ("A", 3.0)]):
        records = [
            {"annee": 2024, "operateur": name, "conso": mwh} for name, mwh in rows
        ]
        csv_path.write_text("\n".join(make_csv_lines(CONSO_REGION, records)))
        run("land", urls_path, landing_dir, 1)
        for target in ("consumption", "operators"):
            assert f"has {len(rows)} rows" in run(
                "apply-landing", target, landing_dir, tmp_path / target
            )

    consumption_df = VersionedTable(spark, f"{tmp_path}/consumption").read()
    assert_rows_equal(
        consumption_df.select("operateur", "conso"), [("Z", 2.0), ("A", 3.0)]
    )
    assert "outcome" not in consumption_df.columns
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/operators").read(), [("Z", 0), ("A", 1)]
    )


def test_loads_comma_delimited_files_with_inferred_and_declared_schemas(
    spark, run, tmp_path
):
    input_dir = tmp_path / "inbox"
    config_path = tmp_path / "folders.json"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(",".join(CONSO_REGION.columns) + "\nA,2024")
    config_path.write_text(json.dumps({"conso_region": str(input_dir)}))

    assert "annee: long" in run(
        "load-csv", input_dir, tmp_path / "inferred", "figures", "--sep", ","
    )
    assert "loaded" in run("load-files", config_path, tmp_path / "typed", "--sep", ",")
    run("compact", tmp_path / "typed" / "conso_region")
    typed_df = VersionedTable(spark, f"{tmp_path}/typed/conso_region").read()
    assert_rows_equal(typed_df.select("operateur", "annee"), [("A", 2024)])
