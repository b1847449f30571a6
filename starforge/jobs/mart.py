"""Separate jobs to build and publish the twelve tables of the on-demand data mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.delimited import SEPARATOR
from starforge.jobs.build import Build, select_locations
from starforge.operators.summaries import get_head_and_tail_rows
from starforge.parallel import run_in_parallel
from starforge.plans.stars import MART, Tables
from starforge.sinks.publication import Publication

# The geographic code and dimension key columns shown in each fact table's preview.
_PREVIEW_SORT_COLUMNS = {
    "fact_table_conso_energy_dept": ("code_departement", "operateur_id"),
    "fact_table_conso_energy_region": ("code_region", "operateur_id"),
    "fact_table_prod_energy": ("code_departement", "domaine_tension_id"),
}


def build_mart(
    spark: SparkSession,
    locations: Mapping[str, str],
    folder: str,
    run_id: str | None = None,
    *,
    unique_codes: bool = False,
    sep: str = SEPARATOR,
) -> Publication:
    """Build nine dimensions and three facts as CSV, replacing any previous build in ``folder``.

    A fractional region code or an unparseable gas date fails the job. See ``build_warehouse`` for
    the other arguments.
    """
    build = Build(spark, MART, folder, run_id)
    staged_tables = build.stage_locations(
        select_locations(locations, MART.staging), sep
    )
    return build.publish(staged_tables, unique_codes=unique_codes)


def publish_mart(spark: SparkSession, build_dir: str, root: str) -> Publication:
    """Publish the built tables to ``root``, replacing the current publication.

    The facts are first validated by a full read with the CSV dialect and schema they were written
    with. If a fact is unreadable or any table is missing, the current publication is left intact.
    """
    build_output = Publication(spark, build_dir)
    facts = build_output.tables(MART.facts)
    run_in_parallel(
        spark,
        facts,
        lambda name: facts[name].write.format("noop").mode("append").save(),
    )
    return Publication(spark, root).publish_copy(build_output, MART.table_names)


def preview_facts(tables: Tables, n: int = 5) -> DataFrame:
    """Return each fact's first and last ``n`` rows by year, geographic code and dimension key."""
    previews = {
        name: tables[name].selectExpr(
            "annee", f"string({geo_col}) AS place_code", f"{dimension_key} AS member_id"
        )
        for name, (geo_col, dimension_key) in _PREVIEW_SORT_COLUMNS.items()
    }
    return get_head_and_tail_rows(previews, n)
