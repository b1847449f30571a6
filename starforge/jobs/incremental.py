"""Incremental loads that apply newly landed files to existing tables without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starforge.frames import union_all
from starforge.operators.columns import filter_not_null
from starforge.operators.dimensions import extend_dimension
from starforge.operators.merge import get_latest_per_key, merge_into
from starforge.plans.layouts import (
    BIOMETHANE,
    CONSO_DEPT,
    CONSO_REGION,
    CONSO_REGION_KEY,
)
from starforge.plans.staging import (
    INVALID_REGION_CODE,
    stage_biomethane_sites,
    with_numeric_region_code,
)
from starforge.sinks.versioned import VersionedTable
from starforge.sources.landing import ARRIVAL_ORDER, LandingZone

SITE_YEAR_KEY = ("annee", "id_unique_projet")


def select_regional_consumption(
    conso_region_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the regional consumption merge key, ``conso``, ``pdl`` and any extra columns."""
    normalized_df = with_numeric_region_code(conso_region_df, INVALID_REGION_CODE)
    return normalized_df.select(*CONSO_REGION_KEY, "conso", "pdl", *extra_columns)


def merge_regional_figures(table: VersionedTable, landing: LandingZone) -> DataFrame:
    """Upsert new years and late corrections into a table of ``select_regional_consumption`` rows.

    The latest record for a key replaces all existing rows with that key. Returns the table with
    each row's merge outcome.
    """
    records_df = select_regional_consumption(
        landing.scan(CONSO_REGION, ARRIVAL_ORDER), *ARRIVAL_ORDER
    )
    updates_df = get_latest_per_key(records_df, CONSO_REGION_KEY, ARRIVAL_ORDER)
    return merge_into(table, updates_df.drop(*ARRIVAL_ORDER), CONSO_REGION_KEY)


def refresh_biomethane_fact(table: VersionedTable, landing: LandingZone) -> DataFrame:
    """Upsert landed records into the biomethane fact, rewriting only the affected year partitions.

    The fact table retains the site code (see ``stage_biomethane_sites``), so corrections can be
    matched without rereading the source. Returns the table with each row's merge outcome.
    """
    records_df = stage_biomethane_sites(
        landing.scan(BIOMETHANE, ARRIVAL_ORDER), *ARRIVAL_ORDER
    )
    valid_df = filter_not_null(records_df, *SITE_YEAR_KEY)
    updates_df = get_latest_per_key(valid_df, SITE_YEAR_KEY, ARRIVAL_ORDER)
    return merge_into(table, updates_df.drop(*ARRIVAL_ORDER), SITE_YEAR_KEY)


def extend_operators(dimension: VersionedTable, landing: LandingZone) -> DataFrame:
    """Append new operators, preserving the surrogate keys that published facts reference.

    Returns the full dimension, with ``is_new`` flagging the rows added by this call.
    """
    operators_df = union_all(
        landing.scan(source_schema).select("operateur")
        for source_schema in (CONSO_REGION, CONSO_DEPT)
    )
    first_new_id = extend_dimension(dimension, operators_df, "operateur_id")
    return dimension.read().withColumn("is_new", col("operateur_id") >= first_new_id)
