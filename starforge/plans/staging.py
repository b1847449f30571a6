"""Staging transformations that clean each source.

They preserve every row and need no shuffle, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.functions.numbers import (
    safe_ratio,
    to_truncated_number,
    to_whole_number_or_fail,
)
from starforge.functions.text import zero_pad
from starforge.operators.columns import (
    drop_columns,
    rename_columns,
    replace_values,
    require_columns,
    trim_column_names,
)
from starforge.plans.layouts import BIOMETHANE, ENERGY_INJECTED_COLUMN, SECTORS

CONSO_PER_POINT_COLUMN = "conso / pdl"

# Sentinel used by the warehouse for missing or non-numeric region codes.
INVALID_REGION_CODE = 0

# The publishers' label for an unknown industry, and its replacement in the mart.
NO_INDUSTRY_LABEL = "0"
UNKNOWN_INDUSTRY_LABEL = "UNKNOWN_SECTOR"


def with_numeric_region_code(
    conso_region: DataFrame, default: int | None = None
) -> DataFrame:
    """Parse region codes (``04``, ``11.0``) as integers, using ``default`` for invalid values."""
    return conso_region.withColumn(
        "code_region", to_truncated_number("code_region", default)
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename the stored column ``conso / pdl`` to ``conso_per_pdl``, which needs no quoting."""
    return df.withColumnRenamed(CONSO_PER_POINT_COLUMN, "conso_per_pdl")


def warehouse_conso_region(source: DataFrame) -> DataFrame:
    """Parse the region code, add consumption per delivery point and drop the suppression count."""
    require_columns(source, ["code_region", "conso", "pdl"])
    df = with_numeric_region_code(
        drop_columns(source, "nombre_mailles_secretisees"), INVALID_REGION_CODE
    )
    return df.withColumn(CONSO_PER_POINT_COLUMN, safe_ratio("conso", "pdl"))


def mart_conso_region(source: DataFrame) -> DataFrame:
    """Parse the region code as a nullable integer and relabel unknown industries.

    A fractional region code fails the job.
    """
    df = drop_columns(trim_column_names(source), "nombre_mailles_secretisees")
    require_columns(df, ["code_region"])
    df = df.withColumn("code_region", to_whole_number_or_fail("code_region"))
    return replace_values(
        df, "libelle_secteur_naf2", {NO_INDUSTRY_LABEL: UNKNOWN_INDUSTRY_LABEL}
    )


def mart_conso_dept(source: DataFrame) -> DataFrame:
    """Drop geometry and suppression counts from departmental consumption."""
    suppression_count_columns = [
        f"nombre_maille_secretisees_{sector}" for sector in SECTORS
    ]
    return drop_columns(source, "geom", *suppression_count_columns)


def warehouse_conso_dept(source: DataFrame) -> DataFrame:
    """Drop geometry, suppression counts and quality indexes from departmental consumption."""
    return drop_columns(
        mart_conso_dept(source), *[f"indqual{sector}" for sector in SECTORS]
    )


def electricity_production(source: DataFrame) -> DataFrame:
    """Drop the geometry columns from departmental or regional electricity production."""
    return drop_columns(source, "geom", "geo_point_2d")


def gas_indicator(source: DataFrame) -> DataFrame:
    """Drop the geometry columns from the departmental or regional renewable gas indicator."""
    return drop_columns(source, "geom", "centroid")


def stage_biomethane_sites(source: DataFrame, *extra_columns: str) -> DataFrame:
    """Select injection per site and year, padding the department code to match other sources."""
    require_columns(source, BIOMETHANE.columns)
    df = rename_columns(source, {"code_insee_departement": "code_departement"})
    df = df.withColumn("code_departement", zero_pad("code_departement", 2))
    return df.select(
        "annee",
        "code_departement",
        ENERGY_INJECTED_COLUMN,
        "id_unique_projet",
        *extra_columns,
    )


def biomethane(source: DataFrame) -> DataFrame:
    """Select injection per site and year, dropping all 16 site attribute columns."""
    return drop_columns(stage_biomethane_sites(source), "id_unique_projet")
