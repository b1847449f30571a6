"""Reconciliation of sources that report the same measures at different grains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from starforge.operators.columns import unpivot_groups
from starforge.operators.joins import sum_tables_by_key
from starforge.plans.layouts import (
    ENERGY_PRODUCED_COLUMNS,
    SITE_COUNT_COLUMNS,
    TECHNOLOGIES,
)
from starforge.plans.staging import with_numeric_region_code
from starforge.quality.source_checks import TOLERANCE_MWH

_ROW_COUNT_COLUMNS = ["region_rows", "dept_rows"]


def compute_operator_coverage(
    conso_region: DataFrame, conso_dept: DataFrame
) -> DataFrame:
    """Count the rows in each consumption source per operator and year."""
    keys = ["operateur", "annee"]
    source_dfs = [
        conso_region.selectExpr(*keys, "1 AS region_rows"),
        conso_dept.selectExpr(*keys, "1 AS dept_rows"),
    ]
    found_in = (
        when(col("dept_rows") == 0, "region_only")
        .when(col("region_rows") == 0, "dept_only")
        .otherwise("both")
    )
    return (
        sum_tables_by_key(source_dfs, keys)
        .fillna(0, _ROW_COUNT_COLUMNS)
        .withColumn("found_in", found_in)
    )


def reconcile_consumption(conso_region: DataFrame, conso_dept: DataFrame) -> DataFrame:
    """Compare regional and departmental consumption by year, region and energy type."""
    keys = ["annee", "code_region", "filiere"]
    regional_df = with_numeric_region_code(conso_region)
    source_dfs = [
        regional_df.selectExpr(*keys, "1 AS region_rows", "conso AS region_mwh"),
        conso_dept.selectExpr(*keys, "1 AS dept_rows", "consototale AS dept_mwh"),
    ]
    totals_df = sum_tables_by_key(source_dfs, keys).fillna(0, _ROW_COUNT_COLUMNS)
    ratio = try_divide("region_mwh", "dept_mwh")
    return totals_df.select(
        *keys, *_ROW_COUNT_COLUMNS, "region_mwh", "dept_mwh", ratio.alias("ratio")
    )


def reconcile_production(
    prod_elec_region: DataFrame, prod_elec_dept: DataFrame
) -> DataFrame:
    """Compare each region's site count and energy with its departments' totals, per technology.

    Aggregation runs on the wide format, so only the totals are unpivoted to six rows each.
    """
    keys = ["annee", "code_region"]
    source_dfs = [
        df.selectExpr(
            *keys,
            *[
                f"{SITE_COUNT_COLUMNS[technology]} AS {grain}_sites_{technology}"
                for technology in TECHNOLOGIES
            ],
            *[
                f"{ENERGY_PRODUCED_COLUMNS[technology]} AS {grain}_mwh_{technology}"
                for technology in TECHNOLOGIES
            ],
        )
        for grain, df in (("region", prod_elec_region), ("dept", prod_elec_dept))
    ]
    measures = ["region_sites", "dept_sites", "region_mwh", "dept_mwh"]
    column_groups = {
        technology: [f"{measure}_{technology}" for measure in measures]
        for technology in TECHNOLOGIES
    }
    totals_df = unpivot_groups(
        sum_tables_by_key(source_dfs, keys), keys, column_groups, "technology", measures
    )
    match_condition = (
        f"region_sites = dept_sites AND abs(region_mwh - dept_mwh) <= {TOLERANCE_MWH}"
    )
    return totals_df.withColumn("agrees", expr(f"coalesce({match_condition}, false)"))
