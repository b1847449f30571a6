"""Entry points that run the reports and models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.analytics import consumption, production
from starforge.analytics.profiles import cluster_departments
from starforge.analytics.trends import forecast_next_year
from starforge.analytics.withheld import estimate_withheld
from starforge.plans.layouts import (
    BIOMETHANE,
    CONSO_DEPT,
    CONSO_REGION,
    GAZ_DEPT,
    GAZ_REGION,
    PROD_ELEC_DEPT,
)
from starforge.sources.locations import read_table, read_tables


def conso_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sector consumption to department, region and national level."""
    return consumption.rollup_by_geography(read_table(spark, data_dir, CONSO_DEPT))


def top_industries_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five industries by consumption per region, year and energy type."""
    return consumption.get_top_industries(read_table(spark, data_dir, CONSO_REGION))


def conso_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's year-over-year consumption growth."""
    return consumption.compute_year_over_year(read_table(spark, data_dir, CONSO_DEPT))


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid operator's share of the energy delivered."""
    return consumption.compute_market_shares(read_table(spark, data_dir, CONSO_REGION))


def approx_conso_per_point_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of consumption per delivery point for outlier detection."""
    return consumption.compute_consumption_per_point_quantiles(
        read_table(spark, data_dir, CONSO_REGION)
    )


def production_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of a department's electricity production."""
    return production.compute_technology_mix(
        read_table(spark, data_dir, PROD_ELEC_DEPT)
    )


def department_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's consumption with its local production."""
    source_dfs = read_tables(spark, data_dir, CONSO_DEPT, PROD_ELEC_DEPT, BIOMETHANE)
    return production.compute_energy_balance(*source_dfs)


def gaz_dept_against_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly gas indicator, its rolling mean and its region's value."""
    source_dfs = read_tables(spark, data_dir, GAZ_DEPT, GAZ_REGION, CONSO_DEPT)
    return production.compare_gas_to_region(*source_dfs)


def conso_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's consumption per department and energy type from its linear trend."""
    return forecast_next_year(read_table(spark, data_dir, CONSO_DEPT))


def withheld_conso_estimate(
    spark: SparkSession, data_dir: str, *, report_path: str | None = None
) -> DataFrame:
    """Estimate consumption for the withheld rows and the held-out latest year.

    The model and baseline errors on that year are saved as a single-row table.
    """
    return estimate_withheld(
        read_table(spark, data_dir, CONSO_REGION), report_path
    ).rows


def department_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the departments into four consumption profiles."""
    return cluster_departments(read_table(spark, data_dir, CONSO_DEPT))
