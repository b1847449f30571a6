"""Queries that run data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.dimensions import find_code_conflicts, require_unique_codes
from starforge.operators.profiling import profile_columns
from starforge.plans.layouts import (
    CONSO_DEPT,
    CONSO_REGION,
    ENERGY_SOURCES,
    GAZ_DEPT,
    PROD_ELEC_DEPT,
    PROD_ELEC_REGION,
)
from starforge.plans.stars import WAREHOUSE
from starforge.quality import reconciliation, source_checks, star_checks
from starforge.sinks.scratch import materialize
from starforge.sources.locations import read_table, read_tables


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and ranges for every column of the seven sources."""
    source_dfs = read_tables(spark, data_dir, *ENERGY_SOURCES.values())
    return profile_columns(dict(zip(ENERGY_SOURCES, source_dfs)))


def source_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the regional consumption source."""
    return source_checks.find_duplicate_keys(read_table(spark, data_dir, CONSO_REGION))


def conso_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write departmental rows with a missing or incorrect total to a quarantine table."""
    invalid_df = source_checks.find_invalid_totals(
        read_table(spark, data_dir, CONSO_DEPT)
    )
    return materialize(invalid_df, "quarantined_totals")


def gaz_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each department's monthly gas indicator series."""
    return source_checks.find_missing_months(read_table(spark, data_dir, GAZ_DEPT))


def operator_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operator name variant to its preferred spelling."""
    return source_checks.find_operator_name_variants(
        *read_tables(spark, data_dir, CONSO_REGION, CONSO_DEPT)
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of operators and fact keys, for sizing a build."""
    return source_checks.estimate_key_counts(read_table(spark, data_dir, CONSO_REGION))


def operator_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each operator and year appears in one or both consumption sources."""
    return reconciliation.compute_operator_coverage(
        *read_tables(spark, data_dir, CONSO_REGION, CONSO_DEPT)
    )


def conso_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the regional and departmental consumption sources."""
    return reconciliation.reconcile_consumption(
        *read_tables(spark, data_dir, CONSO_REGION, CONSO_DEPT)
    )


def production_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's electricity production with the sum over its departments."""
    source_dfs = read_tables(spark, data_dir, PROD_ELEC_REGION, PROD_ELEC_DEPT)
    return reconciliation.reconcile_production(*source_dfs)


def dimension_key_conflicts(
    spark: SparkSession, data_dir: str, *, fail: bool = False
) -> DataFrame:
    """Find duplicate codes in the warehouse dimensions. With ``fail``, raise if any exist."""
    dimension_names = WAREHOUSE.labelled_dimensions
    staged_tables = WAREHOUSE.stage(
        spark, data_dir, WAREHOUSE.sources_of(dimension_names)
    )
    dimensions = {
        name: WAREHOUSE.dimension(name, staged_tables) for name in dimension_names
    }
    if fail:
        require_unique_codes(dimensions)
    return find_code_conflicts(dimensions)


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly join fan-out from duplicate codes in both warehouse consumption facts."""
    energy_columns = {"fact_conso_dept": "consototale", "fact_conso_region": "conso"}
    inputs = WAREHOUSE.inputs_for(
        spark, data_dir, energy_columns, WAREHOUSE.labelled_dimensions
    )
    return star_checks.compute_fanout_by_year(WAREHOUSE, inputs, energy_columns)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the warehouse fact tables."""
    inputs = WAREHOUSE.inputs_for(
        spark, data_dir, WAREHOUSE.facts, WAREHOUSE.dimensions
    )
    return star_checks.count_orphan_keys(
        WAREHOUSE, inputs, star_checks.WAREHOUSE_FOREIGN_KEYS
    )
