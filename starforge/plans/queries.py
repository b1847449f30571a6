"""Queries that build individual warehouse and mart tables from a data directory.

Materialized tables are written under the session's checkpoint directory and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.summaries import describe_tables
from starforge.parallel import run_in_parallel
from starforge.plans.gas import compute_yearly_gas_statistics
from starforge.plans.layouts import GAZ_DEPT
from starforge.plans.staging import normalize_column_names
from starforge.plans.stars import MART, WAREHOUSE, StarSchema
from starforge.sinks.scratch import materialize
from starforge.sources.locations import read_table


def stage_conso_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage warehouse regional consumption with numeric region codes and use per delivery point."""
    return _materialize_staging_table(spark, data_dir, WAREHOUSE, "conso_region")


def mart_stage_conso_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage regional consumption for the mart. A fractional region code fails the job."""
    return _materialize_staging_table(spark, data_dir, MART, "conso_region")


def stage_conso_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage departmental consumption for the warehouse.

    Drops the geometry, suppression count and quality index columns.
    """
    return _materialize_staging_table(spark, data_dir, WAREHOUSE, "conso_dept")


def mart_stage_conso_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage departmental consumption for the mart, keeping the quality indexes."""
    return _materialize_staging_table(spark, data_dir, MART, "conso_dept")


def stage_production_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the electricity and gas sources without geometry and summarize the resulting tables."""
    source_names = ["prod_elec_dept", "prod_elec_region", "gaz_dept", "gaz_region"]
    staged_tables = run_in_parallel(
        spark,
        source_names,
        lambda name: _materialize_staging_table(spark, data_dir, WAREHOUSE, name),
    )
    return describe_tables(staged_tables)


def gaz_dept_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gas indicator's mean, min and max per department and year.

    An unparseable date fails the job.
    """
    gaz_dept = read_table(spark, data_dir, GAZ_DEPT)
    return compute_yearly_gas_statistics(gaz_dept, fail_on_bad_date=True).drop(
        "n_values"
    )


def dim_annee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension shared by the fact tables."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_annee")


def dim_operateur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid operator dimension with surrogate keys."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_operateur")


def dim_domaine_tension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse voltage level dimension with surrogate keys."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_domaine_tension")


def mart_dim_domaine_tension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart voltage level dimension with surrogate keys."""
    return _materialize_dimension(spark, data_dir, MART, "dim_domaine_tension")


def dim_category_consommation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer category dimension."""
    return _materialize_dimension(
        spark, data_dir, WAREHOUSE, "dim_category_consommation"
    )


def dim_secteur_naf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse industry dimension. Unknown industries keep the label ``0``."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_secteur_naf")


def mart_dim_secteur_naf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart industry dimension. Unknown industries are labelled ``UNKNOWN_SECTOR``."""
    return _materialize_dimension(spark, data_dir, MART, "dim_secteur_naf")


def dim_grand_secteur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the broad sector dimension."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_grand_secteur")


def dim_filiere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse energy type dimension, including an unknown member."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_filiere")


def mart_dim_filiere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart energy type dimension, which has no unknown member."""
    return _materialize_dimension(spark, data_dir, MART, "dim_filiere")


def dim_departement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department dimension, including each department's parent region."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_departement")


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension."""
    return _materialize_dimension(spark, data_dir, WAREHOUSE, "dim_region")


def fact_conso_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse consumption fact by year, operator, energy type and department."""
    return _materialize_fact(spark, data_dir, WAREHOUSE, "fact_conso_dept")


def fact_conso_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse consumption fact by year, operator, energy type, region and segment."""
    return _materialize_fact(spark, data_dir, WAREHOUSE, "fact_conso_region")


def fact_prod_elec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse electricity production fact by year, department and voltage level."""
    return _materialize_fact(spark, data_dir, WAREHOUSE, "fact_prod_elec")


def fact_prod_gaz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse biomethane fact from its staging table, one row per site and year."""
    staged_tables = {
        "biomethane": _materialize_staging_table(
            spark, data_dir, WAREHOUSE, "biomethane"
        )
    }
    return materialize(WAREHOUSE.fact("fact_prod_gaz", staged_tables), "fact_prod_gaz")


def fact_table_conso_energy_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart departmental consumption fact, including the quality indexes."""
    return _materialize_fact(spark, data_dir, MART, "fact_table_conso_energy_dept")


def fact_table_conso_energy_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart regional consumption fact, which contains only dimension keys."""
    return _materialize_fact(spark, data_dir, MART, "fact_table_conso_energy_region")


def fact_table_prod_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart electricity production fact with gas statistics by department and year."""
    return _materialize_fact(spark, data_dir, MART, "fact_table_prod_energy")


def _materialize_staging_table(
    spark: SparkSession, data_dir: str, star: StarSchema, name: str
) -> DataFrame:
    return normalize_column_names(
        materialize(star.stage(spark, data_dir, [name])[name], name)
    )


def _materialize_dimension(
    spark: SparkSession, data_dir: str, star: StarSchema, name: str
) -> DataFrame:
    staged_tables = star.stage(spark, data_dir, star.sources_of([name]))
    return materialize(star.dimension(name, staged_tables), name)


def _materialize_fact(
    spark: SparkSession, data_dir: str, star: StarSchema, name: str
) -> DataFrame:
    inputs = star.inputs_for(spark, data_dir, [name])
    return normalize_column_names(materialize(star.fact(name, inputs), name))
