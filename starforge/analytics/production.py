"""Reports on local production of electricity and renewable gas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, try_divide, when

from starforge.functions.dates import format_month_index
from starforge.functions.numbers import sum_non_null, safe_ratio, to_whole_number
from starforge.operators.columns import unpivot_groups, filter_not_null
from starforge.operators.joins import left_join, sum_tables_by_key
from starforge.plans import staging
from starforge.plans.gas import get_monthly_readings
from starforge.plans.layouts import (
    ELECTRICITY,
    GAS,
    ENERGY_INJECTED_COLUMN,
    ENERGY_PRODUCED_COLUMNS,
    PRODUCTION_MEASURES,
    SITE_COUNT_COLUMNS,
    TECHNOLOGIES,
)

_DEPARTMENT_YEAR_KEY = ["annee", "code_departement"]

TRAILING_MONTHS = 12


def compute_technology_mix(prod_elec_dept: DataFrame) -> DataFrame:
    """Compute each technology's share of electricity production per department and year.

    Aggregates before unpivoting, so the total across all six technologies needs no window or join.
    """
    measures_df = prod_elec_dept.select(*_DEPARTMENT_YEAR_KEY, *PRODUCTION_MEASURES)
    totals_df = sum_tables_by_key([measures_df], _DEPARTMENT_YEAR_KEY)
    unpivoted_df = unpivot_groups(
        totals_df.withColumn(
            "all_mwh", sum_non_null(list(ENERGY_PRODUCED_COLUMNS.values()))
        ),
        keep=[*_DEPARTMENT_YEAR_KEY, "all_mwh"],
        groups={
            name: [SITE_COUNT_COLUMNS[name], ENERGY_PRODUCED_COLUMNS[name]]
            for name in TECHNOLOGIES
        },
        label="technology",
        values=["n_sites", "produced_mwh"],
    )
    ratio_cols = {
        "mix_share": try_divide("produced_mwh", "all_mwh"),
        "mwh_per_site": safe_ratio("produced_mwh", "n_sites"),
    }
    return unpivoted_df.withColumns(ratio_cols).drop("all_mwh")


def compute_energy_balance(
    conso_dept: DataFrame, prod_elec_dept: DataFrame, biomethane: DataFrame
) -> DataFrame:
    """Compare electricity and gas consumption with local production per department and year."""
    consumed_cols = {
        name: when(col("filiere") == energy_type, col("consototale"))
        for name, energy_type in (
            ("elec_consumed_mwh", ELECTRICITY),
            ("gas_consumed_mwh", GAS),
        )
    }
    produced_col = sum_non_null(list(ENERGY_PRODUCED_COLUMNS.values())).alias(
        "elec_produced_mwh"
    )
    input_dfs = [
        conso_dept.withColumns(consumed_cols).select(
            *_DEPARTMENT_YEAR_KEY, *consumed_cols
        ),
        prod_elec_dept.select(*_DEPARTMENT_YEAR_KEY, produced_col),
        staging.biomethane(biomethane).withColumnRenamed(
            ENERGY_INJECTED_COLUMN, "biomethane_mwh"
        ),
    ]
    totals_df = filter_not_null(
        sum_tables_by_key(input_dfs, _DEPARTMENT_YEAR_KEY), *_DEPARTMENT_YEAR_KEY
    )
    return totals_df.select(
        *_DEPARTMENT_YEAR_KEY,
        "elec_consumed_mwh",
        "elec_produced_mwh",
        try_divide("elec_produced_mwh", "elec_consumed_mwh").alias("elec_coverage"),
        "gas_consumed_mwh",
        "biomethane_mwh",
        try_divide("biomethane_mwh", "gas_consumed_mwh").alias("gas_coverage"),
    )


def compare_gas_to_region(
    gaz_dept: DataFrame, gaz_region: DataFrame, conso_dept: DataFrame
) -> DataFrame:
    """Return each department's monthly gas indicator, its rolling mean and its region's value."""
    dept_monthly_df = (
        get_monthly_readings(
            gaz_dept, col("code_officiel_departement"), "code_departement"
        )
        .groupBy("code_departement", "month")
        .agg(avg("igrm").alias("dept_igrm"))
    )
    region_monthly_df = (
        get_monthly_readings(
            gaz_region, to_whole_number("code_officiel_region"), "code_region"
        )
        .groupBy("code_region", "month")
        .agg(avg("igrm").alias("region_igrm"))
    )
    trailing_window = (
        Window.partitionBy("code_departement")
        .orderBy("month")
        .rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    trailing_df = dept_monthly_df.withColumn(
        "trailing_igrm", avg("dept_igrm").over(trailing_window)
    )
    with_region_df = left_join(
        trailing_df, _get_latest_regions(conso_dept), ["code_departement"]
    )
    return left_join(
        with_region_df, region_monthly_df, ["code_region", "month"]
    ).select(
        "code_departement",
        format_month_index(col("month")).alias("year_month"),
        "dept_igrm",
        "trailing_igrm",
        "code_region",
        "region_igrm",
    )


def _get_latest_regions(conso_dept: DataFrame) -> DataFrame:
    """Return each department's latest non-null region code, breaking ties by the lowest code."""
    valid_df = filter_not_null(conso_dept, "code_departement", "annee", "code_region")
    return valid_df.groupBy("code_departement").agg(
        expr("min(struct(-annee, code_region)).code_region AS code_region")
    )
