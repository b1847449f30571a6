"""Energy consumption reports by geography, industry and operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from starforge.functions.numbers import safe_ratio
from starforge.operators.columns import filter_not_null
from starforge.operators.joins import left_join
from starforge.plans.layouts import SECTOR_CONSO_COLUMNS
from starforge.plans.staging import with_numeric_region_code
from starforge.sinks.scratch import materialize

SERIES_KEY = ("code_departement", "filiere")

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def rollup_by_geography(conso_dept: DataFrame) -> DataFrame:
    """Roll up sector consumption to department, region and national level in one pass."""
    national_keys = ["annee", "filiere"]
    region_keys = [*national_keys, "code_region"]
    dept_keys = [*region_keys, "code_departement"]
    geo_level = (
        when(grouping("code_region") == 1, "all")
        .when(grouping("code_departement") == 1, "region")
        .otherwise("department")
    )
    measure_cols = [*SECTOR_CONSO_COLUMNS, "consototale"]
    totals_df = conso_dept.groupingSets(
        [dept_keys, region_keys, national_keys], *dept_keys
    ).agg(
        geo_level.alias("geo_level"),
        count("*").alias("n_rows"),
        *[F.sum(name).alias(name) for name in measure_cols],
    )
    return totals_df.select("geo_level", *dept_keys, "n_rows", *measure_cols)


def get_top_industries(conso_region: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` industries by consumption per year, energy type and region."""
    keys = ["annee", "filiere", "code_region"]
    valid_df = filter_not_null(
        with_numeric_region_code(conso_region), *keys, "code_naf", "conso"
    )
    # Round to kWh so that floating-point summation order cannot break ties.
    totals_df = valid_df.groupBy(*keys, "code_naf").agg(
        F.round(F.sum("conso"), 3).alias("total_mwh"), F.sum("pdl").alias("total_pdl")
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("total_mwh"), "code_naf")
    ranked_df = totals_df.withColumn("rank_no", row_number().over(rank_window))
    return ranked_df.filter(col("rank_no") <= n).select(
        *keys, col("rank_no").cast("bigint"), "code_naf", "total_mwh", "total_pdl"
    )


def compute_yearly_totals(conso_dept: DataFrame) -> DataFrame:
    """Compute ``total_mwh`` across all operators per department, energy type and year."""
    keys = [*SERIES_KEY, "annee"]
    valid_df = filter_not_null(conso_dept, *keys)
    return valid_df.groupBy(*keys).agg(F.sum("consototale").alias("total_mwh"))


def compute_year_over_year(conso_dept: DataFrame) -> DataFrame:
    """Compute year-over-year growth, which is null if the previous calendar year is missing."""
    prev_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("annee").rangeBetween(-1, -1)
    )
    return (
        compute_yearly_totals(conso_dept)
        .withColumn("previous_mwh", F.max("total_mwh").over(prev_year_window))
        .withColumn("growth_factor", try_divide("total_mwh", "previous_mwh"))
    )


def compute_market_shares(conso_region: DataFrame) -> DataFrame:
    """Compute each operator's totals, region count and market share per year and energy type.

    One market can contain nearly every operator, so market totals use a join instead of a window
    to avoid a skewed partition.
    """
    market_keys = ["annee", "filiere"]
    operators_df = (
        with_numeric_region_code(conso_region)
        .groupBy(*market_keys, "operateur")
        .agg(
            F.sum("conso").alias("total_mwh"),
            F.sum("pdl").alias("total_pdl"),
            count_distinct("code_region").alias("n_regions"),
        )
    )
    operators_df = materialize(operators_df, "operator_totals")
    markets_df = operators_df.groupBy(*market_keys).agg(
        F.sum("total_mwh").alias("market_mwh")
    )
    return left_join(operators_df, markets_df, market_keys).select(
        *market_keys,
        "operateur",
        "total_mwh",
        "total_pdl",
        safe_ratio("total_mwh", "total_pdl").alias("mwh_per_pdl"),
        "n_regions",
        try_divide("total_mwh", "market_mwh").alias("market_share"),
    )


def compute_consumption_per_point_quantiles(conso_region: DataFrame) -> DataFrame:
    """Compute min, max and approximate quantiles of consumption per delivery point, by industry."""
    per_point_df = conso_region.filter("pdl > 0 AND conso IS NOT NULL").selectExpr(
        "filiere", "code_naf", "conso / pdl AS value"
    )
    approx_quantiles = percentile_approx(
        "value", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    stats_df = per_point_df.groupBy("filiere", "code_naf").agg(
        count("*").alias("n_rows"),
        F.min("value").alias("min_value"),
        approx_quantiles.alias("estimates"),
        F.max("value").alias("max_value"),
    )
    quantile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return stats_df.selectExpr(
        "filiere", "code_naf", "n_rows", "min_value", *quantile_exprs, "max_value"
    )
