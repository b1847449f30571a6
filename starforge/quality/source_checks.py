"""Data quality checks for individual sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lead,
    when,
)

from starforge.frames import union_all
from starforge.functions.dates import format_month_index
from starforge.functions.text import fold_spelling
from starforge.operators.columns import with_column_evaluated_once, filter_not_null
from starforge.operators.joins import left_join
from starforge.plans.gas import get_monthly_readings
from starforge.plans.layouts import CONSO_REGION_KEY, SECTOR_CONSO_COLUMNS
from starforge.plans.staging import INVALID_REGION_CODE, with_numeric_region_code

# Maximum absolute difference at which two energy values are considered equal.
TOLERANCE_MWH = 0.01

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def find_duplicate_keys(conso_region: DataFrame) -> DataFrame:
    """Find duplicate keys. ``n_versions`` is 1 if their measures match, higher if they conflict."""
    parsed_df = with_numeric_region_code(conso_region, INVALID_REGION_CODE)
    versions_df = parsed_df.groupBy(*CONSO_REGION_KEY, "conso", "pdl").count()
    key_stats_df = versions_df.groupBy(*CONSO_REGION_KEY).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("conso").alias("min_conso"),
        F.max("conso").alias("max_conso"),
    )
    return key_stats_df.filter("n_rows > 1")


def find_invalid_totals(conso_dept: DataFrame) -> DataFrame:
    """Return rows whose total is null or differs from the five sectors' sum, with the reason."""
    sector_sum = " + ".join(f"coalesce({name}, 0)" for name in SECTOR_CONSO_COLUMNS)
    any_sector_null = " OR ".join(f"{name} IS NULL" for name in SECTOR_CONSO_COLUMNS)
    summed_df = conso_dept.withColumn("sector_sum", expr(sector_sum))
    invalid_df = summed_df.filter(
        f"consototale IS NULL OR abs(consototale - sector_sum) > {TOLERANCE_MWH}"
    )
    failure_reason = (
        when(isnull("consototale"), "no_total")
        .when(expr(any_sector_null), "withheld_sector")
        .otherwise("wrong_total")
    )
    keys = ["annee", "operateur", "filiere", "code_departement"]
    return invalid_df.select(
        *keys, "consototale", "sector_sum", failure_reason.alias("problem")
    )


def find_missing_months(gaz_dept: DataFrame) -> DataFrame:
    """Return one row per gap between reported months in a department's gas indicator series."""
    readings_df = get_monthly_readings(
        gaz_dept, col("code_officiel_departement"), "code_departement"
    )
    reported_months_df = readings_df.select("code_departement", "month").distinct()
    next_month = lead("month").over(
        Window.partitionBy("code_departement").orderBy("month")
    )
    gaps_df = reported_months_df.withColumn(
        "n_months", next_month - col("month") - 1
    ).filter("n_months > 0")
    return gaps_df.select(
        "code_departement",
        format_month_index(expr("month + 1")).alias("first_month"),
        format_month_index(expr("month + n_months")).alias("last_month"),
        "n_months",
    )


def find_operator_name_variants(
    conso_region: DataFrame, conso_dept: DataFrame
) -> DataFrame:
    """Map each operator name to the most frequent variant that differs only in case or spacing."""
    names_df = union_all(df.select("operateur") for df in (conso_region, conso_dept))
    name_counts_df = (
        filter_not_null(names_df, "operateur")
        .groupBy("operateur")
        .agg(count("*").alias("n_rows"))
    )
    variants_df = name_counts_df.withColumn("folded", fold_spelling("operateur"))
    preferred_names_df = variants_df.groupBy("folded").agg(
        expr("min(struct(-n_rows, operateur)).operateur AS preferred_name"),
        count("*").alias("n_spellings"),
    )
    return left_join(variants_df, preferred_names_df, ["folded"]).drop("folded")


def estimate_key_counts(conso_region: DataFrame) -> DataFrame:
    """Count rows and estimate distinct operators and keys, per year and for ``all`` years.

    Only fixed-size HyperLogLog sketches are shuffled. The overall row merges the yearly sketches.
    """
    operator_hash = when(isnotnull("operateur"), _hash_columns("operateur"))
    # Sketch aggregates evaluate their input in interpreted mode, so precompute the hashes.
    hashes = array(operator_hash, _hash_columns(*CONSO_REGION_KEY))
    yearly_df = (
        with_column_evaluated_once(conso_region, "hashes", hashes)
        .groupBy("annee")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(expr("hashes[0]"), _SKETCH_BITS).alias("operators"),
            hll_sketch_agg(expr("hashes[1]"), _SKETCH_BITS).alias("keys"),
        )
    )
    periods_df = yearly_df.selectExpr(
        "coalesce(string(annee), 'unknown') AS period", "n_rows", "operators", "keys"
    )
    overall_df = yearly_df.selectExpr(
        "'all'",
        "coalesce(sum(n_rows), 0)",
        "hll_union_agg(operators)",
        "hll_union_agg(keys)",
    )
    return periods_df.union(overall_df).select(
        "period",
        "n_rows",
        hll_sketch_estimate("operators").alias("est_operators"),
        hll_sketch_estimate("keys").alias("est_keys"),
    )


def _hash_columns(*columns: str) -> Column:
    """Hash the columns together with their null flags, because ``xxhash64`` skips nulls."""
    return expr(f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})")
