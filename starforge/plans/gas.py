"""Monthly readings and yearly rollups of the renewable-gas indicator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, struct

from starforge.functions.dates import (
    parse_first_matching_format,
    to_month_index,
    to_date,
    to_date_or_fail,
    year_of,
)
from starforge.operators.columns import with_column_evaluated_once, filter_not_null

YEARLY_GAS_KEY = ("code_departement", "annee")


def compute_yearly_gas_statistics(
    gaz_dept: DataFrame, *, fail_on_bad_date: bool
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the indicator per department and year.

    The year comes from ``date``, or ``date_annee`` for files that only provide a year. Rows without
    a year or department are dropped; a year with only null values is kept, with null statistics.
    """
    year_exprs = []
    if "date" in gaz_dept.columns:
        year_exprs.append(
            year_of(to_date_or_fail("date") if fail_on_bad_date else to_date("date"))
        )
    if "date_annee" in gaz_dept.columns:
        year_exprs.append(col("date_annee"))
    key = struct(
        col("code_officiel_departement").alias("code_departement"),
        coalesce(*year_exprs).alias("annee"),
    )
    # Evaluate both key fields together, so an invalid date fails even if the department is null.
    keyed_df = with_column_evaluated_once(gaz_dept, "key", key).select("key.*", "igrm")
    return (
        filter_not_null(keyed_df, *YEARLY_GAS_KEY)
        .groupBy(*YEARLY_GAS_KEY)
        .agg(
            count("igrm").alias("n_values"),
            avg("igrm").alias("avg_igrm"),
            F.min("igrm").alias("min_igrm"),
            F.max("igrm").alias("max_igrm"),
        )
    )


def combine_yearly_statistics(parts: DataFrame) -> DataFrame:
    """Merge partial ``compute_yearly_gas_statistics`` results from disjoint subsets of the rows."""
    return parts.groupBy(*YEARLY_GAS_KEY).agg(
        F.sum("n_values").alias("n_values"),
        expr("try_divide(sum(avg_igrm * n_values), sum(n_values)) AS avg_igrm"),
        F.min("min_igrm").alias("min_igrm"),
        F.max("max_igrm").alias("max_igrm"),
    )


def with_parsed_dates(
    readings: DataFrame, date_col: str, formats: Sequence[str]
) -> DataFrame:
    """Parse a mixed-format date column, adding ``form_no``, ``parsed_date`` and ``annee``."""
    parsed_df = with_column_evaluated_once(
        readings, "_date", parse_first_matching_format(date_col, formats)
    )
    flattened_df = parsed_df.select("*", "_date.*").drop("_date")
    return flattened_df.withColumn("annee", year_of(col("parsed_date")))


def get_monthly_readings(gas_df: DataFrame, location: Column, alias: str) -> DataFrame:
    """Select ``location`` as ``alias``, ``month`` and ``igrm``, dropping nulls and invalid dates."""
    monthly_df = with_column_evaluated_once(
        gas_df, "month", to_month_index(to_date("date"))
    )
    return filter_not_null(
        monthly_df.select(location.alias(alias), "month", "igrm"),
        alias,
        "month",
        "igrm",
    )
