"""Linear trend forecast of each department's consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope

from starforge.analytics.consumption import SERIES_KEY, compute_yearly_totals
from starforge.operators.columns import filter_not_null

MIN_YEARS = 3


def forecast_next_year(conso_dept: DataFrame) -> DataFrame:
    """Fit a least-squares trend per department and energy type, and forecast the next year.

    All series are fitted in a single aggregation. A regression line passes through its series'
    mean, and extrapolating from there avoids the precision loss of an intercept at year 0.
    """
    yearly_df = filter_not_null(compute_yearly_totals(conso_dept), "total_mwh")
    trends_df = yearly_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_years"),
        regr_slope("total_mwh", "annee").alias("slope_mwh"),
        (F.max("annee") + 1).alias("forecast_year"),
        avg("annee").alias("mean_year"),
        avg("total_mwh").alias("mean_mwh"),
    )
    return trends_df.filter(col("n_years") >= MIN_YEARS).selectExpr(
        *SERIES_KEY,
        "n_years",
        "slope_mwh",
        "forecast_year",
        "mean_mwh + slope_mwh * (forecast_year - mean_year) AS forecast_mwh",
    )
