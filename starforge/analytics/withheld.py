"""Imputation of consumption values that publishers withhold for confidentiality.

The model predicts log consumption per delivery point from hierarchical group means. Each level
refines the one above it, and small groups are shrunk toward their parent's estimate, so a rare or
unseen industry falls back to its sector. Training is a single aggregation.
"""

from __future__ import annotations

import logging
import sys
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    when,
)

from starforge.operators.columns import filter_not_null
from starforge.operators.joins import left_join
from starforge.plans.layouts import CONSO_REGION_KEY
from starforge.sinks.formats import PARQUET
from starforge.sinks.scratch import materialize, new_scratch_path

_log = logging.getLogger(__name__)

_FEATURE_COLUMNS = (
    "code_categorie_consommation",
    "filiere",
    "code_grand_secteur",
    "code_naf",
)
_HIERARCHY_LEVELS = (_FEATURE_COLUMNS[:1], _FEATURE_COLUMNS[:3], _FEATURE_COLUMNS)

# Shrinkage strength: the parent's estimate counts as this many rows in the group mean.
_PARENT_WEIGHT = 0.5


class EstimationResult(NamedTuple):
    """Estimated rows and the mean absolute log errors on the held-out latest year.

    The baseline predicts the geometric mean of the training rows for every delivery point. The
    errors are None if the latest year has no known values. ``report`` is the saved single-row
    table containing both errors.
    """

    rows: DataFrame
    report: DataFrame
    test_error: float | None
    baseline_error: float | None


def estimate_withheld(
    conso_region: DataFrame, report_path: str | None = None
) -> EstimationResult:
    """Impute withheld values and evaluate the model on the latest year's known values.

    The model is trained only on earlier years to avoid target leakage. The error metrics are
    written to ``report_path``, which defaults to a scratch path.
    """
    valid_df = conso_region.filter("pdl > 0 AND annee IS NOT NULL")
    is_latest_year = col("annee") == lit(valid_df.agg(F.max("annee")).first()[0])
    is_labeled = col("conso") > 0

    group_stats_df = materialize(
        valid_df.filter(is_labeled & ~is_latest_year)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(count("*").alias("n"), expr("sum(ln(conso) - ln(pdl)) AS total")),
        "consumption_model",
    )
    global_log_mean = group_stats_df.selectExpr(
        "coalesce(sum(total) / sum(n), 0)"
    ).first()[0]

    row_kind = when(isnull("conso"), "withheld").when(
        is_labeled & is_latest_year, "test"
    )
    tagged_df = valid_df.select(
        *CONSO_REGION_KEY, "pdl", "conso", row_kind.alias("row_kind")
    )
    estimates_df = materialize(
        _predict(
            filter_not_null(tagged_df, "row_kind"), group_stats_df, global_log_mean
        ),
        "estimates",
    )

    log_predictions = {
        "test_error": ln("estimated_conso"),
        "baseline_error": ln("pdl") + global_log_mean,
    }
    metrics_df = estimates_df.filter("row_kind = 'test'").agg(
        *[
            avg(F.abs(value - ln("conso"))).alias(name)
            for name, value in log_predictions.items()
        ]
    )
    report_path = report_path or new_scratch_path(
        valid_df.sparkSession, "estimate_errors"
    )
    report_df = PARQUET.save(metrics_df, report_path)
    errors = report_df.first()
    _log.info(
        "mean absolute log error: model %s, baseline %s; saved at %s",
        *errors,
        report_path,
    )
    return EstimationResult(estimates_df, report_df, *errors)


def _predict(
    df: DataFrame, group_stats_df: DataFrame, global_log_mean: float
) -> DataFrame:
    smoothed_mean = expr(
        f"(coalesce(total, 0) + {_PARENT_WEIGHT}D * log_use) / (coalesce(n, 0) + {_PARENT_WEIGHT}D)"
    )
    predictions_df = df.withColumn("log_use", lit(global_log_mean))
    for level_keys in _HIERARCHY_LEVELS:
        level_stats_df = group_stats_df.groupBy(*level_keys).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        predictions_df = left_join(
            predictions_df, level_stats_df, level_keys
        ).withColumn("log_use", smoothed_mean)
        predictions_df = predictions_df.drop("n", "total")
    estimate = col("pdl") * exp("log_use")
    clamped = least(
        greatest(estimate, lit(sys.float_info.min)), lit(sys.float_info.max)
    )
    return predictions_df.select(*df.columns, clamped.alias("estimated_conso"))
