"""K-means clustering of departments by their sector consumption shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from starforge.errors import ModelError
from starforge.operators.columns import filter_not_null
from starforge.plans.layouts import SECTOR_CONSO_COLUMNS, SECTORS
from starforge.sinks.scratch import materialize

SHARE_COLUMNS = [f"share_{sector}" for sector in SECTORS]

_MAX_ITERATIONS = 200
_MAX_STARTS = 5

# K-means converges once no centroid moves more than this fraction of the total standard deviation.
_CONVERGENCE_TOLERANCE = 0.003


def compute_sector_shares(conso_dept: DataFrame) -> DataFrame:
    """Compute each sector's share of consumption for departments with a positive total."""
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in SECTOR_CONSO_COLUMNS
    ]
    totals_df = (
        filter_not_null(conso_dept, "code_departement")
        .groupBy("code_departement")
        .agg(*sum_exprs)
    )
    positive_df = totals_df.withColumn(
        "total", expr(" + ".join(SECTOR_CONSO_COLUMNS))
    ).filter("total > 0")
    share_exprs = [
        f"{name} / total AS {share}"
        for name, share in zip(SECTOR_CONSO_COLUMNS, SHARE_COLUMNS)
    ]
    return positive_df.selectExpr("code_departement", *share_exprs)


def cluster_departments(conso_dept: DataFrame, k: int = 4) -> DataFrame:
    """Return the sector shares with a ``cluster_no`` assigned by k-means on the unscaled shares."""
    profiles_df = materialize(compute_sector_shares(conso_dept), "profiles")
    n_distinct, stddev = profiles_df.selectExpr(
        f"count(DISTINCT {', '.join(SHARE_COLUMNS)})",
        f"sqrt({' + '.join(f'var_pop({share})' for share in SHARE_COLUMNS)})",
    ).first()
    if min(k, n_distinct) < 2:
        return profiles_df.withColumn("cluster_no", lit(0).cast("bigint"))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    clustered_df = _fit_kmeans(
        features_df, min(k, n_distinct), _CONVERGENCE_TOLERANCE * stddev
    ).transform(features_df)
    return clustered_df.select(
        *profiles_df.columns, expr("bigint(prediction) AS cluster_no")
    )


def _fit_kmeans(features_df: DataFrame, k: int, tolerance: float) -> KMeansModel:
    """Fit k-means, retrying with a new seed if the initialization leaves a cluster empty."""
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=tolerance).fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise ModelError(
        f"{_MAX_STARTS} starts of k-means each left one of {k} clusters empty"
    )
