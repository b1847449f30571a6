"""Accuracy tests for approximate aggregations and models."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pytest

from starforge.analytics import profiles, queries
from starforge.analytics.profiles import SHARE_COLUMNS
from starforge.analytics.withheld import estimate_withheld
from starforge.errors import ModelError
from starforge.plans import sql as tables
from starforge.plans.layouts import CONSO_REGION, SECTOR_CONSO_COLUMNS
from starforge.quality.queries import approx_key_counts
from starforge.sources.locations import read_table
from tests.comparing import assert_matches_sql, connect_duckdb


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def on(*dataset_names):
    return pytest.mark.parametrize("data_dir", dataset_names, indirect=True)


def run_duckdb_query(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


ELIGIBLE_ROWS_SQL = f"""(
    SELECT *, annee = max(annee) OVER () AS is_latest FROM {tables.CONSO_REGION}
    WHERE pdl > 0 AND annee IS NOT NULL)"""


def test_model_halves_baseline_error_on_held_out_year(spark, sample_dir):
    estimates = estimate_withheld(read_table(spark, sample_dir, CONSO_REGION))
    test_rows = estimates.rows.filter("row_kind = 'test'").collect()
    training_sql = f"{ELIGIBLE_ROWS_SQL} WHERE conso > 0 AND NOT is_latest"
    [(geomean_conso_per_pdl,)] = run_duckdb_query(
        sample_dir, f"SELECT geomean(conso / pdl) FROM {training_sql}"
    )
    model_error = np.mean(
        [abs(math.log(row.estimated_conso / row.conso)) for row in test_rows]
    )
    baseline_error = np.mean(
        [
            abs(math.log(row.pdl * geomean_conso_per_pdl / row.conso))
            for row in test_rows
        ]
    )
    assert (estimates.test_error, estimates.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )
    assert model_error <= baseline_error / 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, sample_dir, scale):
    data_dir = sample_dir.removesuffix("sf0.001") + scale
    clustered_df = queries.department_profile_clusters(spark, data_dir)
    sum_exprs = [f"coalesce(sum({name}), 0)" for name in SECTOR_CONSO_COLUMNS]
    total_expr = " + ".join(sum_exprs)
    share_exprs = ", ".join(
        f"{sum_expr} / ({total_expr}) AS {name}"
        for sum_expr, name in zip(sum_exprs, SHARE_COLUMNS)
    )
    statement = f"""
        SELECT code_departement, {share_exprs}
        FROM {tables.CONSO_DEPT} WHERE code_departement IS NOT NULL
        GROUP BY code_departement HAVING {total_expr} > 0"""
    assert_matches_sql(clustered_df.drop("cluster_no"), statement, data_dir)

    rows = np.array(clustered_df.select(*SHARE_COLUMNS, "cluster_no").collect())
    points = rows[:, :-1]
    assignments = rows[:, -1].astype(int)
    assert set(assignments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[assignments == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.98
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_estimate_writes_error_metrics(spark, sample_dir, tmp_path):
    queries.withheld_conso_estimate(spark, sample_dir, report_path=f"{tmp_path}/errors")
    (metrics,) = spark.read.parquet(f"{tmp_path}/errors").collect()
    assert 0 < metrics.test_error < metrics.baseline_error


def test_clustering_raises_on_empty_cluster(spark, sample_dir, monkeypatch):
    stub_model = SimpleNamespace(summary=SimpleNamespace(clusterSizes=[5, 0, 1, 1]))
    monkeypatch.setattr(profiles.KMeans, "fit", lambda *_: stub_model)
    with pytest.raises(ModelError, match="empty"):
        queries.department_profile_clusters(spark, sample_dir)
