"""Test the physical plan properties that the jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from starforge.cli import QUERIES
from starforge.operators.joins import left_join, anti_join
from starforge.operators.star import DimensionJoin, star_join
from starforge.plans import sql
from starforge.plans.queries import fact_conso_region
from starforge.plans.stars import WAREHOUSE
from starforge.sinks.scratch import materialize, create_scratch_table
from starforge.sources.landing import LandingZone
from starforge.sources.layouts import WHOLE, SourceSchema

N_ROWS = 30_000

# Lower the thresholds so a small table behaves like a large one under the default settings.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

UNPERSISTED_QUERIES = [
    "approx_key_counts",
    "conso_geography_rollup",
    "conso_year_over_year",
    "csv_infer_types",
    "csv_scan_by_header",
    "department_energy_balance",
    "fact_orphan_keys",
    "gaz_dept_against_region",
    "operator_market_share",
    "production_mix",
    "source_column_profile",
    "top_industries_by_region",
]


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where about a third of the rows have key 0, and disable auto-broadcast."""
    configure(LARGE_TABLE_CONF)
    df = spark.range(0, N_ROWS, 1, 12)
    return df.selectExpr(
        "IF(rand(1) < 1 / 3, 0, id) AS key", "string(xxhash64(id)) AS text"
    )


def get_max_partition_share(df):
    """Return the largest row count written by a single task, as a fraction of N_ROWS."""
    materialized_df = materialize(df, "joined")
    return (
        materialized_df.groupBy("_metadata.file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        / N_ROWS
    )


def test_star_join_splits_skewed_key_without_broadcast(spark, skewed):
    dim_df = spark.range(2 * N_ROWS).selectExpr("id DIV 2 AS key")
    assert (
        get_max_partition_share(
            star_join(skewed, [DimensionJoin("members", on="key")], {"members": dim_df})
        )
        < 0.1
    )


def test_join_with_own_aggregate_splits_skewed_null_key(skewed):
    df = skewed.replace(0, None, "key")
    assert (
        get_max_partition_share(left_join(df, df.groupBy("key").count(), ["key"])) < 0.1
    )


def test_merge_anti_join_splits_skewed_key(spark, skewed):
    updates_df = spark.range(1, 100).selectExpr("id AS key")
    assert get_max_partition_share(anti_join(skewed, updates_df, ["key"])) < 0.1


def test_large_landed_file_is_parsed_in_parallel(spark, skewed):
    files_df = spark.range(N_ROWS).selectExpr(
        "id AS file_id", "'s' AS source_name", "'n' AS header_text"
    )
    records_df = skewed.selectExpr(
        "key AS file_id", "1 AS record_no", "text AS record_text"
    )
    assert (
        get_max_partition_share(
            LandingZone(files_df, records_df).scan(SourceSchema("s", {"n": WHOLE}))
        )
        < 0.1
    )


def test_type_inference_uses_skew_join_for_large_landed_file(spark, skewed):
    files_df = spark.range(N_ROWS).selectExpr("id AS file_id", "'n' AS header_text")
    types_df = LandingZone(
        files_df, skewed.toDF("file_id", "record_text")
    ).inferred_types()
    types_df.collect()
    assert re.search(r"SortMergeJoin\(skew=true\).*Inner", get_physical_plan(types_df))


def test_small_dimensions_are_broadcast_to_avoid_fact_shuffle(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    inputs = WAREHOUSE.inputs_for(spark, sample_dir, ["fact_conso_dept"])
    plan = get_physical_plan(WAREHOUSE.fact("fact_conso_dept", inputs))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_merge_reads_only_affected_partitions(spark):
    table = create_scratch_table(
        spark.range(3).selectExpr("id AS year", "1 AS n"), "t", slice_by="year"
    )
    affected_df = table.read().where(table.touched_by(spark.range(1).toDF("year")))
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+L = 0", get_physical_plan(affected_df)
    )


@pytest.mark.parametrize("name", UNPERSISTED_QUERIES)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, sample_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)


def test_declared_schema_allows_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    plan = get_physical_plan(
        QUERIES["approx_conso_per_point_quantiles"](spark, sample_dir)
    )
    assert (
        "ReadSchema: struct<filiere:string,code_naf:bigint,conso:double,pdl:bigint>"
        in plan
    )
    assert "GreaterThan(pdl,0)" in plan
    assert "IsNotNull(filiere)" in get_physical_plan(
        QUERIES["conso_year_over_year"](spark, sample_dir)
    )


def test_csv_record_is_split_once_despite_downstream_filters(spark, sample_dir):
    df = QUERIES["csv_scan_by_header"](spark, sample_dir)
    assert get_physical_plan(df.dropna()).count("split(record_text") == 1


def test_preview_scans_each_fact_table_once(spark, sample_dir):
    preview_df = QUERIES["fact_preview"](spark, sample_dir)
    preview_df.collect()
    assert get_physical_plan(preview_df).count("FileScan csv") == 3
