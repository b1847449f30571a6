"""Query wrappers that run each batch job on a data directory and return its output or a summary.

Output is written under the session's checkpoint directory. To keep it, call the job directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from starforge.frames import union_all
from starforge.functions.quoting import literal
from starforge.jobs import conformed, incremental
from starforge.jobs.build import Build, get_source_locations
from starforge.jobs.mart import build_mart, preview_facts
from starforge.jobs.warehouse import (
    build_warehouse,
    build_warehouse_from_landing,
    load_typed_tables,
    stage_landing,
)
from starforge.operators.joins import left_join
from starforge.operators.merge import KEPT, OUTCOME_COLUMN
from starforge.operators.summaries import describe_tables
from starforge.parallel import run_in_parallel
from starforge.plans.layouts import (
    BIOMETHANE,
    CONSO_DEPT,
    CONSO_REGION,
    ENERGY_INJECTED_COLUMN,
    ENERGY_PRODUCED_COLUMNS,
)
from starforge.plans.staging import stage_biomethane_sites
from starforge.plans.stars import MART, WAREHOUSE
from starforge.sinks.formats import CSV
from starforge.sinks.scratch import materialize, new_scratch_path, create_scratch_table
from starforge.sources.locations import read_landing, read_table, read_tables

TYPED_DATABASE = "starforge_scratch"

# The energy column summed as the control total for each warehouse fact table.
CONTROL_TOTALS = {
    "fact_conso_dept": "consototale",
    "fact_conso_region": "conso",
    "fact_prod_elec": ENERGY_PRODUCED_COLUMNS["photovoltaique"],
    "fact_prod_gaz": ENERGY_INJECTED_COLUMN,
}


def warehouse_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the warehouse, then read back and summarize its 13 tables."""
    publication = build_warehouse(
        spark, get_source_locations(data_dir), new_scratch_path(spark, "warehouse")
    )
    return describe_tables(publication.tables())


def warehouse_build_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the warehouse from raw landed CSV files, then summarize its 13 tables."""
    result = build_warehouse_from_landing(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    return describe_tables(result.publication.tables())


def warehouse_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build after one fact table, resume it, and total the published facts by year."""
    root = new_scratch_path(spark, "warehouse")
    locations = get_source_locations(data_dir)
    interrupted_build = Build(spark, WAREHOUSE, root)
    inputs = interrupted_build.add_dimensions(
        interrupted_build.stage_locations(locations)
    )
    interrupted_build.write_csv(inputs, [*WAREHOUSE.dimensions, "fact_conso_dept"])

    facts = build_warehouse(spark, locations, root, interrupted_build.run_id).tables(
        CONTROL_TOTALS
    )
    energy_df = union_all(
        facts[name].selectExpr(
            f"{literal(name)} AS table_name", "annee", f"{energy_col} AS mwh"
        )
        for name, energy_col in CONTROL_TOTALS.items()
    )
    return energy_df.groupBy("table_name", "annee").agg(
        count("*").alias("n_rows"), F.sum("mwh").alias("total_mwh")
    )


def publish_at_fixed_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the warehouse and summarize what a plain CSV reader sees at each table's path.

    The first build reads the source tables and the second reads the landed files. The paths are
    read once when the second build has ``stopped`` midway, and again after it is ``republished``.
    """
    root = new_scratch_path(spark, "warehouse")
    publication = build_warehouse(spark, get_source_locations(data_dir), root)

    def summarize_published(phase: str) -> DataFrame:
        tables = run_in_parallel(
            spark,
            WAREHOUSE.table_names,
            lambda name: CSV.read(spark, publication.address(name)),
        )
        summary_df = describe_tables(tables).select(lit(phase).alias("moment"), "*")
        return materialize(summary_df, phase)

    second_build = Build(spark, WAREHOUSE, root)
    staged, _, _ = stage_landing(spark, second_build, data_dir)
    second_build.write_csv(second_build.add_dimensions(staged), WAREHOUSE.dimensions)
    stopped_df = summarize_published("stopped")
    build_warehouse_from_landing(spark, data_dir, root, second_build.run_id)
    return stopped_df.union(summarize_published("republished"))


def warehouse_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse as catalog tables, then query each by name and summarize it."""
    root = new_scratch_path(spark, "warehouse")
    tables = load_typed_tables(
        spark, get_source_locations(data_dir), root, TYPED_DATABASE
    )
    year_counts_df = union_all(
        tables[name]
        .select("annee")
        .distinct()
        .selectExpr(f"{literal(name)} AS table_name", "count(*) AS n_years")
        for name in WAREHOUSE.facts
    )
    summary_df = left_join(
        describe_tables(tables).drop("column_names"), year_counts_df, ["table_name"]
    )
    # Materialize now, because the next load replaces the tables registered under these names.
    return materialize(summary_df, "typed_tables")


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, then read back and summarize its 12 tables."""
    mart = build_mart(
        spark, get_source_locations(data_dir), new_scratch_path(spark, "mart")
    )
    return describe_tables(mart.tables())


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's three fact tables as CSV and return the first and last five rows of each."""
    inputs = MART.inputs_for(spark, data_dir, MART.facts)

    def write_fact(name: str) -> DataFrame:
        return CSV.save(MART.fact(name, inputs), new_scratch_path(spark, name))

    return preview_facts(run_in_parallel(spark, MART.facts, write_fact))


def conso_region_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write regional consumption partitioned by year, then upsert the landed files into it."""
    consumption_df = incremental.select_regional_consumption(
        read_table(spark, data_dir, CONSO_REGION)
    )
    table = create_scratch_table(consumption_df, "conso_region", slice_by="annee")
    return incremental.merge_regional_figures(table, read_landing(spark, data_dir))


def fact_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and refresh the year-partitioned biomethane fact, then total by year and department."""
    sites_df = stage_biomethane_sites(read_table(spark, data_dir, BIOMETHANE))
    table = create_scratch_table(sites_df, "fact_prod_gaz", slice_by="annee")
    fact_df = incremental.refresh_biomethane_fact(table, read_landing(spark, data_dir))
    year_status_df = fact_df.groupBy("annee").agg(
        bool_or(col(OUTCOME_COLUMN) != KEPT).alias("rewritten")
    )
    totals_df = fact_df.groupBy("annee", "code_departement").agg(
        count("*").alias("n_rows"), F.sum(ENERGY_INJECTED_COLUMN).alias("injected_mwh")
    )
    return left_join(totals_df, year_status_df, ["annee"])


def dim_operateur_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the operator dimension, then append the new operators found in the landed files."""
    staged = WAREHOUSE.stage(spark, data_dir, WAREHOUSE.sources_of(["dim_operateur"]))
    dim_table = create_scratch_table(
        WAREHOUSE.dimension("dim_operateur", staged), "dim_operateur"
    )
    return incremental.extend_operators(dim_table, read_landing(spark, data_dir))


def dim_departement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the department history as an SCD Type 2 dimension."""
    history_df = conformed.build_department_history(
        read_table(spark, data_dir, CONSO_DEPT)
    )
    return materialize(history_df, "dim_departement_history")


def conso_region_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize a denormalized regional consumption table with one label per code."""
    labelled_df = conformed.standardize_labels(
        *read_tables(spark, data_dir, CONSO_REGION, CONSO_DEPT)
    )
    return materialize(labelled_df, "conso_region_labelled")
