"""Join fan-out and referential integrity checks that avoid materializing duplicate fact rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starforge.frames import create_literal_df, union_all
from starforge.functions.quoting import literal
from starforge.operators.joins import left_join, sum_tables_by_key
from starforge.operators.star import COPIES_COLUMN
from starforge.plans.stars import StarSchema, Tables

# Maps each foreign key column of the fact tables to the dimension it references.
WAREHOUSE_FOREIGN_KEYS = {
    "annee": "dim_annee",
    "operateur_id": "dim_operateur",
    "id_filiere": "dim_filiere",
    "id_domaine_tension": "dim_domaine_tension",
    "code_departement": "dim_departement",
    "code_region": "dim_region",
    "code_grand_secteur": "dim_grand_secteur",
    "code_categorie_consommation": "dim_category_consommation",
    "code_naf": "dim_secteur_naf",
}


def compute_fanout_by_year(
    star: StarSchema, inputs: Tables, energy_columns: Mapping[str, str]
) -> DataFrame:
    """Measure how duplicate dimension keys inflate row counts and energy, per fact and year."""
    fanout_df = union_all(
        star.copies_per_source_row(name, inputs).selectExpr(
            f"{literal(name)} AS table_name",
            "annee",
            COPIES_COLUMN,
            f"{energy_column} AS mwh",
        )
        for name, energy_column in energy_columns.items()
    )
    return fanout_df.groupBy("table_name", "annee").agg(
        count("*").alias("source_rows"),
        F.sum(COPIES_COLUMN).alias("fact_rows"),
        F.max(COPIES_COLUMN).alias("max_copies"),
        F.sum("mwh").alias("source_mwh"),
        F.sum(col("mwh") * col(COPIES_COLUMN)).alias("fact_mwh"),
    )


def count_orphan_keys(
    star: StarSchema, inputs: Tables, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Count the rows with a null or orphaned foreign key, per fact table and key column.

    Rows are pre-aggregated by key value, so only distinct values are joined to the dimensions.
    """
    checks = [
        (name, column)
        for name, fact in star.facts.items()
        for column in fact.columns
        if column in foreign_keys
    ]
    key_dfs = [
        _unpivot_foreign_keys(star.weighted_fact(name, inputs), name, checks)
        for name in star.facts
    ]
    checks_df = create_literal_df(
        key_dfs[0].sparkSession,
        [(check_no, *check) for check_no, check in enumerate(checks)],
        check_no="int",
        table_name="string",
        column_name="string",
    )
    # Seed every check with a zero count so that empty fact tables still appear in the output.
    zero_counts_df = checks_df.selectExpr("check_no", f"0L AS {COPIES_COLUMN}")
    key_counts_df = left_join(
        sum_tables_by_key([*key_dfs, zero_counts_df], ["check_no", "value"]),
        checks_df,
        ["check_no"],
    )

    dimension_keys_df = union_all(
        inputs[dimension].selectExpr(
            f"{literal(column)} AS column_name",
            f"string({column}) AS value",
            "true AS known",
        )
        for column, dimension in foreign_keys.items()
    )
    joined_df = left_join(
        key_counts_df, dimension_keys_df.distinct(), ["column_name", "value"]
    )
    is_orphan = "value IS NOT NULL AND known IS NULL"
    return joined_df.groupBy("table_name", "column_name").agg(
        expr(f"sum({COPIES_COLUMN}) AS n_rows"),
        expr(f"sum(IF(value IS NULL, {COPIES_COLUMN}, 0)) AS n_null"),
        expr(f"sum(IF({is_orphan}, {COPIES_COLUMN}, 0)) AS n_orphan"),
        expr(f"count_if({is_orphan}) AS n_orphan_values"),
    )


def _unpivot_foreign_keys(
    fact_df: DataFrame, fact_name: str, checks: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot to one row per fact row and checked column, tagged with its index in ``checks``."""
    stack_args = [
        f"{check_no}, string({column})"
        for check_no, (table, column) in enumerate(checks)
        if table == fact_name
    ]
    return fact_df.selectExpr(
        COPIES_COLUMN,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (check_no, value)",
    )
