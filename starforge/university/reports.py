"""Reports on a university table that contains duplicate institutions from repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, posexplode_outer

from starforge.functions.lists import split_entries
from starforge.operators.components import group_by_shared_values
from starforge.operators.joins import left_join


def summarize_by_country(universities_df: DataFrame) -> DataFrame:
    """Count rows and distinct institutions, provinces and domains per country.

    A null country is reported as an empty string.
    """
    exploded_df = universities_df.select(
        expr("coalesce(country, '') AS country"),
        "name",
        "state_province",
        posexplode_outer(split_entries("domains")).alias("position", "domain"),
    )
    return exploded_df.groupBy("country").agg(
        expr("count_if(coalesce(position, 0) = 0) AS n_rows"),
        expr("count(DISTINCT nullif(name, '')) AS n_institutions"),
        expr("count(DISTINCT nullif(state_province, '')) AS n_provinces"),
        expr("count(DISTINCT domain) AS n_domains"),
    )


def group_by_shared_domains(universities_df: DataFrame) -> DataFrame:
    """Group rows into connected components by shared domain, labeled with their smallest id."""
    edges_df = universities_df.select(
        "id", explode(split_entries("domains")).alias("domain")
    )
    components_df = group_by_shared_values(edges_df, "id", "domain", "group_id")
    sizes_df = components_df.groupBy("group_id").agg(count("*").alias("group_size"))
    with_sizes_df = left_join(components_df, sizes_df, ["group_id"])
    return left_join(universities_df.select("id"), with_sizes_df, ["id"]).selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
