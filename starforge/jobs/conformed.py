"""Two ways to conform codes that have multiple labels, both avoiding join fan-out in facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starforge.operators.columns import filter_not_null
from starforge.operators.dimensions import (
    build_scd2_versions,
    get_most_frequent_per_key,
    require_unique_codes,
)
from starforge.operators.joins import left_join
from starforge.parallel import run_in_parallel
from starforge.plans.staging import NO_INDUSTRY_LABEL, with_numeric_region_code
from starforge.sinks.scratch import materialize

_LABEL_TO_CODE_COLUMN = {
    "libelle_region": "code_region",
    "libelle_categorie_consommation": "code_categorie_consommation",
    "libelle_grand_secteur": "code_grand_secteur",
    "libelle_secteur_naf2": "code_naf",
}


def build_department_history(conso_dept_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 department dimension where each reported year matches exactly one version.

    A department's attributes for a year are the most frequent label and region in that year's rows.
    """
    valid_df = filter_not_null(conso_dept_df, "code_departement", "annee")
    yearly_attributes_df = get_most_frequent_per_key(
        valid_df, ["code_departement", "annee"], ["libelle_departement", "code_region"]
    )
    return build_scd2_versions(yearly_attributes_df, "code_departement", "annee")


def standardize_labels(
    conso_region_df: DataFrame, conso_dept_df: DataFrame
) -> DataFrame:
    """Apply each code's most frequent label to regional consumption, preserving the row count."""
    known_industries_df = conso_region_df.filter(
        col("libelle_secteur_naf2") != NO_INDUSTRY_LABEL
    )
    label_sources = {
        "libelle_region": conso_dept_df,
        "libelle_secteur_naf2": known_industries_df,
    }

    def build_label_lookup(label_col: str) -> DataFrame:
        code_col = _LABEL_TO_CODE_COLUMN[label_col]
        valid_df = filter_not_null(
            label_sources.get(label_col, conso_region_df), code_col, label_col
        )
        return materialize(
            get_most_frequent_per_key(valid_df, [code_col], [label_col]), label_col
        )

    label_lookups = run_in_parallel(
        conso_region_df.sparkSession, _LABEL_TO_CODE_COLUMN, build_label_lookup
    )
    require_unique_codes(label_lookups)

    consumption_df = with_numeric_region_code(conso_region_df).drop(
        "nombre_mailles_secretisees"
    )
    labelled_df = consumption_df.drop(*label_lookups)
    for label_col, lookup_df in label_lookups.items():
        labelled_df = left_join(
            labelled_df, lookup_df, [_LABEL_TO_CODE_COLUMN[label_col]]
        )
    return labelled_df.select(*consumption_df.columns, "libelle_region")
