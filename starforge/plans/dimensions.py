"""Dimension definitions. Each function's parameters are named after the staged sources it reads.

A dimension holds every distinct combination of code and label, so a code whose label changed has
several members. Nulls are kept as members, and strings are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.operators.dimensions import (
    get_distinct_members,
    append_member,
    with_surrogate_key,
)

UNKNOWN_ENERGY_TYPE = {"id_filiere": -1, "filiere": "unknown"}


def years(
    conso_region: DataFrame, conso_dept: DataFrame, prod_elec_dept: DataFrame
) -> DataFrame:
    """Return the years with consumption or electricity production data, excluding gas-only years."""
    return get_distinct_members([conso_region, conso_dept, prod_elec_dept], "annee")


def operators(conso_region: DataFrame, conso_dept: DataFrame) -> DataFrame:
    """Return the grid operators of both consumption sources, with zero-based ids in name order."""
    members = get_distinct_members([conso_region, conso_dept], "operateur")
    return with_surrogate_key(members, "operateur_id")


def mart_voltage_levels(prod_elec_region: DataFrame) -> DataFrame:
    """Return the voltage levels of the regional source, with zero-based ids in name order."""
    members = get_distinct_members([prod_elec_region], "domaine_de_tension")
    return with_surrogate_key(members, "domaine_tension_id")


def warehouse_voltage_levels(prod_elec_region: DataFrame) -> DataFrame:
    """Return the mart's voltage levels, with the id column first and renamed for the warehouse."""
    levels = mart_voltage_levels(prod_elec_region)
    return levels.selectExpr(
        "domaine_tension_id AS id_domaine_tension", "domaine_de_tension"
    )


def customer_categories(conso_region: DataFrame) -> DataFrame:
    """Return the customer category codes with their labels."""
    return get_distinct_members(
        [conso_region], "code_categorie_consommation", "libelle_categorie_consommation"
    )


def industries(conso_region: DataFrame) -> DataFrame:
    """Return the NAF industry codes with their labels."""
    return get_distinct_members([conso_region], "code_naf", "libelle_secteur_naf2")


def broad_sectors(conso_region: DataFrame) -> DataFrame:
    """Return the broad sector codes with their labels."""
    return get_distinct_members(
        [conso_region], "code_grand_secteur", "libelle_grand_secteur"
    )


def energy_types(conso_dept: DataFrame) -> DataFrame:
    """Return the energy type codes with their labels."""
    return get_distinct_members([conso_dept], "id_filiere", "filiere")


def energy_types_and_unknown(conso_dept: DataFrame) -> DataFrame:
    """Return the energy types, always with the unknown member appended."""
    return append_member(energy_types(conso_dept), UNKNOWN_ENERGY_TYPE)


def departments(conso_dept: DataFrame) -> DataFrame:
    """Return the department codes with their labels and parent regions."""
    return get_distinct_members(
        [conso_dept], "code_departement", "libelle_departement", "code_region"
    )


def regions(conso_dept: DataFrame) -> DataFrame:
    """Return the region codes with their labels, which only the departmental source provides."""
    return get_distinct_members([conso_dept], "code_region", "libelle_region")
