"""Fact table definitions: source rows, dimension joins and output columns.

No fact joins the year dimension. It has one member per year and contributes no columns, so the
join would be a no-op.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starforge.functions.text import map_codes
from starforge.operators.columns import fill_nulls
from starforge.operators.joins import left_join
from starforge.operators.star import DimensionJoin
from starforge.plans.gas import YEARLY_GAS_KEY, compute_yearly_gas_statistics
from starforge.plans.layouts import (
    ELECTRICITY,
    GAS,
    ENERGY_INJECTED_COLUMN,
    PRODUCTION_MEASURES,
)
from starforge.plans.staging import CONSO_PER_POINT_COLUMN

# Sentinel value for a missing code. It is filled in after the dimensions are derived, so the
# dimensions keep their nulls.
MISSING_CODE = -1

# Differs in case from the unknown member's label, so these rows get a null id rather than -1.
MISSING_ENERGY_TYPE = "Unknown"

MART_ENERGY_TYPE_CODES = {ELECTRICITY: 100, GAS: 200}


@dataclass(frozen=True)
class Fact:
    """A fact table definition. The parameters of ``rows`` are named after its staged sources."""

    rows: Callable[..., DataFrame]
    links: tuple[DimensionJoin, ...]
    columns: tuple[str, ...]


def _prepare_regional_rows_by_label(conso_region: DataFrame) -> DataFrame:
    return fill_nulls(
        _fill_missing_codes(conso_region), {"filiere": MISSING_ENERGY_TYPE}
    )


def _prepare_regional_rows_by_code(conso_region: DataFrame) -> DataFrame:
    energy_type_id = map_codes("filiere", MART_ENERGY_TYPE_CODES, MISSING_CODE)
    return _fill_missing_codes(conso_region).withColumn("id_filiere", energy_type_id)


def _fill_missing_codes(conso_region: DataFrame) -> DataFrame:
    code_cols = ["code_region", "code_categorie_consommation", "code_naf"]
    return fill_nulls(conso_region, dict.fromkeys(code_cols, MISSING_CODE))


def _join_production_with_gas(
    prod_elec_dept: DataFrame, gaz_dept: DataFrame
) -> DataFrame:
    yearly_gas = compute_yearly_gas_statistics(gaz_dept, fail_on_bad_date=True)
    return left_join(prod_elec_dept, yearly_gas, YEARLY_GAS_KEY)


def _get_departmental_columns(*measures: str) -> tuple[str, ...]:
    """Return the columns in published order: department between agriculture and other sectors."""

    def get_sector_columns(*sectors: str) -> list[str]:
        return [f"{measure}{sector}" for sector in sectors for measure in measures]

    keys = ("annee", "operateur_id", "id_filiere")
    return (
        *keys,
        *get_sector_columns("a"),
        "code_departement",
        *get_sector_columns("na", "i", "t", "r"),
        "consototale",
    )


_OPERATOR_JOIN = DimensionJoin(
    "dim_operateur", on="operateur", take="operateur_id", unique=True
)
_ENERGY_TYPE_JOIN = DimensionJoin("dim_filiere", on="id_filiere")
_DEPARTMENTAL_JOINS = (
    _OPERATOR_JOIN,
    _ENERGY_TYPE_JOIN,
    DimensionJoin("dim_departement", on="code_departement"),
)
_REGIONAL_JOINS = (
    _OPERATOR_JOIN,
    DimensionJoin("dim_region", on="code_region"),
    DimensionJoin("dim_grand_secteur", on="code_grand_secteur"),
    DimensionJoin("dim_category_consommation", on="code_categorie_consommation"),
    DimensionJoin("dim_secteur_naf", on="code_naf"),
)
_REGIONAL_KEYS = (
    "annee",
    "operateur_id",
    "id_filiere",
    "code_region",
    "code_grand_secteur",
)
_CUSTOMER_KEYS = ("code_categorie_consommation", "code_naf")

WAREHOUSE_CONSO_DEPT = Fact(
    rows=lambda conso_dept: conso_dept,
    links=_DEPARTMENTAL_JOINS,
    columns=_get_departmental_columns("conso", "pdl"),
)

WAREHOUSE_CONSO_REGION = Fact(
    rows=_prepare_regional_rows_by_label,
    links=(
        *_REGIONAL_JOINS,
        DimensionJoin("dim_filiere", on="filiere", take="id_filiere"),
    ),
    columns=(*_REGIONAL_KEYS, "pdl", "conso", CONSO_PER_POINT_COLUMN, *_CUSTOMER_KEYS),
)

WAREHOUSE_ELECTRICITY = Fact(
    rows=lambda prod_elec_dept: prod_elec_dept,
    links=(
        DimensionJoin(
            "dim_domaine_tension",
            "domaine_de_tension",
            "id_domaine_tension",
            unique=True,
        ),
    ),
    columns=("annee", "code_departement", "id_domaine_tension", *PRODUCTION_MEASURES),
)

WAREHOUSE_BIOMETHANE = Fact(
    rows=lambda biomethane: biomethane,
    links=(),
    columns=("annee", "code_departement", ENERGY_INJECTED_COLUMN),
)

MART_CONSO_DEPT = Fact(
    rows=lambda conso_dept: conso_dept,
    links=_DEPARTMENTAL_JOINS,
    columns=_get_departmental_columns("conso", "pdl", "indqual"),
)

MART_CONSO_REGION = Fact(
    rows=_prepare_regional_rows_by_code,
    links=(*_REGIONAL_JOINS, _ENERGY_TYPE_JOIN),
    columns=(*_REGIONAL_KEYS, *_CUSTOMER_KEYS),
)

MART_PRODUCTION = Fact(
    rows=_join_production_with_gas,
    links=(
        DimensionJoin(
            "dim_domaine_tension",
            "domaine_de_tension",
            "domaine_tension_id",
            unique=True,
        ),
    ),
    columns=(
        "annee",
        "code_departement",
        "domaine_tension_id",
        *PRODUCTION_MEASURES,
        "min_igrm",
        "avg_igrm",
        "max_igrm",
    ),
)
