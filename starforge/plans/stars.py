"""The warehouse and mart star schemas, and how their tables are built from staged sources."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.star import (
    COPIES_COLUMN,
    count_join_fanout,
    expand_copies,
    star_join,
)
from starforge.parallel import run_in_parallel
from starforge.plans import dimensions, facts, staging
from starforge.plans.facts import Fact
from starforge.plans.layouts import ENERGY_SOURCES
from starforge.sinks.scratch import materialize
from starforge.sources.locations import read_table

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StarSchema:
    """A star schema defined as three layers of named tables: staging, dimensions and facts.

    Dimensions are built from staged sources, and facts from staged sources and dimensions.
    """

    name: str
    staging: Mapping[str, Callable[[DataFrame], DataFrame]]
    dimensions: Mapping[str, Callable[..., DataFrame]]
    facts: Mapping[str, Fact]

    @property
    def table_names(self) -> list[str]:
        """Names of the published dimension and fact tables."""
        return [*self.dimensions, *self.facts]

    @property
    def labelled_dimensions(self) -> list[str]:
        """Names of the dimensions whose join key may be non-unique and so fan out fact rows."""
        links = [link for fact in self.facts.values() for link in fact.links]
        non_unique_dimensions = {link.dimension for link in links if not link.unique}
        return [name for name in self.dimensions if name in non_unique_dimensions]

    def dimension(self, name: str, staged_tables: Tables) -> DataFrame:
        """Build a dimension table from the staged sources."""
        return _call_builder(self.dimensions[name], staged_tables)

    def fact(self, name: str, inputs: Tables) -> DataFrame:
        """Build a fact table from the staged sources and dimensions in ``inputs``."""
        return expand_copies(self.weighted_fact(name, inputs))

    def weighted_fact(self, name: str, inputs: Tables) -> DataFrame:
        """Build a fact table with join fan-out counted in ``copies`` instead of expanded."""
        fact = self.facts[name]
        return star_join(_call_builder(fact.rows, inputs), fact.links, inputs).select(
            *fact.columns, COPIES_COLUMN
        )

    def copies_per_source_row(self, name: str, inputs: Tables) -> DataFrame:
        """Return each source row of a fact once, with its join fan-out in ``copies``."""
        fact = self.facts[name]
        return count_join_fanout(_call_builder(fact.rows, inputs), fact.links, inputs)

    def sources_of(self, table_names: Iterable[str]) -> list[str]:
        """Return the names of the staged sources that the given tables read directly."""
        builders = {
            **self.dimensions,
            **{name: fact.rows for name, fact in self.facts.items()},
        }
        dependencies = {
            source
            for name in table_names
            for source in signature(builders[name]).parameters
        }
        return [source for source in self.staging if source in dependencies]

    def dimensions_of(self, fact_names: Iterable[str]) -> list[str]:
        """Return the names of the dimensions that the given facts join to."""
        joined_dimensions = {
            link.dimension for name in fact_names for link in self.facts[name].links
        }
        return [name for name in self.dimensions if name in joined_dimensions]

    def stage(
        self, spark: SparkSession, data_dir: str, source_names: Iterable[str]
    ) -> Tables:
        """Read and stage sources from a data directory without materializing them."""

        def stage_source(name: str) -> DataFrame:
            return self.staging[name](read_table(spark, data_dir, ENERGY_SOURCES[name]))

        return run_in_parallel(spark, source_names, stage_source)

    def inputs_for(
        self,
        spark: SparkSession,
        data_dir: str,
        fact_names: Iterable[str],
        dimension_names: Iterable[str] | None = None,
    ) -> Tables:
        """Prepare the staged sources and dimensions that the given facts need outside a full build.

        The dimensions, by default those that the facts join to, are materialized first so Spark
        knows their sizes when planning the joins. Otherwise it would estimate them to be as large
        as their sources and shuffle the fact before learning their actual sizes. Dimensions with
        surrogate keys are already materialized when the keys are assigned.
        """
        fact_names = list(fact_names)
        required_dimensions = list(dimension_names or self.dimensions_of(fact_names))
        staged_tables = self.stage(
            spark, data_dir, self.sources_of([*fact_names, *required_dimensions])
        )

        def materialize_dimension(name: str) -> DataFrame:
            dimension_df = self.dimension(name, staged_tables)
            return (
                materialize(dimension_df, name)
                if name in self.labelled_dimensions
                else dimension_df
            )

        return {
            **staged_tables,
            **run_in_parallel(spark, required_dimensions, materialize_dimension),
        }


def _call_builder(builder: Callable[..., DataFrame], tables: Tables) -> DataFrame:
    return builder(*(tables[name] for name in signature(builder).parameters))


WAREHOUSE = StarSchema(
    name="warehouse",
    staging={
        "conso_region": staging.warehouse_conso_region,
        "conso_dept": staging.warehouse_conso_dept,
        "prod_elec_dept": staging.electricity_production,
        "prod_elec_region": staging.electricity_production,
        "gaz_dept": staging.gas_indicator,
        "gaz_region": staging.gas_indicator,
        "biomethane": staging.biomethane,
    },
    dimensions={
        "dim_annee": dimensions.years,
        "dim_operateur": dimensions.operators,
        "dim_domaine_tension": dimensions.warehouse_voltage_levels,
        "dim_category_consommation": dimensions.customer_categories,
        "dim_secteur_naf": dimensions.industries,
        "dim_grand_secteur": dimensions.broad_sectors,
        "dim_filiere": dimensions.energy_types_and_unknown,
        "dim_departement": dimensions.departments,
        "dim_region": dimensions.regions,
    },
    facts={
        "fact_conso_dept": facts.WAREHOUSE_CONSO_DEPT,
        "fact_conso_region": facts.WAREHOUSE_CONSO_REGION,
        "fact_prod_elec": facts.WAREHOUSE_ELECTRICITY,
        "fact_prod_gaz": facts.WAREHOUSE_BIOMETHANE,
    },
)

MART = StarSchema(
    name="mart",
    staging={
        "conso_region": staging.mart_conso_region,
        "conso_dept": staging.mart_conso_dept,
        "prod_elec_dept": staging.electricity_production,
        "prod_elec_region": staging.electricity_production,
        "gaz_dept": staging.gas_indicator,
        "gaz_region": staging.gas_indicator,
    },
    dimensions={
        **WAREHOUSE.dimensions,
        "dim_domaine_tension": dimensions.mart_voltage_levels,
        "dim_filiere": dimensions.energy_types,
    },
    facts={
        "fact_table_conso_energy_dept": facts.MART_CONSO_DEPT,
        "fact_table_conso_energy_region": facts.MART_CONSO_REGION,
        "fact_table_prod_energy": facts.MART_PRODUCTION,
    },
)
