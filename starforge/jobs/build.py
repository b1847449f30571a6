"""Resumable star schema builds, from staging the sources to publishing the tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starforge.errors import ConflictingWriteError, MissingTablesError
from starforge.functions.delimited import SEPARATOR
from starforge.operators.dimensions import require_unique_codes
from starforge.parallel import run_in_parallel
from starforge.plans.layouts import ENERGY_SOURCES
from starforge.plans.stars import StarSchema, Tables
from starforge.sinks.folders import Folder, generate_unique_name
from starforge.sinks.formats import PARQUET
from starforge.sinks.publication import Publication
from starforge.sinks.table_set import TableSet
from starforge.sources.layouts import SourceSchema
from starforge.sources.locations import (
    is_csv_location,
    ingest_csv,
    read_source,
    table_location,
)

_log = logging.getLogger(__name__)

_RUN_METADATA_FILE = "_run.json"


class Build:
    """A single build of the ``star`` schema, stored under ``root/runs/<run id>``.

    Each step writes its tables in parallel and returns only when all of them are complete. Tables
    already completed under the same run id are skipped, so an interrupted run can be resumed by
    rerunning it with that id. Output is not visible to readers of ``root`` until ``publish``.
    """

    def __init__(
        self,
        spark: SparkSession,
        star: StarSchema,
        root: str,
        run_id: str | None = None,
    ):
        self.star = star
        self.run_id = run_id or generate_unique_name()
        self.publication = Publication(spark, root)
        self.folder = self.publication.run_folder(self.run_id)
        self.skipped = TableSet(spark, f"{self.folder}/skipped", PARQUET)
        self.staged = TableSet(spark, f"{self.folder}/staged", PARQUET)
        self.typed = TableSet(spark, f"{self.folder}/typed", PARQUET)
        self.draft = self.publication.draft(self.run_id)
        self._spark = spark

    def claim(self, inputs: Mapping[str, str]) -> None:
        """Record the run metadata, raising if the run id was used with another schema or inputs."""
        _log.info("building the %s as run %s", self.star.name, self.run_id)
        run_metadata = json.dumps(
            {"star": self.star.name, "inputs": dict(inputs)}, sort_keys=True
        )
        folder = Folder(self._spark, self.folder)
        if not folder.has(_RUN_METADATA_FILE):
            folder.create_text(_RUN_METADATA_FILE, run_metadata)
        elif folder.read_text(_RUN_METADATA_FILE) != run_metadata:
            raise ConflictingWriteError(
                f"run {self.run_id} was started with other inputs"
            )

    def stage_locations(
        self, locations: Mapping[str, str], sep: str = SEPARATOR
    ) -> Tables:
        """Read, clean and stage the sources at the given locations.

        CSV records that are empty or have too many fields are quarantined in ``skipped``.
        """

        def load_source(source_schema: SourceSchema) -> DataFrame:
            location = locations[source_schema.name]
            if not is_csv_location(location):
                return read_source(self._spark, location, source_schema)
            landing = ingest_csv(
                self._spark, location, source_schema.name, sep
            ).require_accepted(source_schema)
            urls_df = landing.files.select("file_id", "url")
            skipped_df = landing.skipped_records().join(urls_df, "file_id")
            self.skipped.ensure(source_schema.name, lambda: skipped_df.drop("file_id"))
            return landing.scan(source_schema, keep=())

        self.claim(locations)
        return self.stage(locations, load_source)

    def stage(
        self, sources: Iterable[str], read_fn: Callable[[SourceSchema], DataFrame]
    ) -> Tables:
        """Clean and materialize each source once for reuse by all downstream steps."""

        def build_staging_table(name: str) -> DataFrame:
            return self.star.staging[name](read_fn(ENERGY_SOURCES[name]))

        return self._save(self.staged, sources, build_staging_table)

    def add_dimensions(self, staged_tables: Tables) -> Tables:
        """Build and save the dimensions, and return them together with the staged tables."""
        names = self.star.dimensions
        dimensions = self._save(
            self.typed, names, lambda name: self.star.dimension(name, staged_tables)
        )
        return {**staged_tables, **dimensions}

    def write_csv(self, inputs: Tables, names: Iterable[str]) -> Tables:
        """Write tables to the unpublished draft. Facts are large, so this is their only write."""

        def write_table(name: str) -> DataFrame:
            df = (
                self.star.fact(name, inputs)
                if name in self.star.facts
                else inputs[name]
            )
            if not self.draft.has(name):
                self.draft.write(name, df)
            return df

        return run_in_parallel(self._spark, names, write_table)

    def publish(
        self, staged_tables: Tables, *, unique_codes: bool = False
    ) -> Publication:
        """Build all dimensions and facts and publish them, replacing the previous publication.

        With ``unique_codes``, a duplicate dimension code fails the run before any fact is built.
        """
        inputs = self.add_dimensions(staged_tables)
        if unique_codes:
            require_unique_codes(
                {name: inputs[name] for name in self.star.labelled_dimensions}
            )
        tables = self.write_csv(inputs, self.star.table_names)
        self.publication.commit(
            self.draft, {name: df.schema for name, df in tables.items()}
        )
        return self.publication

    def _save(
        self,
        layer: TableSet,
        names: Iterable[str],
        build_fn: Callable[[str], DataFrame],
    ) -> Tables:
        """Write any tables missing from the layer, then verify that all of them are complete."""
        tables = run_in_parallel(
            self._spark, names, lambda name: layer.ensure(name, partial(build_fn, name))
        )
        layer.require(tables)
        return tables


def get_source_locations(data_dir: str) -> dict[str, str]:
    """Return the location of each energy source in a data directory."""
    return {name: table_location(data_dir, name) for name in ENERGY_SOURCES}


def select_locations(
    locations: Mapping[str, str], sources: Collection[str]
) -> dict[str, str]:
    """Return the locations of the required sources, raising if any are missing."""
    missing = [name for name in sources if name not in locations]
    if missing:
        raise MissingTablesError(f"no location for: {', '.join(missing)}")
    return {name: locations[name] for name in sources}
