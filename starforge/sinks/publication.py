"""Publish a set of CSV tables as a single snapshot."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.errors import ConflictingWriteError, MissingTablesError
from starforge.parallel import run_in_parallel
from starforge.sinks.copies import copy_tables
from starforge.sinks.folders import Folder, generate_unique_name
from starforge.sinks.formats import CSV
from starforge.sinks.manifests import ManifestLog
from starforge.sinks.table_set import SUCCESS_MARKER, TableSet

# Empty marker file that identifies a folder as a published table.
_PUBLISHED_MARKER = "_PUBLISHED"


class Publication:
    """The tables published under ``root``. Each new snapshot replaces all of them.

    A snapshot is staged under ``root/runs/<run id>/tables``. The previous one stays readable unless
    and until the new one is committed. There are two ways to read:

    - Any CSV reader can use a table's stable path, ``root/<name>.csv`` unless overridden in
      ``addresses``. A commit copies all tables first, then swaps them in by renaming folders.
      Replaced folders are archived under ``root/retired``.
    - ``tables`` resolves the latest manifest to the snapshot's immutable folders, so it never
      mixes two snapshots, even during those renames.
    """

    def __init__(
        self, spark: SparkSession, root: str, addresses: Mapping[str, str] | None = None
    ) -> None:
        self.root = root.rstrip("/")
        self._spark = spark
        self._addresses = addresses or {}
        self._manifests = ManifestLog(spark, self.root)

    def address(self, name: str) -> str:
        """Return the stable path where every snapshot publishes a table's part files."""
        return self._addresses.get(name, f"{self.root}/{name}.csv")

    def run_folder(self, run_id: str) -> str:
        """Return the folder that holds all output of a run."""
        return f"{self.root}/runs/{run_id}"

    def draft(self, run_id: str) -> TableSet:
        """Return the staging area for the tables that a run will publish."""
        return TableSet(self._spark, f"{self.run_folder(run_id)}/tables", CSV)

    def commit(self, staging: TableSet, schemas: Mapping[str, StructType]) -> None:
        """Switch readers to the staged tables, raising if any of them is incomplete."""
        staging.require(schemas)
        replaced_folders = self._occupied_addresses(schemas)
        snapshot_id = generate_unique_name()
        copy_paths = {
            name: f"{staging.root}.outgoing-{snapshot_id}/{name}" for name in schemas
        }
        copy_tables(
            self._spark,
            {staging.path(name): copy_path for name, copy_path in copy_paths.items()},
        )
        for copy_path in copy_paths.values():
            Folder(self._spark, copy_path).create_text(_PUBLISHED_MARKER, "")

        manifest_entries = {
            name: {
                "folder": staging.path(name).removeprefix(f"{self.root}/"),
                "schema": schema.jsonValue(),
            }
            for name, schema in schemas.items()
        }
        self._manifests.commit(self._manifests.latest(), {"tables": manifest_entries})
        for folder in replaced_folders:
            folder.move_to(f"{self.root}/retired/{snapshot_id}/{basename(folder.path)}")
        for name, copy_path in copy_paths.items():
            Folder(self._spark, copy_path).move_to(self.address(name))

    def publish(self, tables: Mapping[str, DataFrame]) -> Publication:
        """Write the tables in parallel and commit them, replacing the previous snapshot."""
        staging = self.draft(generate_unique_name())
        run_in_parallel(
            self._spark, tables, lambda name: staging.write(name, tables[name])
        )
        self.commit(staging, {name: df.schema for name, df in tables.items()})
        return self

    def publish_copy(self, source: Publication, names: Iterable[str]) -> Publication:
        """Publish unchanged copies of tables from ``source``, replacing the previous snapshot."""
        folders = source.folders()
        tables = source.tables(names)
        staging = self.draft(generate_unique_name())
        copy_tables(
            self._spark, {folders[name]: f"{staging.root}/{name}" for name in tables}
        )
        self.commit(staging, {name: df.schema for name, df in tables.items()})
        return self

    def folders(self) -> dict[str, str]:
        """Return the data folder of each published table. Empty before the first commit."""
        return {
            name: f"{self.root}/{entry['folder']}"
            for name, entry in self._listed().items()
        }

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables (all by default) from one snapshot, using their stored schemas."""
        manifest_entries = self._listed()
        requested = list(manifest_entries if names is None else names)
        root = Folder(self._spark, self.root)
        missing = [
            name
            for name in requested
            if name not in manifest_entries
            or not root.has(f"{manifest_entries[name]['folder']}/{SUCCESS_MARKER}")
        ]
        if missing:
            raise MissingTablesError(
                f"not complete under {self.root}: {', '.join(missing)}"
            )
        return {name: self._read(**manifest_entries[name]) for name in requested}

    def _occupied_addresses(self, names: Iterable[str]) -> list[Folder]:
        """Return the folders to archive, raising if a target path holds unmanaged data."""
        target_paths = set(map(self.address, names))
        entries = Folder(self._spark, self.root).names()
        existing_paths = {
            f"{self.root}/{entry}" for entry in entries if entry.endswith(".csv")
        }
        to_archive = []
        for path in sorted(target_paths | existing_paths):
            folder = Folder(self._spark, path)
            if folder.has(_PUBLISHED_MARKER) or (
                path in target_paths and folder.is_empty_folder()
            ):
                to_archive.append(folder)
            elif path in target_paths and folder.has(""):
                raise ConflictingWriteError(
                    f"{path} exists and is not a published table"
                )
        return to_archive

    def _listed(self) -> dict[str, dict]:
        return self._manifests.latest().content.get("tables", {})

    def _read(self, folder: str, schema: dict) -> DataFrame:
        return CSV.read(
            self._spark, f"{self.root}/{folder}", StructType.fromJson(schema)
        )
