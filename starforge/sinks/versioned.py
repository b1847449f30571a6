"""A versioned Parquet table with atomic appends and overwrites."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starforge.errors import MissingTablesError
from starforge.frames import create_empty_df
from starforge.sinks.folders import Folder, generate_unique_name
from starforge.sinks.formats import PARQUET
from starforge.sinks.manifests import Manifest, ManifestLog

# Number of writes at the same level that are compacted into one write at the next level.
_FOLDERS_PER_COMPACTION = 8
_LEVEL_SEPARATOR = ".level-"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a stream. A table applies each batch at most once."""

    stream: str
    number: int


class VersionedTable:
    """A table stored as Parquet folders under ``root``; the latest manifest lists the active ones.

    If ``slice_by`` is set, the table is partitioned by that column, and a write can overwrite some
    partitions without rewriting the others. ``read`` returns a snapshot of the current version, so
    a job can safely derive the next version from it.
    """

    def __init__(
        self, spark: SparkSession, root: str, slice_by: str | None = None
    ) -> None:
        self.root = root.rstrip("/")
        self._spark = spark
        self._manifests = ManifestLog(spark, self.root)
        self.slice_by = self._manifests.latest().content.get("slice_by", slice_by)

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._manifests.latest().version > 0

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        manifest = self._manifests.latest()
        if manifest.version == 0:
            self._commit(manifest, schema, [])

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot using ``schema``, or the latest write's schema by default."""
        manifest = self._manifests.latest()
        if manifest.version == 0:
            raise MissingTablesError(f"there is no table at {self.root}")
        schema = schema or StructType.fromJson(manifest.content["schema"])
        return self._read(manifest.content["folders"], schema)

    def notes(self) -> dict[str, object]:
        """Return the latest commit's custom metadata, if any, such as the next available ID."""
        return self._manifests.latest().content.get("notes", {})

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether this micro-batch has already been committed."""
        committed_batches = self._manifests.latest().content.get("batches", {})
        return batch.number <= committed_batches.get(batch.stream, -1)

    def touched_by(self, changes_df: DataFrame) -> Column:
        """Return a filter that matches the partitions affected by ``changes_df``."""
        if self.slice_by is None:
            return lit(True)
        # Collects only one value per partition, regardless of how many rows changed.
        values = [
            value for (value,) in changes_df.select(self.slice_by).distinct().collect()
        ]
        partition_col = col(self.slice_by)
        is_affected = partition_col.isin(
            [value for value in values if value is not None]
        )
        return is_affected | partition_col.isNull() if None in values else is_affected

    def append(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Append rows and store ``notes`` as metadata in the same commit.

        Appended folders are periodically merged using tiered compaction, so both the folder count
        and the number of times a row is rewritten grow only logarithmically.
        """
        self._write(rows, batch, lambda existing, added: existing + added, notes)
        while self._merge_newest():
            pass

    def replace(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, batch, lambda existing, added: added)

    def replace_slices(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the partitions present in ``rows``, or the entire table if unpartitioned."""

        def overwrite_partitions(existing: list[str], added: list[str]) -> list[str]:
            overwritten = set(map(basename, added))
            return [
                folder for folder in existing if basename(folder) not in overwritten
            ] + added

        if self.slice_by is None:
            self.replace(rows, batch)
        else:
            self._write(rows, batch, overwrite_partitions)

    def compact(self) -> None:
        """Rewrite the entire table into a few large files."""
        self._merge(self._manifests.latest().content["folders"], level=0)

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self.root)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*schema.names)

    def _merge_newest(self) -> bool:
        """Compact the most recent writes if enough share a level. Return True if compaction ran."""
        folders = self._manifests.latest().content["folders"]
        recent_ids = list(dict.fromkeys(map(_get_write_id, folders)))[
            -_FOLDERS_PER_COMPACTION:
        ]
        levels = {
            int(write_id.partition(_LEVEL_SEPARATOR)[2] or 0) for write_id in recent_ids
        }
        if len(recent_ids) < _FOLDERS_PER_COMPACTION or len(levels) > 1:
            return False
        self._merge(
            [folder for folder in folders if _get_write_id(folder) in recent_ids],
            levels.pop() + 1,
        )
        return True

    def _merge(self, folders: Sequence[str], level: int) -> None:
        def replace_compacted_folders(
            existing: list[str], added: list[str]
        ) -> list[str]:
            return [folder for folder in existing if folder not in folders] + added

        partition_cols = [] if self.slice_by is None else [self.slice_by]
        schema = StructType.fromJson(self._manifests.latest().content["schema"])
        rebalanced_df = self._read(folders, schema).hint("rebalance", *partition_cols)
        self._write(rebalanced_df, None, replace_compacted_folders, self.notes(), level)

    def _write(
        self,
        rows: DataFrame,
        batch: MicroBatch | None,
        select_folders: Callable[[list[str], list[str]], list[str]],
        notes: Mapping[str, object] | None = None,
        level: int = 0,
    ) -> None:
        if batch is not None and self.has_applied(batch):
            return
        manifest = self._manifests.latest()
        # Use a Hive-style partition name so one scan can combine partitions from different writes.
        folder = f"write={generate_unique_name()}{_LEVEL_SEPARATOR}{level}"
        PARQUET.write(rows, f"{self.root}/{folder}", self.slice_by)
        added = [folder]
        if self.slice_by is not None:
            partition_names = Folder(self._spark, f"{self.root}/{folder}").names()
            added = [f"{folder}/{name}" for name in partition_names]
        folders = select_folders(manifest.content.get("folders", []), added)
        self._commit(manifest, rows.schema, folders, batch, notes)

    def _commit(
        self,
        base_manifest: Manifest,
        schema: StructType,
        folders: list[str],
        batch: MicroBatch | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        committed_batches = dict(base_manifest.content.get("batches", {}))
        if batch is not None:
            committed_batches[batch.stream] = batch.number
        content = {
            "schema": schema.jsonValue(),
            "slice_by": self.slice_by,
            "folders": folders,
            "batches": committed_batches,
            "notes": dict(notes or {}),
        }
        self._manifests.commit(base_manifest, content)


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]
