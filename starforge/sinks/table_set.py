"""Named tables under one root folder, with completeness checks based on success markers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from starforge.errors import ConflictingWriteError, MissingTablesError
from starforge.frames import create_literal_df, union_all
from starforge.parallel import run_in_parallel
from starforge.sinks.folders import Folder
from starforge.sinks.formats import CSV, FileFormat

_log = logging.getLogger(__name__)

# Spark creates this file once every task of a write has been committed.
SUCCESS_MARKER = "_SUCCESS"


class TableSet:
    """Write-once tables at ``root/<name>``.

    Partial output from an interrupted write is ignored but not deleted. Retries write to
    ``<name>.attempt-2`` and so on.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = CSV
    ) -> None:
        self.root = root
        self._spark = spark
        self._format = file_format
        self._folder = Folder(spark, root)

    def has(self, name: str) -> bool:
        """Return whether the table is fully written, even if it has no rows."""
        return self._locate(name)[1]

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingTablesError`` unless all the named tables are fully written."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTablesError(
                f"not complete under {self.root}: {', '.join(missing)}"
            )

    def path(self, name: str) -> str:
        """Return the path of a fully written table."""
        path, is_complete = self._locate(name)
        if not is_complete:
            raise MissingTablesError(f"not complete under {self.root}: {name}")
        return path

    def write(self, name: str, df: DataFrame, slice_by: str | None = None) -> None:
        """Write a new table, optionally partitioned by ``slice_by``."""
        path, is_complete = self._locate(name)
        if is_complete:
            raise ConflictingWriteError(f"{path} is already written")
        self._format.write(df, path, slice_by)
        _log.info("wrote %s", path)

    def ensure(
        self, name: str, build: Callable[[], DataFrame], slice_by: str | None = None
    ) -> DataFrame:
        """Read the table, first building and writing it if it is not complete yet."""
        if self.has(name) and slice_by is None:
            return self.read(name)
        # An empty partitioned table has no data files to infer its schema from.
        df = build()
        if not self.has(name):
            self.write(name, df, slice_by)
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a fully written table."""
        return self._format.read(self._spark, self.path(name), schema)

    def status(self, expected: Sequence[str]) -> DataFrame:
        """Report each expected table's completeness and row count, and whether all are ready."""
        complete_tables = run_in_parallel(
            self._spark, filter(self.has, expected), self.read
        )
        initial_counts = [
            (name, 0 if name in complete_tables else None) for name in expected
        ]
        count_dfs = [
            create_literal_df(
                self._spark, initial_counts, table_name="string", n_rows="bigint"
            )
        ]
        count_dfs += [
            df.select(lit(name).alias("table_name"), lit(1).alias("n_rows"))
            for name, df in complete_tables.items()
        ]
        totals_df = (
            union_all(count_dfs)
            .groupBy("table_name")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return totals_df.select(
            "table_name",
            isnotnull("n_rows").alias("present"),
            "n_rows",
            lit(complete_tables.keys() == set(expected)).alias("set_ready"),
        )

    def _locate(self, name: str) -> tuple[str, bool]:
        """Return ``(path, True)`` for the successful attempt, or ``(next path, False)`` if none."""
        for attempt in count(1):
            folder = name if attempt == 1 else f"{name}.attempt-{attempt}"
            is_complete = self._folder.has(f"{folder}/{SUCCESS_MARKER}")
            if is_complete or not self._folder.has(folder):
                return f"{self.root}/{folder}", is_complete
