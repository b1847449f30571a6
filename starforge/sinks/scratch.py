"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starforge.errors import StarforgeError
from starforge.sinks.folders import Folder, generate_unique_name
from starforge.sinks.formats import PARQUET
from starforge.sinks.versioned import VersionedTable

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_folder_by_application: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors can access.

    It is deleted when the enclosing ``scratch_scope`` exits, or else when the application does.
    """
    return f"{_scope.get() or _get_application_folder(spark)}/{label}-{generate_unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate during long runs."""
    with Folder(spark, _get_application_folder(spark)).subfolder_for_a_while(
        "scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they stay on the executors until garbage collection runs on the driver.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    # Eager cleanup can miss a shuffle, so trigger a driver GC to release any that remain.
    spark._jvm.System.gc()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates lineage, survives executor loss, and gives Spark accurate size statistics for
    deciding whether to broadcast the result.
    """
    return PARQUET.save(df, new_scratch_path(df.sparkSession, label))


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done``, saving each iteration and deleting the previous one."""
    spark = df.sparkSession
    df = materialize(df, "first_pass")
    if is_done(df):
        return df
    with ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                temp_folder = Folder(
                    spark, _get_application_folder(spark)
                ).subfolder_for_a_while("pass")
                df = PARQUET.save(
                    step(df), f"{current_stack.enter_context(temp_folder)}/rows"
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            if is_done(df):
                return materialize(df, "last_pass")


def create_scratch_table(
    df: DataFrame, label: str, slice_by: str | None = None
) -> VersionedTable:
    """Copy the DataFrame to a versioned scratch table that supports appends and merges."""
    table = VersionedTable(
        df.sparkSession, new_scratch_path(df.sparkSession, label), slice_by
    )
    table.replace(df)
    return table


def resolve_shared_folder(checkpoint_dir: str | None, master: str) -> str:
    """Return ``checkpoint_dir``, falling back to the system temp directory in local mode only."""
    if checkpoint_dir:
        return checkpoint_dir
    if not master.startswith("local"):
        raise StarforgeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    app_id = sc.applicationId
    with _lock:
        if app_id not in _folder_by_application:
            checkpoint_dir = (
                spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
            )
            shared_folder = Folder(
                spark, resolve_shared_folder(checkpoint_dir, sc.master)
            )
            _folder_by_application[app_id] = shared_folder.make_temporary_subfolder(
                "starforge"
            )
        return _folder_by_application[app_id]
