"""Distributed copy of CSV tables, run on the executors."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from shutil import copyfileobj
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from starforge.parallel import run_in_parallel
from starforge.sinks.folders import Folder
from starforge.sinks.formats import CSV
from starforge.sinks.table_set import SUCCESS_MARKER

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 4 * 2**20


def copy_tables(spark: SparkSession, target_by_source: Mapping[str, str]) -> None:
    """Copy each source folder's part files to its new target, then write the success marker.

    Files are copied byte for byte. If Arrow cannot open one of the file systems, the tables are
    read and rewritten with Spark instead.
    """
    folder_pairs = [
        (Folder(spark, source), Folder(spark, target))
        for source, target in target_by_source.items()
    ]
    if not all(_arrow_can_open(folder.uri) for pair in folder_pairs for folder in pair):
        run_in_parallel(
            spark,
            target_by_source,
            lambda source: CSV.write(CSV.read(spark, source), target_by_source[source]),
        )
        return

    files = []
    for source, target in folder_pairs:
        uris = {"source": source.uri, "target": target.uri}
        files += [{**uris, "name": name} for name in source.names()]
    if files:
        files_df = spark.createDataFrame(pa.Table.from_pylist(files))
        files_df.mapInArrow(_copy_files, "copied int").write.format("noop").mode(
            "append"
        ).save()
    for _, target in folder_pairs:
        target.create_text(SUCCESS_MARKER, "")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _arrow_can_open(uri: str) -> bool:
    try:
        fs, path = resolve_filesystem(uri)
        fs.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def _copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            (source_fs, source), (target_fs, target) = resolve_filesystem(
                row["source"]
            ), resolve_filesystem(row["target"])
            target_fs.create_dir(target)
            with (
                source_fs.open_input_stream(f"{source}/{row['name']}", None) as reader,
                target_fs.open_output_stream(f"{target}/{row['name']}", None) as writer,
            ):
                copyfileobj(reader, writer, _BUFFER_BYTES)
    return iter(())
