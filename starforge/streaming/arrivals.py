"""File stream source that reads each new file with the same semantics as a batch job.

Spark's file streams apply one schema to all files, so a missing column would silently be null and
a reordered CSV header would fail the stream permanently. This source streams only the file paths.
Each micro-batch reads its files using their own headers or schemas, and rejects invalid files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starforge.errors import MissingColumnsError
from starforge.frames import create_literal_df, create_empty_df, union_all
from starforge.functions.delimited import SEPARATOR
from starforge.operators.joins import inner_join
from starforge.parallel import run_in_parallel
from starforge.sinks.formats import PARQUET
from starforge.sinks.scratch import materialize, new_scratch_path
from starforge.sinks.versioned import MicroBatch, VersionedTable
from starforge.sources.csv_files import land_csv_files
from starforge.sources.landing import (
    LOADED_INTO_COLUMN,
    LandingZone,
    PartitionedRecords,
    validate_headers,
)
from starforge.sources.layouts import SourceSchema
from starforge.sources.locations import is_csv_location
from starforge.sources.many_files import rebind_to_session, create_small_files_session
from starforge.streaming.progress import Progress

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class IngestionLog:
    """Audit tables for received files (``files``) and skipped CSV records (``skipped``).

    A file was loaded if its ``problem`` is null. Rejected files are left in place.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.files = VersionedTable(spark, f"{root}/received_files")
        self.skipped = VersionedTable(spark, f"{root}/skipped_records")
        files_ddl = "file_id bigint, source_name string, url string, problem string"
        skipped_ddl = (
            "file_id bigint, record_no bigint, problem string, record_text string"
        )
        self.files.create_if_absent(StructType.fromDDL(files_ddl))
        self.skipped.create_if_absent(StructType.fromDDL(skipped_ddl))


class _IngestionBatch(NamedTuple):
    """Rows for each source with an accepted file, plus the entries for the ingestion log."""

    rows: dict[str, DataFrame]
    files: DataFrame
    skipped: DataFrame | None = None


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of new files in each source's folder. The ``folders`` must already exist.

    Files are read as Parquet, or as CSV delimited by ``sep`` if ``all_csv`` is set or the folder is
    a pattern like ``inbox/*.csv``. The ``IngestionLog`` is stored under ``log_root``, or under the
    checkpoint directory by default. ``max_files_per_batch`` splits a backlog into several
    micro-batches without dropping any files.
    """

    spark: SparkSession
    folders: Mapping[str, str]
    layouts: Mapping[str, SourceSchema]
    sep: str = SEPARATOR
    all_csv: bool = False
    log_root: str | None = None
    max_files_per_batch: int = 10_000

    def for_each_batch(
        self,
        stream_config: Progress,
        batch_fn: Callable[[dict[str, DataFrame], MicroBatch], None],
    ) -> StreamingQuery:
        """Call ``batch_fn`` per micro-batch with the typed rows of each source with an accepted file.

        Accepted files with no rows count too. CSV rows also include ``file_id`` and ``record_no``.
        """
        log = IngestionLog(
            self.spark, self.log_root or f"{stream_config.checkpoint}/intake"
        )

        def ingest_batch(paths_df: DataFrame, batch: MicroBatch) -> None:
            csv_paths = defaultdict(list)
            parquet_paths = defaultdict(list)
            for source, path in paths_df.collect():
                is_csv = self.all_csv or is_csv_location(self.folders[source])
                (csv_paths if is_csv else parquet_paths)[source].append(path)
            results = [self._read_csv(csv_paths)] if csv_paths else []
            results += [
                self._read_parquet(source, paths)
                for source, paths in parquet_paths.items()
            ]

            batch_fn(
                {name: df for result in results for name, df in result.rows.items()},
                batch,
            )
            if csv_paths:
                log.skipped.append(results[0].skipped, batch)
            if results:
                log.files.append(union_all(result.files for result in results), batch)

        reader = (
            create_small_files_session(self.spark)
            .readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        new_files_df = union_all(
            reader.load(folder).select(lit(source).alias("source_name"), "path")
            for source, folder in self.folders.items()
        )
        return stream_config.for_each_batch(
            rebind_to_session(new_files_df, self.spark), ingest_batch
        )

    def for_each_table(
        self, stream_config: Progress, batch_fn: Callable[[DataFrame, MicroBatch], None]
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch of a single source, projected to its schema."""
        (source,) = self.folders
        schema = self.layouts[source].possible_schema

        def process_batch(source_dfs: dict[str, DataFrame], batch: MicroBatch) -> None:
            batch_fn(
                source_dfs.get(source, create_empty_df(self.spark, schema)).select(
                    *schema.names
                ),
                batch,
            )

        return self.for_each_batch(stream_config, process_batch)

    def _read_csv(
        self, paths_by_source: Mapping[str, Sequence[str]]
    ) -> _IngestionBatch:
        escaped_paths = {
            source: list(map(_escape_glob, paths))
            for source, paths in paths_by_source.items()
        }
        landed = land_csv_files(self.spark, escaped_paths, self.sep)
        validated_df = validate_headers(landed.files, self.layouts.values(), self.sep)
        problem = expr("IF(unclosed, 'unclosed_quote', problem) AS problem")
        files_df = validated_df.select(
            "file_id", "source_name", "url", problem, "names"
        )
        files_df = materialize(
            files_df.withColumn("accepted", isnull("problem")), "checked_files"
        )

        # Assemble and split the records once, so each source then reads only its own partition.
        routed_df = LandingZone(files_df, landed.records, self.sep).sort_by_source(
            self.layouts.values()
        )
        scratch_path = new_scratch_path(self.spark, "records")
        PARQUET.write(routed_df, scratch_path, LOADED_INTO_COLUMN)
        records = PartitionedRecords(
            PARQUET.read(self.spark, scratch_path, routed_df.schema)
        )

        sources = files_df.filter("accepted").select("source_name").distinct().collect()
        rejected_df = files_df.filter("NOT accepted").select("file_id", "problem")
        lineage_columns = ("file_id", "record_no")
        return _IngestionBatch(
            {
                source: records.of_source(self.layouts[source], lineage_columns)
                for (source,) in sources
            },
            files_df.drop("names", "accepted"),
            records.skipped().unionByName(
                inner_join(landed.records, rejected_df, ["file_id"])
            ),
        )

    def _read_parquet(self, source: str, paths: Sequence[str]) -> _IngestionBatch:
        source_schema = self.layouts[source]
        paths_by_schema = defaultdict(list)
        file_schemas = run_in_parallel(
            self.spark, paths, lambda path: _read_parquet_schema(self.spark, path)
        )
        for path, schema in file_schemas.items():
            paths_by_schema[schema].append(path)

        conformed_dfs, problems = [], dict.fromkeys(
            paths_by_schema.pop(None, []), "not_parquet"
        )
        for group in paths_by_schema.values():
            try:
                conformed_dfs.append(
                    source_schema.conform(
                        self.spark.read.parquet(*map(_escape_glob, group))
                    )
                )
            except MissingColumnsError:
                problems |= dict.fromkeys(group, "missing_columns")

        log_entries = [(source, path, problems.get(path)) for path in paths]
        column_types = dict.fromkeys(["source_name", "url", "problem"], "string")
        files_df = create_literal_df(self.spark, log_entries, **column_types)
        source_df = union_all(
            [create_empty_df(self.spark, source_schema.possible_schema), *conformed_dfs]
        )
        return _IngestionBatch(
            {source: source_df} if conformed_dfs else {},
            files_df.select(xxhash64("source_name", "url").alias("file_id"), "*"),
        )


def create_file_stream_source(
    spark: SparkSession, folder: str, schema: SourceSchema, **options
) -> FileStreamSource:
    """Create a ``FileStreamSource`` for a single source."""
    return FileStreamSource(
        spark, {schema.name: folder}, {schema.name: schema}, **options
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_parquet_schema(spark: SparkSession, path: str) -> str | None:
    """Return the schema in the file's footer as a string, or None if the file is not Parquet."""
    jvm = spark._jvm
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(
        getattr(jvm, "org.apache.hadoop.fs.Path")(path),
        spark._jsc.hadoopConfiguration(),
    )
    try:
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    except Py4JJavaError as error:
        if "is not a Parquet file" in str(error.java_exception):
            return None
        raise
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()
