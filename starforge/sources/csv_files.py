"""Read CSV files from any Spark-supported file system, resolving columns by each file's header.

Spark's CSV source applies a declared schema by position, assumes one header for an entire folder,
and cannot split files that contain multiline values. This module reads the files as text instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from starforge.frames import union_all
from starforge.functions.delimited import SEPARATOR
from starforge.parallel import run_in_parallel
from starforge.sources.csv_records import land_lines
from starforge.sources.landing import LandingZone
from starforge.sources.layouts import SourceSchema
from starforge.sources.many_files import rebind_to_session, create_small_files_session


def land_csv_files(
    spark: SparkSession, paths: Mapping[str, Sequence[str]], sep: str = SEPARATOR
) -> LandingZone:
    """Ingest each source's files, folders or globs. ``file_id`` hashes the source name and path."""
    session = create_small_files_session(spark)

    def read_files_and_lines(source: str) -> tuple[DataFrame, DataFrame]:
        source_name = lit(source).alias("source_name")
        file_id = xxhash64(source_name, "_metadata.file_path").alias("file_id")
        listing_df = session.read.format("binaryFile").load(list(paths[source]))
        block_offset = col("_metadata.file_block_start").alias("block")
        text_df = session.read.text(list(paths[source]), lineSep="\n")
        return (
            listing_df.select(file_id, source_name, col("path").alias("url")),
            text_df.select(file_id, block_offset, col("value").alias("text")),
        )

    files_df, lines_df = map(
        union_all, zip(*run_in_parallel(spark, paths, read_files_and_lines).values())
    )
    return land_lines(
        rebind_to_session(files_df, spark), rebind_to_session(lines_df, spark), sep
    )


def read_csv_files(
    spark: SparkSession,
    path: str,
    source_schema: SourceSchema,
    sep: str = SEPARATOR,
    *,
    skip_incomplete_files: bool = False,
) -> DataFrame:
    """Read a file, folder or glob into typed rows, following the rules of ``LandingZone.scan``.

    Raises if a file ends inside a quoted field. Also raises if a file is missing a declared column,
    unless ``skip_incomplete_files`` is set.
    """
    landing_zone = land_csv_files(
        spark, {source_schema.name: [path]}, sep
    ).require_closed()
    if not skip_incomplete_files:
        landing_zone.require_accepted(source_schema)
    return landing_zone.scan(source_schema, keep=())
