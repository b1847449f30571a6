"""Fetch files from ``http``, ``https``, ``ftp`` and ``file`` URLs on the executors.

URLs are passed as DataFrame rows, so there can be any number of them. A failed or incomplete
download fails its task, and the job fails once Spark's task retries are exhausted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from starforge.functions.delimited import SEPARATOR
from starforge.sinks.scratch import materialize
from starforge.sources import download
from starforge.sources.csv_records import land_lines
from starforge.sources.landing import LandingZone

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(download)

BLOCK_BYTES = 128 * 2**20


def fetch_csv_files(
    files_df: DataFrame, sep: str = SEPARATOR, block_bytes: int = BLOCK_BYTES
) -> LandingZone:
    """Ingest the CSV files listed in a DataFrame of ``file_id``, ``source_name`` and ``url``.

    If the server supports range requests, a file is split into blocks of ``block_bytes`` that are
    streamed in parallel. The text is materialized immediately to avoid downloading it twice. Raises
    if a file ends inside a quoted field.
    """
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    probe_udf = arrow_udf(download.probe_all, "size bigint, version string")
    metadata_df = (
        files_df.select("file_id", "url")
        .repartition(n_cores)
        .withColumn("found", probe_udf("url"))
    )
    metadata_df = materialize(metadata_df, "probed").select("file_id", "url", "found.*")

    last_byte = greatest(col("size") - 1, lit(0))
    block_offsets = sequence(lit(0).cast("bigint"), last_byte, lit(block_bytes))
    blocks_df = metadata_df.withColumn("block", explode(block_offsets)).select(
        struct("file_id", "block").alias("key"),
        "url",
        "block",
        when(col("size") > block_bytes, col("block") + block_bytes).alias("end"),
        "version",
    )
    total_bytes = metadata_df.agg(F.sum("size")).first()[0] or 0
    lines_df = _fetch(blocks_df, download.lines_of_range, total_bytes // BLOCK_BYTES)
    return land_lines(files_df, lines_df.select("key.*", "text"), sep).require_closed()


def fetch_documents(requests_df: DataFrame, key_col: str) -> DataFrame:
    """Download each request's ``url`` and return ``key_col`` with the response ``body``."""
    responses_df = _fetch(requests_df.select(key_col, "url"), download.whole_text)
    return materialize(
        responses_df.select("key", "text").toDF(key_col, "body"), "fetched"
    )


def _fetch(
    requests_df: DataFrame,
    pieces: Callable[..., Iterator[str]],
    min_partitions: int = 1,
) -> DataFrame:
    # Repartition explicitly: the URL list is too small for Spark to split, but costly to download.
    n_cores = requests_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = requests_df.repartition(max(min_partitions, n_cores))
    schema = f"key {requests_df.dtypes[0][1]}, piece_no bigint, text string"
    return repartitioned_df.mapInArrow(
        partial(download.download, pieces=pieces), schema
    )
