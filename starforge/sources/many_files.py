"""Read large numbers of small files without launching one task per file.

By default, Spark lists each input path in a separate task and assumes a 4 MB open cost per file
when packing files into partitions. For files of a few kilobytes, scheduling overhead dominates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.frames import create_empty_df

# Opening a file takes about as long as reading and parsing this much text.
_FILE_OPEN_COST = "32k"


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, tuned to pack many files into each task.

    These settings cannot be passed as reader options, and changing them on ``spark`` itself would
    affect the caller's other jobs.
    """
    session = spark.newSession()
    conf = spark.conf.getAll | {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` from ``create_small_files_session`` to ``spark``, preserving file packing."""
    if not df.isStreaming:
        return create_empty_df(spark, df.schema).union(df)
    view_name = f"files_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
