"""Download a publisher's files into the landing zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from starforge.frames import create_literal_df
from starforge.functions.dates import utc_now
from starforge.operators.numbering import get_next_id
from starforge.sinks.folders import Folder
from starforge.sources.landing import LANDED_FILES, LANDED_RECORDS
from starforge.sources.locations import table_location
from starforge.sources.urls import fetch_csv_files


def land_delivery(
    spark: SparkSession, urls: Mapping[str, str], landing_dir: str, delivery_id: int
) -> None:
    """Download one CSV file per source and append it unchanged to the landing zone.

    Rerunning a delivery appends its files as re-sent versions. Records are written before the file
    metadata that makes them visible, so a failed run leaves only orphan records that are never read.
    """
    records_path = table_location(landing_dir, LANDED_RECORDS.name)
    files_path = table_location(landing_dir, LANDED_FILES.name)
    first_id = max(
        _get_next_file_id(spark, path) for path in (records_path, files_path)
    )

    rows = [
        (file_id, *request)
        for file_id, request in enumerate(urls.items(), start=first_id)
    ]
    requests_df = create_literal_df(
        spark, rows, file_id="bigint", source_name="string", url="string"
    )
    landing = fetch_csv_files(requests_df)
    files_df = landing.files.withColumns(
        {"delivery_id": lit(delivery_id), "landed_at": utc_now()}
    )
    landing.records.write.mode("append").parquet(records_path)
    LANDED_FILES.conform(files_df).write.mode("append").parquet(files_path)


def _get_next_file_id(spark: SparkSession, path: str) -> int:
    return (
        get_next_id(spark.read.parquet(path), "file_id", 1)
        if Folder(spark, path).names()
        else 1
    )
