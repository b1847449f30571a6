"""Queries that read and validate the landed files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.intake.inference import load_inferred, unpivot_typed_cells
from starforge.intake.resends import compare_resent_files
from starforge.plans.gas import compute_yearly_gas_statistics
from starforge.plans.layouts import CONSO_REGION, ENERGY_SOURCES, GAZ_DEPT
from starforge.sinks.scratch import materialize, new_scratch_path
from starforge.sources.landing import LANDED_FILES, validate_headers
from starforge.sources.locations import read_landing, read_table


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all regional consumption files, resolving columns by header name."""
    return read_landing(spark, data_dir).scan(CONSO_REGION)


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records whose field count does not match their header."""
    return materialize(
        read_landing(spark, data_dir).bad_records(), "quarantined_records"
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each landed file from all its values."""
    return read_landing(spark, data_dir).inferred_types()


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source's landed files with an inferred schema, and unpivot them to typed cells."""
    tables = load_inferred(
        read_landing(spark, data_dir), new_scratch_path(spark, "inferred")
    )
    return unpivot_typed_cells(spark, tables)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift as the missing and extra columns of each landed file."""
    validated_df = validate_headers(
        read_table(spark, data_dir, LANDED_FILES), ENERGY_SOURCES.values()
    )
    return validated_df.select(
        "file_id",
        "source_name",
        "n_columns",
        "missing_columns",
        "extra_columns",
        "accepted",
    )


def gaz_files_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly gas statistics from landed files that contain either dates or only years."""
    readings_df = read_landing(spark, data_dir).scan(GAZ_DEPT)
    return compute_yearly_gas_statistics(readings_df, fail_on_bad_date=False)


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row changes between each re-sent regional consumption file and its previous version."""
    return compare_resent_files(read_landing(spark, data_dir), CONSO_REGION)
