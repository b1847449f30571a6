"""CSV schema inference: column names come from headers, and types from a scan of all values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count, groupby
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct, when
from pyspark.sql.types import StructField, StructType

from starforge.errors import MissingColumnsError, StarforgeError
from starforge.frames import create_empty_df, union_all
from starforge.functions.delimited import SEPARATOR
from starforge.functions.quoting import identifier, literal
from starforge.parallel import run_in_parallel
from starforge.sinks.formats import PARQUET
from starforge.sinks.scratch import new_scratch_path, scratch_scope
from starforge.sinks.table_set import TableSet
from starforge.sources.landing import (
    LOADED_INTO_COLUMN,
    TYPE_WIDENING_ORDER,
    LandingZone,
    PartitionedRecords,
)
from starforge.sources.layouts import REAL, SourceSchema
from starforge.sources.locations import ingest_csv

# Column limit across all sources. Exceeding it suggests that the files have no header row.
MAX_COLUMNS = 10_000

# Column metadata key that stores the original header name.
HEADER_NAME = "header_name"

_RECORD_KEY = ("file_id", "record_no")
_CELL_SCHEMA = (
    "source_name string, file_id bigint, record_no bigint, column_name string,"
    " bigint_value bigint, double_value double, string_value string"
)


def load_csv_inferred(
    spark: SparkSession, location: str, root: str, name: str, sep: str = SEPARATOR
) -> DataFrame:
    """Load a CSV file, directory, glob or URL into the table ``root/name``.

    See ``load_inferred`` for the inference rules. An unterminated quoted field fails the job.
    """
    tables = load_inferred(ingest_csv(spark, location, name, sep), root)
    if not tables:
        raise MissingColumnsError(f"{location} has no file with a header")
    return tables[name]


def load_inferred(landing: LandingZone, root: str) -> dict[str, DataFrame]:
    """Write each source's files to one Parquet table under ``root``, and return the tables.

    Each table has ``file_id`` and ``record_no``, followed by the union of its header columns. A
    column gets the narrowest of bigint, double and string that fits all its values. No file is
    rejected; records are skipped and padded as in ``LandingZone.scan``. Empty names and names that
    collide case-insensitively get a numeric suffix. The original name is stored in each column's
    metadata under ``HEADER_NAME``.
    """
    spark = landing.files.sparkSession
    source_schemas = infer_layouts(landing)
    if not source_schemas:
        return {}
    tables = TableSet(spark, root, PARQUET)
    unfiltered_landing = LandingZone(
        landing.named_files().withColumn("accepted", lit(True)),
        landing.records,
        landing.sep,
    )
    with scratch_scope(spark):
        scratch = TableSet(spark, new_scratch_path(spark, "sorted"), PARQUET)
        routed_df = unfiltered_landing.sort_by_source(source_schemas.values())
        records = PartitionedRecords(
            scratch.ensure("records", lambda: routed_df, slice_by=LOADED_INTO_COLUMN)
        )

        def write_source_table(source: str) -> DataFrame:
            types = source_schemas[source].columns
            name_to_header = dict(zip(_deduplicate_column_names(list(types)), types))
            source_schema = SourceSchema(
                source, {name: types[header] for name, header in name_to_header.items()}
            )
            columns = [
                col(identifier(name)).alias(name, metadata={HEADER_NAME: header})
                for name, header in name_to_header.items()
            ]
            df = records.of_source(source_schema, _RECORD_KEY).select(
                *_RECORD_KEY, *columns
            )
            tables.write(quote(source, safe=""), df)
            return tables.read(quote(source, safe=""), df.schema)

        return run_in_parallel(spark, source_schemas, write_source_table)


def infer_layouts(landing: LandingZone) -> dict[str, SourceSchema]:
    """Infer each source's schema, ordering columns by their lowest position in any header."""
    file_columns_df = (
        landing.inferred_types()
        .groupBy("file_id", "column_name")
        .agg(F.min(struct("column_no", "n_values", "inferred_type")).alias("first"))
    )
    type_rank = (
        array_position(lit(list(TYPE_WIDENING_ORDER)), col("first.inferred_type")) - 1
    )
    columns = (
        file_columns_df.join(landing.files.select("file_id", "source_name"), "file_id")
        .groupBy("source_name", "column_name")
        .agg(
            F.min("first.column_no").alias("column_no"),
            F.max(when(col("first.n_values") > 0, type_rank)).alias("width"),
        )
        .orderBy("source_name", "column_no", "column_name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise StarforgeError(
            f"the headers name more than {MAX_COLUMNS} different columns"
        )
    type_by_rank = {None: REAL, **dict(enumerate(TYPE_WIDENING_ORDER))}
    return {
        source: SourceSchema(
            source,
            {
                column.column_name: type_by_rank[column.width]
                for column in source_columns
            },
        )
        for source, source_columns in groupby(
            columns, key=lambda column: column.source_name
        )
    }


def unpivot_typed_cells(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Unpivot ``load_inferred`` tables to one row per non-null cell, with a value column per type."""

    def build_stack_args(field: StructField) -> str:
        values = {data_type: f"{data_type}(NULL)" for data_type in TYPE_WIDENING_ORDER}
        values[field.dataType.simpleString()] = identifier(field.name)
        return ", ".join([literal(field.metadata[HEADER_NAME]), *values.values()])

    def unpivot_table(source: str, df: DataFrame) -> DataFrame:
        stack_args = list(map(build_stack_args, df.schema[len(_RECORD_KEY) :]))
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
        return df.selectExpr(literal(source), *_RECORD_KEY, stack_expr).toDF(
            *schema.names
        )

    schema = StructType.fromDDL(_CELL_SCHEMA)
    cells_df = union_all(
        [create_empty_df(spark, schema), *map(unpivot_table, tables, tables.values())]
    )
    return cells_df.dropna(how="all", subset=schema.names[-len(TYPE_WIDENING_ORDER) :])


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to empty, reserved and duplicate names, ignoring case as Spark does."""
    used_names, unique_names = {"", *_RECORD_KEY}, []
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names
