"""The landing zone for raw CSV text: a table of files with their headers and a table of records.

Records are stored as ordinary table rows, so even a single large file is parsed in parallel. Each
header is parsed once and joined to its records as a small array of column positions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    isnull,
    size,
    struct,
    when,
)

from starforge.errors import MissingColumnsError, UnclosedQuoteError
from starforge.functions.delimited import (
    SEPARATOR,
    header_names,
    null_if_missing,
    split_fields,
)
from starforge.functions.numbers import is_integer, is_number
from starforge.functions.quoting import to_sql_literals
from starforge.operators.columns import with_column_evaluated_once
from starforge.operators.joins import inner_join
from starforge.sources.layouts import REAL, TEXT, WHOLE, SourceSchema

LANDED_FILES = SourceSchema(
    "landed_files",
    {
        "file_id": WHOLE,
        "delivery_id": WHOLE,
        "source_name": TEXT,
        "url": TEXT,
        "landed_at": "timestamp_ntz",
        "header_text": TEXT,
    },
)
LANDED_RECORDS = SourceSchema(
    "landed_records", {"file_id": WHOLE, "record_no": WHOLE, "record_text": TEXT}
)

# Sorting by these columns orders records from oldest to newest.
ARRIVAL_ORDER = ("landed_at", "file_id", "record_no")

LOADED_INTO_COLUMN = "loaded_into"

TYPE_WIDENING_ORDER = (WHOLE, REAL, TEXT)

# Records with too few fields are not skipped; their missing fields are read as nulls.
_SKIP_CONDITION = "n_fields = 0 OR n_fields > n_header_fields"
_RECORD_ERROR_SQL = """
    CASE WHEN n_fields = 0 THEN 'empty'
         WHEN n_fields > n_header_fields THEN 'too_many'
         WHEN n_fields < n_header_fields THEN 'too_few' END"""


@dataclass(frozen=True)
class LandingZone:
    """Landed files and their records. Records with no matching row in ``files`` are ignored."""

    files: DataFrame
    records: DataFrame
    sep: str = SEPARATOR

    def named_files(self) -> DataFrame:
        """Return the files with each header parsed into a ``names`` column."""
        return _with_header_names(self.files, self.sep)

    def require_closed(self) -> LandingZone:
        """Raise if any file from ``land_lines`` ends inside a quoted field."""
        unclosed_file = self.files.filter("unclosed").first()
        if unclosed_file:
            raise UnclosedQuoteError(f"{unclosed_file.url} ends inside a quoted field")
        return self

    def accepted_files(self, source_schema: SourceSchema) -> DataFrame:
        """Return the source's files whose header contains every declared column."""
        source_files_df = self.named_files().filter(
            col("source_name") == source_schema.name
        )
        return source_files_df.filter(size(source_schema.missing_from("names")) == 0)

    def require_accepted(self, source_schema: SourceSchema) -> LandingZone:
        """Raise if there are no files or any file is missing a declared column."""
        rejected_first = F.min(struct("accepted", "url", "missing_columns"))
        result = (
            validate_headers(self.files, [source_schema], self.sep)
            .agg(rejected_first)
            .first()[0]
        )
        if result is None:
            raise MissingColumnsError(f"{source_schema.name} has no file with a header")
        if not result.accepted:
            missing = ", ".join(result.missing_columns)
            raise MissingColumnsError(f"{result.url} lacks columns: {missing}")
        return self

    def scan(
        self,
        source_schema: SourceSchema,
        keep: Sequence[str] = ("file_id", "record_no"),
    ) -> DataFrame:
        """Return a source's typed rows, preceded by the file or record columns listed in ``keep``.

        Columns are resolved by header name, and files missing one are rejected entirely. Records
        that are empty or have more fields than the header are skipped; short ones are null-padded.
        """
        files_df = self.accepted_files(source_schema).withColumn(
            "positions", source_schema.positions_in("names")
        )
        valid_df = self._split(files_df).filter(f"NOT ({_SKIP_CONDITION})")
        return source_schema.parse(source_schema.pick(valid_df, keep))

    def sort_by_source(
        self, source_schemas: Collection[SourceSchema], blank: Collection[str] = ()
    ) -> DataFrame:
        """Route records to multiple sources in a single pass, instead of one ``scan`` per source.

        ``files`` must come from ``validate_headers``. Write the result partitioned by
        ``LOADED_INTO_COLUMN`` and read it back with ``PartitionedRecords``. Columns listed in
        ``blank`` are set to null to save space.
        """
        positions = _map_source_layout(
            source_schemas, lambda schema: schema.positions_in("names", blank)
        )
        files_df = self.files.filter("accepted").withColumn("positions", positions)
        return self._split(files_df).selectExpr(
            "file_id",
            "record_no",
            f"IF({_SKIP_CONDITION}, {_RECORD_ERROR_SQL}, NULL) AS problem",
            f"IF({_SKIP_CONDITION}, record_text, NULL) AS record_text",
            f"IF({_SKIP_CONDITION}, NULL, transform(positions, at -> get(fields, at))) AS fields",
            f"IF({_SKIP_CONDITION}, NULL, source_name) AS {LOADED_INTO_COLUMN}",
        )

    def bad_records(self) -> DataFrame:
        """Return records whose field count differs from the header's, with a ``skipped`` flag."""
        malformed_df = self._split(self.named_files()).filter(
            "n_fields <> n_header_fields"
        )
        return malformed_df.selectExpr(
            "file_id",
            "record_no",
            "source_name",
            "n_fields",
            "n_header_fields",
            f"{_RECORD_ERROR_SQL} AS problem",
            f"{_SKIP_CONDITION} AS skipped",
            "record_text",
        )

    def skipped_records(self) -> DataFrame:
        """Return the records that ``scan`` skips, with the reason in ``problem``."""
        skipped_df = self.bad_records().filter("skipped")
        return skipped_df.select("file_id", "record_no", "problem", "record_text")

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type (bigint, double or string) for each column of each file.

        Columns with no values default to double.
        """
        files_df = self.named_files()
        valid_df = self._split(files_df).filter(f"NOT ({_SKIP_CONDITION})")
        values_df = valid_df.selectExpr(
            "file_id", "posexplode(fields) AS (position, value)"
        )
        type_rank = (
            when(isnull(null_if_missing("value")), None)
            .when(is_integer("value"), TYPE_WIDENING_ORDER.index(WHOLE))
            .when(is_number("value"), TYPE_WIDENING_ORDER.index(REAL))
            .otherwise(TYPE_WIDENING_ORDER.index(TEXT))
        )
        column_stats_df = (
            values_df.withColumn("width", type_rank)
            .groupBy("file_id", "position")
            .agg(expr("count(width) AS n_values"), expr("max(width) AS width"))
        )
        columns_df = files_df.selectExpr(
            "file_id", "posexplode(names) AS (position, column_name)"
        )
        return columns_df.join(
            column_stats_df, ["file_id", "position"], "left"
        ).selectExpr(
            "file_id",
            "position + 1L AS column_no",
            "column_name",
            "coalesce(n_values, 0) AS n_values",
            f"coalesce(get(array({to_sql_literals(TYPE_WIDENING_ORDER)}), width), '{REAL}') AS inferred_type",
        )

    def _split(self, files_df: DataFrame) -> DataFrame:
        """Split the files' records into ``fields`` and add the record and header field counts."""
        files_df = files_df.withColumn("n_header_fields", expr("bigint(size(names))"))
        records_df = inner_join(self.records, files_df, ["file_id"])
        split_df = with_column_evaluated_once(
            records_df, "fields", split_fields("record_text", self.sep)
        )
        return split_df.withColumn(
            "n_fields", expr("IF(record_text = '', 0L, size(fields))")
        )


@dataclass(frozen=True)
class PartitionedRecords:
    """Reader for the persisted output of ``LandingZone.sort_by_source``."""

    saved: DataFrame

    def of_source(
        self, source_schema: SourceSchema, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return a source's typed rows, preceded by the ``keep`` columns."""
        records_df = self.saved.filter(col(LOADED_INTO_COLUMN) == source_schema.name)
        return source_schema.parse(source_schema.pick(records_df, keep))

    def skipped(self) -> DataFrame:
        """Return the records not routed to any source, with the reason in ``problem``."""
        return self.saved.filter(isnull(LOADED_INTO_COLUMN)).drop(
            "fields", LOADED_INTO_COLUMN
        )


def validate_headers(
    files_df: DataFrame, source_schemas: Collection[SourceSchema], sep: str = SEPARATOR
) -> DataFrame:
    """Validate each file's header against its source schema.

    Adds ``names``, ``n_columns``, ``missing_columns``, ``extra_columns``, ``accepted`` and, for
    rejected files, ``problem``. A file whose source has no schema has no expected columns and is
    always rejected.
    """
    missing_columns = _map_source_layout(
        source_schemas, lambda schema: schema.missing_from("names")
    )
    extra_columns = _map_source_layout(
        source_schemas, lambda schema: schema.extra_in("names")
    )
    rejection_reason = expr(
        """CASE WHEN size(missing_columns) > 0 THEN 'missing_columns'
                WHEN NOT accepted THEN 'unknown_source' END"""
    )
    validated_df = _with_header_names(files_df, sep).withColumns(
        {
            "n_columns": expr("bigint(size(names))"),
            "missing_columns": coalesce(missing_columns, array()),
            "extra_columns": coalesce(
                extra_columns, expr("sort_array(array_distinct(names))")
            ),
            "accepted": array_size(missing_columns).eqNullSafe(0),
        }
    )
    return validated_df.withColumn("problem", rejection_reason)


def _with_header_names(files_df: DataFrame, sep: str) -> DataFrame:
    return with_column_evaluated_once(
        files_df, "names", header_names("header_text", sep)
    )


def _map_source_layout(
    source_schemas: Collection[SourceSchema],
    build_expr: Callable[[SourceSchema], Column],
) -> Column:
    """Return ``build_expr`` for the schema matching ``source_name``, or null if none matches."""
    source_name = col("source_name")
    return coalesce(
        *[
            when(source_name == schema.name, build_expr(schema))
            for schema in source_schemas
        ]
    )
