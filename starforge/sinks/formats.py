"""Output file formats, each with the reader and writer options needed to round-trip its data."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable (one task reads each), so cap their size.
MAX_ROWS_PER_CSV_FILE = 2_000_000

# Escape CSV quotes by doubling them. Without the second option, reads drop NULs next to a quote.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


class FileFormat(ABC):
    """Base class for reading and writing a table stored as a folder of part files."""

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write to a path that must not exist yet, optionally partitioned by ``partition_by``."""
        self._writer(df).save(path, partitionBy=partition_by)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table. Passing ``schema`` avoids a schema inference job."""
        return self._reader(spark).load(path, schema=schema)

    def save(self, df: DataFrame, path: str) -> DataFrame:
        """Write the DataFrame to ``path`` and read it back."""
        self.write(df, path)
        return self.read(df.sparkSession, path, df.schema)

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataFrameWriter: ...

    @abstractmethod
    def _reader(self, spark: SparkSession) -> DataFrameReader: ...


class Parquet(FileFormat):
    """Typed, lossless format used for all data that downstream steps read."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("parquet")


class CompressedParquet(Parquet):
    """Zstd Parquet for raw text, which the default codec compresses far less than typed columns."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).option("compression", "zstd")


class CommaCsv(FileFormat):
    """Comma-separated UTF-8 with a header. Nulls and empty strings both become empty fields.

    Reads validate the header against the schema and fail on malformed records.
    """

    _DIALECT = {"header": True, "lineSep": "\n", **DOUBLED_QUOTES}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # With a single column, an unquoted empty field would be a blank line, which readers skip.
        empty_value = '""' if len(df.columns) == 1 else ""
        return df.write.format("csv").options(
            **self._DIALECT,
            nullValue=empty_value,
            emptyValue=empty_value,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("csv").options(
            **self._DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )


class JsonLines(FileFormat):
    """One JSON object per line, with null fields included."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("json").option("ignoreNullFields", False)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("json").option("mode", "FAILFAST")


PARQUET = Parquet()
COMPRESSED_PARQUET = CompressedParquet()
CSV = CommaCsv()
JSON_LINES = JsonLines()
