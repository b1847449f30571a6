"""Read and write WARC archives as a table of chunks, so no payload has to fit in memory.

Each row is one chunk of a record: ``record_id``, a zero-based ``chunk_no``, ``is_last``, the
record's raw ``warc_head`` and ``http_head``, and the chunk's ``data``. A record without a payload
has one empty chunk. Both reads and writes are streamed.

Tasks open archives through Arrow filesystems: shared disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    greatest,
    length,
    lit,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sha1,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starforge.errors import ConflictingWriteError
from starforge.llm.warc_streams import (
    CHUNK_SCHEMA,
    Chunk,
    header_field_pattern,
    read_archives,
    write_archives,
)
from starforge.operators.joins import left_join
from starforge.sinks.folders import Folder
from starforge.sinks.formats import PARQUET
from starforge.sinks.scratch import materialize

CHUNK_BYTES = 2**20

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def read_warc(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read archives from a file, directory or glob as chunks, detecting gzip by file extension.

    Each chunk also has ``bytes_so_far`` and ``digest_so_far``, the cumulative size and hex SHA-1 of
    the payload; on the last chunk they cover the full payload. A truncated archive or a payload
    digest mismatch fails the job with an error naming the file. An empty directory returns an
    empty DataFrame. Each archive is streamed by a single task.
    """
    archives = spark.read.format("binaryFile").load(path).select("path")
    read_partition = partial(read_archives, chunk_bytes=chunk_bytes)
    return archives.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def write_warc(
    chunks: DataFrame,
    destination: str,
    *,
    max_archive_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write chunks as ``.warc.gz`` files to a new directory and return a manifest of the files.

    A record's chunks must be consecutive within one partition, or the job fails. This holds for
    the output of ``pages_to_chunks`` and ``read_warc``, filtered or not. The writer rolls over to
    a new archive once the current one reaches ``max_archive_bytes``. The manifest has ``path`` and
    ``n_records`` columns and is also saved in the directory as ``_archives/list``, whose
    ``_SUCCESS`` marker indicates that the output is complete.
    """
    folder = Folder(chunks.sparkSession, destination)
    if folder.names():
        raise ConflictingWriteError(f"{destination} is not empty")
    write_partition = partial(
        write_archives,
        folder=folder.uri,
        max_archive_bytes=max_archive_bytes,
        level=level,
    )
    chunks_with_task = chunks.select(*Chunk._fields, spark_partition_id().alias("task"))
    manifest = chunks_with_task.mapInArrow(
        write_partition, "path string, n_records bigint"
    )
    return PARQUET.save(manifest, f"{folder.path}/_archives/list")


def pages_to_chunks(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row to a chunked record with a UTF-8 payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response, and the others become revisit records that refer to it and have no
    payload. Ties are broken by the greatest URL.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and null ids sort first.
    Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = pages.select(
        "page_id", _sanitize_uri(col("url")).alias("uri"), payload.alias("payload")
    )
    captures = captures.withColumns(
        {"digest": sha1("payload"), "size": length("payload")}
    )
    captures = captures.withColumn(
        "record_id", _build_record_id("page_id", "uri", "digest")
    )

    # Group by digest rather than payload, and join back only the digests that have duplicates.
    by_digest = captures.where(col("size") >= min_revisit_bytes).groupBy("digest")
    original = F.max(struct("page_id", "uri", "record_id")).alias("original")
    originals = by_digest.agg(original, count("*").alias("n")).where("n > 1").drop("n")
    records = captures.join(materialize(originals, "originals"), "digest", "left")

    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary")
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_header = _build_header(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original.record_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
            PAGE_ID_FIELD: col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header) + length(stored_payload),
        }
    )
    last_chunk_no = greatest(
        ceil(length(stored_payload) / chunk_bytes) - 1, lit(0)
    ).cast("int")
    payload_chunks = transform(
        sequence(lit(0), last_chunk_no),
        lambda i: substring(stored_payload, i * chunk_bytes + 1, chunk_bytes),
    )
    with_headers = records.select(
        "record_id", warc_header, http_header, last_chunk_no, payload_chunks
    )
    exploded = with_headers.toDF(
        "record_id", "warc_head", "http_head", "last", "pieces"
    ).select("*", posexplode("pieces").alias("at", "data"))
    chunks = exploded.withColumns(
        {"chunk_no": expr("bigint(at)"), "is_last": expr("at = last")}
    )
    return chunks.select(*Chunk._fields)


def extract_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of ``read_warc``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. Size and digest are computed from the payload. A revisit takes both from the
    response it references, and ``refers_to`` is that response's page id. All three are null if the
    response is missing.
    """
    records = chunks.where("is_last").select(
        "record_id",
        get_header_field(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        get_header_field("WARC-Type").alias("record_type"),
        get_header_field("WARC-Refers-To").alias("original_id"),
        struct("bytes_so_far", "digest_so_far").alias("own"),
    )
    records = materialize(
        records.where("record_type IN ('response', 'revisit')"), "records"
    )
    responses = records.where("record_type = 'response'")
    originals = responses.select("record_id", "page_id", "own").dropDuplicates(
        ["record_id"]
    )
    revisits = left_join(
        records.where("record_type = 'revisit'").drop("own"),
        originals.toDF("original_id", "refers_to", "own"),
        ["original_id"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "own.bytes_so_far AS payload_bytes",
        "own.digest_so_far AS payload_digest",
        "record_type",
        "refers_to",
    )


def get_header_field(name: str) -> Column:
    """Extract a header field from ``warc_head``, or null if it is missing or empty."""
    return nullif(
        rtrim(regexp_extract("warc_head", header_field_pattern(name), 1)), lit("")
    )


def _build_header(fields: dict[str, Column]) -> Column:
    """Build a WARC record header, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _sanitize_uri(url: Column) -> Column:
    """Percent-encode whitespace that would corrupt a header line."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def _build_record_id(*columns: str) -> Column:
    """Build a name-based UUID, which is deterministic across task retries."""
    digest = md5(concat_ws(" ", *columns))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
