"""Executor-side WARC reading and writing, streamed one chunk at a time."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from starforge.llm.batches import peek_task_id
from starforge.sinks.copies import resolve_filesystem

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 * 2**20
_BYTES_PER_BATCH = 8 * 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """The fields required to write a chunk: the leading columns of ``CHUNK_SCHEMA``."""

    record_id: str
    chunk_no: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes


def read_archives(
    paths: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the archives in the ``path`` column into size-bounded ``CHUNK_SCHEMA`` batches."""
    rows, batch_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in paths):
        fs, fs_path = resolve_filesystem(path)
        try:
            with io.BufferedReader(fs.open_input_stream(fs_path)) as archive:
                for chunk, n_bytes, digest in read_chunks(archive, chunk_bytes):
                    rows.append((*chunk, n_bytes, digest))
                    batch_bytes += (
                        len(chunk.warc_head) + len(chunk.http_head) + len(chunk.data)
                    )
                    if batch_bytes >= _BYTES_PER_BATCH:
                        yield pa.record_batch(list(zip(*rows)), CHUNK_SCHEMA)
                        rows, batch_bytes = [], 0
        except (OSError, ValueError) as error:
            raise OSError(f"cannot read {path}: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows)), CHUNK_SCHEMA)


def read_chunks(
    archive: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, int, str]]:
    """Yield each chunk of each record with the cumulative size and SHA-1 of its payload."""
    while header := _read_header(archive, _MAX_HEADER_BYTES).decode(errors="replace"):
        content_length = _parse_header_field(header, "Content-Length")
        if not (
            header.startswith("WARC/")
            and header.endswith("\r\n\r\n")
            and content_length.isdigit()
        ):
            raise ValueError(f"not a WARC record: {header[:60]!r}")
        record_id = _parse_header_field(header, "WARC-Record-ID")
        body_bytes = int(content_length)
        has_http = _parse_header_field(header, "Content-Type").startswith(
            "application/http"
        )
        http_header = (
            _read_header(archive, min(body_bytes, _MAX_HEADER_BYTES))
            if has_http
            else b""
        )
        body_bytes -= len(http_header)

        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in range(max(1, -(-body_bytes // chunk_bytes))):
            read_size = min(body_bytes - bytes_read, chunk_bytes)
            data = archive.read(read_size)
            if len(data) < read_size:
                raise ValueError(f"{record_id} is cut off")
            digest.update(data)
            bytes_read += read_size
            chunk = Chunk(
                record_id, chunk_no, bytes_read == body_bytes, header, http_header, data
            )
            yield chunk, bytes_read, digest.hexdigest()

        if archive.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"{record_id} does not end where its length says")
        if not _digest_matches(header, digest.digest()):
            raise ValueError(
                f"the payload of {record_id} does not have its stated digest"
            )


def write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, max_archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's chunks as archives, and yield the ``path`` and ``n_records`` of each.

    Archives are written to hidden temporary files and renamed once all are complete. Final names
    depend only on the ``task`` column, so a retry overwrites the previous attempt's output.
    """
    task_id, batches = peek_task_id(batches)
    chunks = (
        Chunk(*row)
        for batch in batches
        for row in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in Chunk._fields)
        )
    )
    fs, root = resolve_filesystem(folder)
    staged_files = []
    for archive_no, first_chunk in enumerate(chunks):
        name = f"part-{task_id:05d}-{archive_no:04d}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            n_records = _write_records(
                archive, chain([first_chunk], chunks), max_archive_bytes, level
            )
        staged_files.append((temp_path, name, n_records))
    for temp_path, name, n_records in staged_files:
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "n_records": [n_records]})


def _write_records(
    archive: BinaryIO, chunks: Iterator[Chunk], max_bytes: int, level: int
) -> int:
    """Write one gzip member per record until ``max_bytes`` is reached; return the record count."""
    n_records = 0
    for first_chunk in chunks:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        archive.write(
            compressor.compress(first_chunk.warc_head.encode() + first_chunk.http_head)
        )
        for chunk in _iter_record_chunks(first_chunk, chunks):
            archive.write(compressor.compress(chunk.data))
        archive.write(compressor.compress(_RECORD_END) + compressor.flush())
        n_records += 1
        if archive.tell() >= max_bytes:
            break
    return n_records


def _iter_record_chunks(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> Iterator[Chunk]:
    chunk: Chunk | None = first_chunk
    for chunk_no in count():
        if chunk is None or (chunk.record_id, chunk.chunk_no) != (
            first_chunk.record_id,
            chunk_no,
        ):
            raise ValueError(
                f"chunk {chunk_no} of {first_chunk.record_id} is missing or out of order"
            )
        yield chunk
        if chunk.is_last:
            return
        chunk = next(remaining_chunks, None)


def _read_header(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    header = bytearray()
    while line := archive.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(header_field_pattern(name), header)
    return match[1].strip() if match else ""


def header_field_pattern(name: str) -> str:
    """Return a regex that captures the value of the named header field."""
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _digest_matches(header: str, digest: bytes) -> bool:
    """Check the declared payload SHA-1, if any. Revisit and partial records always pass."""
    algorithm, _, expected = (
        _parse_header_field(header, "WARC-Payload-Digest").lower().partition(":")
    )
    if algorithm != "sha1" or expected in (
        digest.hex(),
        base64.b32encode(digest).decode().lower(),
    ):
        return True
    is_partial = _parse_header_field(header, "WARC-Truncated") or _parse_header_field(
        header, "WARC-Segment-Number"
    )
    return _parse_header_field(header, "WARC-Type") == "revisit" or bool(is_partial)
