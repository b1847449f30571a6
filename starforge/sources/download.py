"""Executor-side helpers that stream text from URLs in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO
from urllib.request import Request, urlopen

import pyarrow as pa

TIMEOUT_SECONDS = 120
CHARACTERS_PER_BATCH = 4_000_000


def whole_text(url: str) -> Iterator[str]:
    """Yield the entire response body as a single chunk."""
    with _open_url(url) as response:
        yield response.read().decode()


def lines_of_range(
    url: str, start: int, end: int | None, version: str | None
) -> Iterator[str]:
    """Yield lines that begin in the byte range ``(start, end]``, plus the first if ``start`` is 0.

    If ``end`` is None, request the entire file, which works on servers without range support.
    """
    range_headers = {
        "Range": f"bytes={start}-",
        **({"If-Range": version} if version else {}),
    }
    with _open_url(url, None if end is None else range_headers) as response:
        if url.startswith("file:"):
            response.seek(start)
        elif end is not None and response.status != HTTPStatus.PARTIAL_CONTENT:
            raise OSError("the file has changed, or its server does not send ranges")
        offset = start + (len(response.readline()) if start else 0)
        while end is None or offset <= end:
            line = response.readline()
            if not line:
                _require_complete_response(response)
                return
            yield line.decode("utf-8" if offset else "utf-8-sig").removesuffix("\n")
            offset += len(line)


def probe_all(urls: pa.Array) -> pa.Array:
    """Run ``probe`` on each URL and return the results as ``size`` and ``version`` structs."""
    result_type = pa.struct({"size": pa.int64(), "version": pa.string()})
    return pa.array(list(map(probe, urls.to_pylist())), result_type)


def probe(url: str) -> tuple[int, str | None]:
    """Return the file's size (0 if range requests are unsupported) and its strong ETag, if any."""
    with _open_url(url) as response:
        headers = response.headers
    supports_ranges = url.startswith("file:") or headers.get("Accept-Ranges") == "bytes"
    size = int(headers.get("Content-Length", 0)) if supports_ranges else 0
    # If-Range only accepts strong ETags, which start with a double quote.
    etag = headers.get("ETag", "")
    return size, etag if etag.startswith('"') else None


def download(
    requests: Iterable[pa.RecordBatch], pieces: Callable[..., Iterator[str]]
) -> Iterator[pa.RecordBatch]:
    """Download each request and yield record batches of request key, chunk index and text.

    Each request row holds a key followed by the arguments to ``pieces``, which yields the chunks.
    """
    for batch in requests:
        key_type = batch.schema.field(0).type
        rows, buffered_chars = [], 0
        for key, *args in zip(*batch.to_pydict().values()):
            for chunk_index, text in enumerate(pieces(*args)):
                rows.append((key, chunk_index, text))
                buffered_chars += len(text) + 1
                if buffered_chars >= CHARACTERS_PER_BATCH:
                    yield _to_record_batch(rows, key_type)
                    rows, buffered_chars = [], 0
        if rows:
            yield _to_record_batch(rows, key_type)


@contextmanager
def _open_url(url: str, headers: dict[str, str] | None = None) -> Iterator[BinaryIO]:
    try:
        with urlopen(
            Request(url, headers=headers or {}), timeout=TIMEOUT_SECONDS
        ) as response:
            yield response
    except (OSError, ValueError, HTTPException) as error:
        raise OSError(f"cannot read {url}: {error}") from error


def _require_complete_response(response: BinaryIO) -> None:
    """Raise if expected bytes are missing, since a dropped connection otherwise looks like EOF."""
    if getattr(response, "length", None):
        raise OSError(f"the last {response.length} bytes did not arrive")


def _to_record_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    schema = pa.schema({"key": key_type, "piece_no": pa.int64(), "text": pa.string()})
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)
