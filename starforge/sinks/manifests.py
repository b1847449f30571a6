"""Versioned JSON manifests that record the current data folders under a root path.

Creating the next manifest commits a write atomically, so readers never see a partial write. Each
root supports only one writer at a time.
"""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from starforge.sinks.folders import Folder


class Manifest(NamedTuple):
    """A snapshot of a root. Version 0, with empty content, means nothing has been committed."""

    version: int
    content: dict[str, Any]


class ManifestLog:
    """The append-only log of manifests for one root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = Folder(spark, f"{root}/_manifests")
        self._seen = Manifest(0, {})

    def latest(self) -> Manifest:
        """Return the latest manifest, listing the folder only if the cache is empty or stale."""
        if self._seen.version == 0 or self._folder.has(
            _file_name(self._seen.version + 1)
        ):
            for name in self._folder.names()[-1:]:
                content = json.loads(self._folder.read_text(name))
                self._seen = Manifest(int(name.removesuffix(".json")), content)
        return self._seen

    def commit(self, base: Manifest, content: dict[str, Any]) -> None:
        """Commit ``content`` as the version after ``base``, raising if that version exists."""
        self._folder.create_text(
            _file_name(base.version + 1), json.dumps(content, indent=1)
        )
        self._seen = Manifest(base.version + 1, content)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
