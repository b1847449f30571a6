"""Folder operations on any Hadoop-compatible file system: HDFS, object store or mounted disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from starforge.errors import ConflictingWriteError


def generate_unique_name() -> str:
    """Return a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Folder:
    """Hadoop FileSystem wrapper for listings and small control files. Not used for table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._files.makeQualified(self._child("")).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.has(""):
            return []
        entries = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(""))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def is_empty_folder(self) -> bool:
        """Return whether the folder exists and has no entries, including hidden ones."""
        return self.has("") and not len(self._files.listStatus(self._child("")))

    def move_to(self, path: str) -> None:
        """Move this folder to ``path``, which must not exist yet."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(""), target
        ):
            raise ConflictingWriteError(f"cannot move {self.path} to {path}")

    def read_text(self, name: str) -> str:
        """Read a control file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a control file, raising if it already exists."""
        temp_path = self._child(f".{name}.{generate_unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise ConflictingWriteError(
                f"{self.path}/{name} was written by another run"
            )

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its URI."""
        subfolder = self._make_unique(prefix)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()

    @contextmanager
    def subfolder_for_a_while(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder, yield its URI, and delete it when the context exits."""
        subfolder = self._make_unique(prefix)
        try:
            yield subfolder.toString()
        finally:
            self._files.delete(subfolder, True)

    def _make_unique(self, prefix: str):
        subfolder = self._files.makeQualified(
            self._child(f"{prefix}-{generate_unique_name()}")
        )
        self._files.mkdirs(subfolder)
        return subfolder

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
