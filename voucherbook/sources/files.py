"""File system helpers that complement Spark's readers and writers on any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, identified by a path or URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._entry(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        return [status.getPath().getName() for status in self._starting_with(prefix)]

    def last_name(self, prefix: str) -> str | None:
        """Return the last of :meth:`names`, if any, without fetching the others from the JVM."""
        statuses = self._starting_with(prefix)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.address}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_subfolder(prefix)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self._new_subfolder(prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _starting_with(self, prefix: str):
        escaped_prefix = re.sub(r"([][{}*?\\])", r"\\\1", f"{self.address}/{prefix}")
        return self._files.globStatus(self._hadoop.Path(f"{escaped_prefix}*")) or []

    def _new_subfolder(self, prefix: str):
        subdir = self._files.makeQualified(self._entry(f"{prefix}-{uuid4().hex}"))
        self._files.mkdirs(subdir)
        return subdir

    def _entry(self, name: str):
        return self._hadoop.Path(self._path, name)
