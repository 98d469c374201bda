"""File operations used by sinks, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern`` in sorted order."""
        return sorted(self.glob_backwards(pattern))

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over matching paths in reverse name order, fetching each lazily from the JVM."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return (status.getPath().toString() for status in reversed(statuses))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising an error rather than overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
