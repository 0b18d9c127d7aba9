"""Hadoop file system operations that Spark's reader and writer do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._parse(self.path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return self._at(f"{self.path}/{name}")

    def _at(self, path: str) -> "Folder":
        """Return a `Folder` for another path on the same file system."""
        folder = copy(self)
        folder.path, folder._path, folder._made_here = path, self._parse(path), False
        return folder

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not use Hadoop's default file system."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of the direct children that match a glob pattern."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return [status.getPath().getName() for status in matches]

    @contextmanager
    def staged(self) -> Iterator[str]:
        """Yield a hidden staging path and rename it to this directory once the write succeeds.

        This makes the write atomic for readers. An existing directory is never overwritten.
        """
        if self.exists():
            raise FileExistsError(self.path)
        parent = self._fs.makeQualified(self._path).getParent().toString()
        staging_dir = self._at(f"{parent.rstrip('/')}/_draft-{uuid4().hex}")
        try:
            yield staging_dir.path
            if self.exists() or not self._fs.rename(staging_dir._path, self._path):
                raise OSError(
                    f"could not publish {self.path}; is another job writing it?"
                )
            self._made_here = True
        finally:
            self._fs.delete(staging_dir._path, True)

    def discard(self) -> None:
        """Delete the directory. Only allowed if this instance created it with `staged`."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._path, True)
