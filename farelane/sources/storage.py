"""Small-file operations on the file system that the session's Hadoop configuration resolves for a path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import SparkSession


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system for `path` and the path within it, for use in Python tasks."""
    scheme, separator, remainder = path.partition("://")
    if not separator or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), remainder or path.removeprefix("file:")
    host, _, relative_path = remainder.partition("/")
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return fs, f"{root.rstrip('/')}/{relative_path}"


@contextmanager
def drafted_file(path: str, drafts: str) -> Iterator[pyarrow.NativeFile]:
    """Write a temporary file in the `drafts` directory and move it to `path` on success. For use in tasks."""
    fs, temp_path = resolve_filesystem(f"{drafts}/{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    fs.move(temp_path, resolve_filesystem(path)[1])


class Storage:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted, non-hidden names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder) or not (
            paths := self._paths_of(self._files.listStatus(self._path(folder)))
        ):
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        separator = f",{paths[0].toString().rpartition('/')[0]}/"
        entries = f",{self._as_text(paths)[1:-1]}".split(separator)[1:]
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def require_empty(self, folder: str) -> None:
        """Raise `FileExistsError` if the directory contains any non-hidden entries."""
        if self.names(folder):
            raise FileExistsError(f"{folder} is not empty")

    def size(self, file: str) -> int:
        return self._files.getFileStatus(self._path(file)).getLen()

    def is_parquet_file(self, path: str) -> bool:
        """Return whether `path` is a file that starts with the Parquet magic bytes, regardless of its extension."""
        if not self._files.isFile(self._path(path)):
            return False
        stream = self._files.open(self._path(path))
        try:
            return stream.readNBytes(4) == b"PAR1"
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def remove_file(self, file: str) -> None:
        """Delete a file created by this run."""
        self._files.delete(self._path(file), False)

    def remove_emptied(self, folder: str) -> None:
        """Delete a directory created by this run if it no longer contains any data."""
        if not self._files.getContentSummary(self._path(folder)).getLength():
            self._files.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def scratch_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(path))
        self._files.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a new scratch directory that is deleted when the context exits."""
        path = self.scratch_folder(parent, prefix)
        try:
            yield path
        finally:
            self._files.delete(self._path(path), True)
            self._files.cancelDeleteOnExit(self._path(path))
