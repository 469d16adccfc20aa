"""Small-file operations on any file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def open_task_filesystem(uri: str) -> fs.FileSystem:
    """Open a PyArrow file system rooted at a ``Folder.uri()``, for tasks that use formats Spark doesn't support."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return fs.SubTreeFileSystem(path, filesystem)


def get_file_version(spark: SparkSession, uri: str) -> str:
    """Return a version string made of the file's URI, size and modification time."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return f"{uri} {status.getLen()} {status.getModificationTime()}"


class Folder:
    """A path on a Hadoop-compatible file system, which is resolved from the path itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree, or 0 if the path doesn't exist."""
        entries = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(entry.getPath()).getLength() for entry in entries
        )

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        return sorted(entry.getPath().getName() for entry in self._glob(pattern))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` rather than overwriting the target."""
        source = self._child(name)
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(
                f"{source.toString()} can't be moved to {target.toString()}"
            )

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _child(self, name: str):
        return self._as_path(self._path, name)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
