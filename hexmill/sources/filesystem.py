"""Lightweight metadata operations on any file system Spark supports (local, HDFS, S3, ...)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def last_match(self, directory: str, pattern: str) -> str | None:
        """Return the name of the last glob match under ``directory`` in sorted order, or None."""
        matches = self._files.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, directory: str) -> list[str]:
        """List sorted names, excluding marker and hidden files. A missing directory returns []."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a staging path and renaming it."""
        staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(staging_path, path)

    def publish_folders(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Idempotently publish the directories written by ``write_fn`` under ``path``.

        Files are moved from the staging directory only after it is marked complete. Published
        files are therefore final, and a retry moves only the remaining ones.
        """
        success_marker = f"{path}/.whole"
        if not self.exists(success_marker):
            staging_name = f".draft-{uuid.uuid4().hex}"
            write_fn(f"{path}/{staging_name}")
            self.publish_text(success_marker, staging_name)
        staging_dir = f"{path}/{self.read_text(success_marker)}"
        for subdir in self.names(staging_dir):
            source = f"{staging_dir}/{subdir}"
            target = f"{path}/{subdir}"
            for name in set(self.names(source)) - set(self.names(target)):
                self.rename(f"{source}/{name}", f"{target}/{name}")

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not exist."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.exists(destination.getParent()):
            self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def delete(self, path: str) -> None:
        """Recursively delete a path. Use only on paths the caller created during this run."""
        self._files.delete(self._path(path), True)
