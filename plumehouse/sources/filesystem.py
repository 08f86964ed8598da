"""File operations that DataFrame readers and writers lack, for any file system that Spark can access.

This module can only delete the temporary directories that it allocates itself.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_CALLS = 16


class FileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def url(self) -> str:
        """Return the normalized, fully qualified URL of `root`."""
        return self._store.makeQualified(self._path(self._root)).toString()

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total bytes of a path, excluding top-level markers and logs (`_*`)."""
        if not self.exists(path):
            return 0, 0
        total, *hidden = (
            self._store.getContentSummary(self._path(p))
            for p in (path, *self.glob(f"{path}/_*"))
        )
        file_count = total.getFileCount() - sum(
            summary.getFileCount() for summary in hidden
        )
        return file_count, total.getLength() - sum(
            summary.getLength() for summary in hidden
        )

    def for_each(
        self, func: Callable[[str], Result], paths: Iterable[str]
    ) -> list[Result]:
        """Apply `func` to each path and return the results. Calls run concurrently because they are I/O-bound."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            return list(pool.map(func, paths))

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path(pattern)) or []
        ]

    def any_file(self, folder: str, suffix: str) -> str | None:
        """Return any path in `folder` that ends with `suffix`, or None if there is no match."""
        paths = (
            status.getPath().toString()
            for status in self._store.listStatus(self._path(folder))
        )
        return next((path for path in paths if path.endswith(suffix)), None)

    def move_files(self, sources_by_target: Mapping[str, str]) -> None:
        """Move each file to its target path, creating parent directories. Existing files are never overwritten."""

        def move(target: str) -> None:
            source = sources_by_target[target]
            destination = self._path(target)
            self._store.mkdirs(destination.getParent())
            if self._store.exists(destination) or not self._store.rename(
                self._path(source), destination
            ):
                raise OSError(f"could not move {source} to {target}")

        self.for_each(move, sources_by_target)

    @contextmanager
    def own_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory path under `root` and delete it when the context exits."""
        temp_dir = f"{self._root}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._store.delete(self._path(temp_dir), True)

    def own_folder_until_exit(self, prefix: str) -> str:
        """Create a unique temporary directory under `root` that is deleted when the application exits."""
        temp_dir = f"{self._root}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._store.deleteOnExit(self._path(temp_dir))
        return temp_dir
