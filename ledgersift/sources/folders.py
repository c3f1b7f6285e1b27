"""A thin wrapper around the Hadoop FileSystem API for the file operations that the jobs need."""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from ledgersift import settings


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A path on any file system that Spark can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def as_pattern(self) -> str:
        """The path with glob characters escaped, so that a pattern can be appended to it."""
        return escape_glob(self.path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._location, name))

    def subfolders_with(self, file_name: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct subfolders that match `pattern` and contain `file_name`."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{self.as_pattern}/{pattern}/{file_name}")
        )
        return sorted(
            status.getPath().getParent().getName() for status in statuses or ()
        )

    def first_data_file(self) -> str | None:
        """Return the name of the first non-hidden file found at or below the path, or None."""
        listing = self._files.listFiles(self._location, True)
        while listing.hasNext():
            file = listing.next().getPath()
            if not any(
                part.getName().startswith(("_", "."))
                for part in (file, file.getParent())
            ):
                return file.getName()
        return None

    def names(self, pattern: str) -> list[str]:
        """List the names of the folder's direct children that match a glob pattern."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{self.as_pattern}/{pattern}")
        )
        return [status.getPath().getName() for status in statuses or ()]

    def move(self, name: str, target: Folder, new_name: str) -> None:
        destination = self._hadoop_path(target._location, new_name)
        if not self._files.rename(self._hadoop_path(self._location, name), destination):
            raise OSError(
                f"Could not move {self.path}/{name} to {target.path}/{new_name}."
            )

    def move_all(self, new_names: Mapping[str, str], target: Folder) -> None:
        """Move files concurrently, since each move is I/O-bound. A failure cancels the pending moves."""
        self._files.mkdirs(target._location)
        with ThreadPoolExecutor(settings.file_threads(self.spark)) as pool:
            list(
                pool.map(
                    lambda name: self.move(name, target, new_names[name]), new_names
                )
            )

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Replace `old_suffix` with `new_suffix` in the names of the files directly in the folder."""
        self.move_all(
            {
                name: name.removesuffix(old_suffix) + new_suffix
                for name in self.names(f"*{old_suffix}")
            },
            self,
        )

    def write_text(self, file_name: str, text: str) -> None:
        stream = self._files.create(self._hadoop_path(self._location, file_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, file_name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._location, file_name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
