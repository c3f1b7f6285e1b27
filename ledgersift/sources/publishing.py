"""Publish versioned tables for downstream consumers, either at a fixed path or under a catalog name.

A new version is first written to a staging location, with each task committing its own files, and only then
exposed. Exposing is idempotent, so a run interrupted at any point is completed by the next one. Earlier
versions remain available for rollback until a retention job expires those listed by `superseded`.
"""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.sources.folders import Folder
from ledgersift.sources.formats import READ_OPTIONS, data_source_name, read_files
from ledgersift.sources.tables import Table, Commit

SUCCESS_MARKER = "_SUCCESS"
_READER_MARKER_PREFIX = "_read_by-"


class IncompleteTableError(RuntimeError):
    """Raised when the files at a path do not form one complete table version."""


class PublishedTable(Table, ABC):
    """An overwrite-only table. `read` returns the latest committed version, whether or not it is exposed."""

    def stage(
        self, df: DataFrame, tag: str = "all", file_format: str = "parquet"
    ) -> None:
        """Commit a new version, which stays invisible to external readers until `expose` is called."""
        self.exposed_version()
        super().replace(df, tag, file_format)

    def replace(
        self, df: DataFrame, tag: str = "all", file_format: str = "parquet"
    ) -> None:
        self.stage(df, tag, file_format)
        self.expose()

    def newest(self) -> Commit:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been published at {self.folder.path}")
        return self.history()[-1]

    def version(self, number: int) -> Commit:
        """Return the commit with this version number. Versions start at 1."""
        for commit in self.history():
            if int(commit.number) == number:
                return commit
        raise FileNotFoundError(f"{self.folder.path} has no version {number}.")

    def read_in_splits(self) -> DataFrame:
        """Like `read`, but assumes that no value or column name contains a line break.

        This lets Spark split CSV files across tasks by size and parse only the required columns.
        A compressed file is still read by a single task, just as it was written by one.
        """
        commit = self.newest()
        read_args = (self._paths(commit), commit.file_format, self.schema_of(commit))
        return read_files(self.spark, *read_args, self.exact_names, line_breaks=False)

    def superseded(self) -> list[str]:
        return [
            self.location(commit)
            for commit in self.history()[:-1]
            if not self._is_in_use(commit)
        ]

    def _is_in_use(self, commit: Commit) -> bool:
        return _version_id(commit) == self.exposed_version()

    @abstractmethod
    def exposed_version(self) -> str | None:
        """The version that outside readers get whole, if any. Fails if the place belongs to another writer."""

    @abstractmethod
    def expose(self, commit: Commit | None = None) -> None:
        """Make the given version, by default the latest, the only one visible to external readers."""


def _version_id(commit: Commit) -> str:
    return f"{commit.number}-{commit.attempt}"


def _file_prefix(version: str) -> str:
    return f"part-{version}-"


def _read_marker(folder: Folder) -> dict | None:
    if not folder.holds(SUCCESS_MARKER):
        return None
    content = folder.read_text(SUCCESS_MARKER)
    if not content.startswith('{"version"'):
        raise FileExistsError(f"{folder.path} holds the output of another writer.")
    return json.loads(content)


class ExportedTable(PublishedTable):
    """A table whose data files are stored directly at its path, so any CSV or Parquet reader can load them.

    The `_SUCCESS` marker is a JSON manifest of those files and exists exactly while they form one complete
    version. It is removed before the first file moves and restored by a single rename after the last. In
    between, the previous files are moved back under `_versions` and then the new ones are moved in, each
    group concurrently, so the path never mixes two versions. Unrelated files at the path are left untouched.

    On an object store, each move is a copy. `CatalogTable` does not move files.
    """

    exact_names = True

    def __init__(self, spark: SparkSession, path: str):
        self._front = Folder(spark, path)
        self.path = self._front.path
        super().__init__(spark, f"{self.path}/_versions")

    def exposed_version(self) -> str | None:
        marker = _read_marker(self._front)
        return marker and marker["version"]

    def expose(self, commit: Commit | None = None) -> None:
        commit = commit or self.newest()
        current_version = self.exposed_version()
        version = _version_id(commit)
        staging_folder = Folder(self.spark, self.location(commit))
        if current_version == version:
            return
        if current_version:
            self._front.move(
                SUCCESS_MARKER, staging_folder, f"_replaced-{uuid.uuid4().hex}.json"
            )
        existing_files = self._front.names("part-*")
        prefix = _file_prefix(version)

        def get_files(owner: Commit) -> list[str]:
            return [
                name
                for name in existing_files
                if name.startswith(_file_prefix(_version_id(owner)))
            ]

        for other in filter(get_files, set(self.history()) - {commit}):
            self._front.move_all(
                {name: name for name in get_files(other)},
                Folder(self.spark, self.location(other)),
            )
        # Files from a previously exposed version already have the prefix.
        new_names = {
            name: prefix + name.removeprefix(prefix).removeprefix("part-")
            for name in staging_folder.names("part-*")
        }
        staging_folder.move_all(new_names, self._front)
        marker = {
            "version": version,
            "format": data_source_name(commit.file_format),
            "files": sorted([*get_files(commit), *new_names.values()]),
            "schema": self.schema_of(commit).jsonValue(),
        }
        temp_marker_name = f"_marker-{uuid.uuid4().hex}.json"
        staging_folder.write_text(temp_marker_name, json.dumps(marker))
        staging_folder.move(temp_marker_name, self._front, SUCCESS_MARKER)

    def _is_in_use(self, commit: Commit) -> bool:
        """Return whether any of the commit's files are at the export path, since they must move back to its folder."""
        return bool(self._front.names(f"{_file_prefix(_version_id(commit))}*"))

    def _paths(self, commit: Commit) -> list[str]:
        exposed_paths = (
            [f"{self._front.as_pattern}/{_file_prefix(_version_id(commit))}*"]
            if self._is_in_use(commit)
            else []
        )
        return super()._paths(commit) + exposed_paths


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported table, or a copy of its files, using the schema stored in its marker.

    Raises unless the marker and all the files it lists are present. Evaluation also fails if the table is
    replaced mid-read, since file names are unique to each version.
    """
    folder = Folder(spark, path)
    marker = _read_marker(folder)
    if not marker:
        raise IncompleteTableError(
            f"{path} has no {SUCCESS_MARKER}: it is being replaced, or a run stopped halfway."
        )
    pattern = f"{_file_prefix(marker['version'])}*"
    if sorted(folder.names(pattern)) != marker["files"]:
        raise IncompleteTableError(
            f"The files at {path} are not those that its {SUCCESS_MARKER} lists."
        )
    schema = StructType.fromJson(marker["schema"])
    return read_files(
        spark, [f"{folder.as_pattern}/{pattern}"], marker["format"], schema, exact=True
    )


def validate_table_name(name: str) -> str:
    """Check that a table name, optionally database-qualified, is safe to interpolate into SQL, and return it."""
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(
            f"A table's name may only hold letters, digits and '_': {name!r}"
        )
    return name


class CatalogTable(PublishedTable):
    """A table published in the catalog as `name`, optionally database-qualified. Its files are never moved or rewritten.

    Each version is an external table under `path`, and `name` is a view over one of them. Altering the view
    switches location, format and schema atomically; the schema changes whenever a ledger gains a currency.
    Queries started before the switch keep reading their version.
    Catalogs are case-insensitive, so a currency `usd` alongside `USD` keeps the alias `usd_2`.
    """

    subfolder = "_catalog"

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.name = validate_table_name(name)
        super().__init__(spark, f"{Folder(spark, path).qualified}/{self.subfolder}")

    def _table_name(self, commit: Commit) -> str:
        return f"{self.name}_v{_version_id(commit).replace('-', '_')}"

    def _view_text(self, view: str) -> str | None:
        if not self.spark.catalog.tableExists(view):
            return None
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {view}").collect()
        }
        return details.get("View Text", "")

    def keep_for(self, view: str) -> None:
        """Register a dependent view, so that versions it references are never listed as superseded."""
        if not self.folder.holds(_READER_MARKER_PREFIX + validate_table_name(view)):
            self.folder.write_text(_READER_MARKER_PREFIX + view, "")

    def _is_in_use(self, commit: Commit) -> bool:
        dependent_views = [
            validate_table_name(name.removeprefix(_READER_MARKER_PREFIX))
            for name in self.folder.names(f"{_READER_MARKER_PREFIX}*")
        ]
        suffix = self._table_name(commit).removeprefix(self.name)
        return super()._is_in_use(commit) or any(
            suffix in (self._view_text(view) or "") for view in dependent_views
        )

    def exposed_version(self) -> str | None:
        if (query := self._view_text(self.name)) is None:
            return None
        match = re.fullmatch(r"SELECT .+ FROM \S+_v(\d{8})_(\w{8})", query, re.DOTALL)
        if not match:
            raise FileExistsError(
                f"The name {self.name} belongs to another writer's table or view."
            )
        return "-".join(match.groups())

    def expose(self, commit: Commit | None = None) -> None:
        command = "ALTER" if self.exposed_version() else "CREATE"
        self.spark.sql(f"{command} VIEW {self.name} AS {self.query_of(commit)}")

    def query_of(self, commit: Commit | None = None) -> str:
        """Register the given version, by default the latest, in the catalog and return SQL that reads it."""
        commit = commit or self.newest()
        return self._register(commit, self._table_name(commit))

    def _register(self, commit: Commit, table_name: str) -> str:
        if not self.spark.catalog.tableExists(table_name):
            table_args = (
                self.location(commit),
                data_source_name(commit.file_format),
                self.schema_of(commit),
            )
            self.spark.catalog.createTable(
                table_name, *table_args, **READ_OPTIONS[commit.file_format]
            )
        return f"SELECT * FROM {table_name}"

    def unregister(self) -> None:
        """Drop the view and its version tables from the catalog. Files are kept, and `expose` recreates the view."""
        if self.exposed_version():
            self.spark.sql(f"DROP VIEW {self.name}")
        for commit in self.history():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table_name(commit)}")


def get_published_table(
    spark: SparkSession, path: str, name: str | None = None
) -> PublishedTable:
    """Return the table at `path`: a `CatalogTable` if `name` is given, otherwise an `ExportedTable`."""
    return CatalogTable(spark, path, name) if name else ExportedTable(spark, path)
