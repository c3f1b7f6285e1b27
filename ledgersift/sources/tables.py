"""Output tables with atomic commits, so readers never see a partial write.

Each write goes to a new numbered subfolder and is committed by creating a marker file. This needs no
atomic rename, so it also works on object stores. Nothing is deleted: a failed write leaves the
previous snapshot readable, and `Table.superseded` lists the paths a retention job may expire.
A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgersift.sources.folders import Folder, escape_glob
from ledgersift.sources.formats import read_files, write_files

# Tiered compaction: this many commits at one level are merged into one commit at the next level.
# This limits read amplification, and each row is rewritten only a logarithmic number of times.
COMPACT_EVERY = 8

_COMMIT_MARKER = "_PUBLISHED"
_SCHEMA_FILE = "_schema.json"


class Commit(NamedTuple):
    """A committed write. It supersedes all earlier commits numbered `since` or higher."""

    number: str
    since: str
    attempt: str
    mode: str
    file_format: str
    tag: str


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda rows, other: rows.unionByName(other), dfs)


class Table:
    """A folder of commits, read as a single table.

    `key` names the columns that upserts match on. It need not be unique: an upsert replaces all rows
    with a matching key. `day` names an optional day-number column to partition each commit by, which
    enables partition pruning. A `tag` identifies the input of a write, so that a retry can be skipped.
    """

    # Whether the data files use the exact currency code in each currency column name.
    exact_names = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        day: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.day = day

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit(*name.split("-", 5))
            for name in self.folder.subfolders_with(_COMMIT_MARKER)
        ]

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        active_commits: list[Commit] = []
        for commit in reversed(self.history()):
            if not active_commits or commit.number < active_commits[-1].since:
                active_commits.append(commit)
        return active_commits[::-1]

    def superseded(self) -> list[str]:
        """Return the commit paths that are no longer needed by new readers or by a retry of the latest change."""
        history = self.history()
        retained = (
            self.current()
            + [commit for commit in history if commit.mode in ("upsert", "append")][-1:]
        )
        return [self.location(commit) for commit in history if commit not in retained]

    def exists(self) -> bool:
        return bool(self.history())

    def has(self, tag: str) -> bool:
        return any(commit.tag == tag for commit in self.history())

    def location(self, commit: Commit) -> str:
        return f"{self.folder.path}/{'-'.join(commit)}"

    def replace(
        self, rows: DataFrame, tag: str = "all", file_format: str = "parquet"
    ) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, "replace", tag, file_format, replaced=self.current())

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append `rows` to an unkeyed table, skipping the write if `tag` is already committed."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends.")
        if not self.has(tag):
            self._write(rows, "append", tag)
        self._compact("append", "bundle")

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Upsert `rows` by key, skipping the write if `tag` is already committed.

        Uses merge-on-read: only the changed rows are written, and `read` merges them with earlier commits.
        """
        if not self.key:
            raise ValueError("An upsert needs a key.")
        if not self.has(tag):
            self._write(rows, "upsert", tag)
        self._compact("upsert", "level")

    def _compact(self, mode: str, compacted_prefix: str) -> None:
        for level in count(1):
            active_commits = self.current()
            level_commits = [commit for commit in active_commits if commit.mode == mode]
            if len(level_commits) < COMPACT_EVERY:
                return
            mode, to_compact = f"{compacted_prefix}{level}", [
                commit for commit in active_commits if commit >= level_commits[0]
            ]
            self._write(
                self._combine(to_compact), mode, "compacted", replaced=to_compact
            )

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current snapshot.

        `filter_fn` is applied before row versions are merged, to reduce the work of merging. If it
        keeps one version of a key, it must also keep all later versions.
        """
        commits = self.current()
        if not commits:
            raise FileNotFoundError(f"Nothing has been published at {self.folder.path}")
        return self._combine(commits, filter_fn)

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table with `lookup_df`, whose columns must be part of the key.

        If they include `day`, only the matching partitions are read. Spark broadcasts `lookup_df` if it is small.
        """
        keys_df, partition_filter = lookup_df.distinct(), lit(True)
        if self.day in keys_df.columns:
            partition_filter = col(self.day).isin(
                [day for (day,) in lookup_df.select(self.day).distinct().collect()]
            )
        return self.read(
            lambda rows: rows.filter(partition_filter).join(
                keys_df, keys_df.columns, "left_semi"
            )
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows committed with `tag`."""
        return self.read_writes(
            [commit for commit in self.history() if commit.tag == tag]
        )

    def read_writes(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits without merging row versions."""
        schema = self.schema_of(commits[-1])

        def read_commits(subset: Sequence[Commit]) -> DataFrame:
            patterns = [path for commit in subset for path in self._paths(commit)]
            return read_files(
                self.spark, patterns, commits[-1].file_format, schema, self.exact_names
            )

        # Partition discovery handles one root path at a time and moves the partition column last.
        return (
            _union_by_name(read_commits([commit]) for commit in commits).select(
                schema.names
            )
            if self.day
            else read_commits(commits)
        )

    def schema_of(self, commit: Commit) -> StructType:
        return StructType.fromJson(
            json.loads(
                Folder(self.spark, self.location(commit)).read_text(_SCHEMA_FILE)
            )
        )

    def _paths(self, commit: Commit) -> list[str]:
        return [escape_glob(self.location(commit))]

    def _combine(
        self,
        commits: Sequence[Commit],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if len(commits) == 1 or commits[-1].mode.startswith(("append", "bundle")):
            return filter_fn(self.read_writes(commits))
        if not self.key:
            raise ValueError(
                f"{self.folder.path} holds upserts; give its key to read it."
            )
        changes_df = filter_fn(
            _union_by_name(
                self.read_writes([c]).withColumn("_write", lit(c.number))
                for c in commits[1:]
            )
        )
        latest_version = F.max("_write").over(Window.partitionBy(*self.key))
        latest_df = changes_df.withColumn("_newest", latest_version).filter(
            "_write = _newest"
        )
        base_df = self.read_writes(commits[:1])
        unchanged_df = filter_fn(base_df).join(changes_df, self.key, "left_anti")
        return unchanged_df.select(base_df.columns).union(
            latest_df.select(base_df.columns)
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        tag: str,
        file_format: str = "parquet",
        replaced: Sequence[Commit] = (),
    ) -> None:
        with self._new_write(rows.schema, mode, tag, file_format, replaced) as target:
            if self.day:
                write_files(
                    rows.hint("rebalance", self.day),
                    target.path,
                    file_format,
                    partitionBy=self.day,
                )
            else:
                write_files(rows, target.path, file_format, self.exact_names)

    @contextmanager
    def _new_write(
        self,
        schema: StructType,
        mode: str,
        tag: str,
        file_format: str,
        replaced: Sequence[Commit],
    ) -> Iterator[Folder]:
        """Yield a new folder to write to, and commit it if the block succeeds."""
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"A tag may only hold letters, digits, '_', '.' and '-': {tag!r}"
            )
        number = f"{1 + max((int(commit.number) for commit in self.history()), default=0):08d}"
        since = replaced[0].since if replaced else number
        commit = Commit(number, since, uuid.uuid4().hex[:8], mode, file_format, tag)
        target = Folder(self.spark, self.location(commit))
        yield target
        target.write_text(_SCHEMA_FILE, schema.json())
        target.write_text(_COMMIT_MARKER, "")
