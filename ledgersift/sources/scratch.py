"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, protects it against executor loss, and gives the optimizer
accurate size statistics. The library only ever deletes the randomly named folders that it creates here.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources.folders import Folder

_SCOPED_FOLDERS: ContextVar[list[ScratchFolder]] = ContextVar("scratch_folders")
_WIDE_TABLE_THRESHOLD = 32


def parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet writer options tuned to the number of columns.

    By default each column's dictionary can grow to a megabyte, so writing a wide row causes a CPU cache
    miss on every sum and ratio column. Small dictionaries are still enough to encode counts and flags.
    """
    return (
        {"parquet.dictionary.page.size": "8192"}
        if len(rows.columns) > _WIDE_TABLE_THRESHOLD
        else {}
    )


def shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersift-"))
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A new, empty folder that is deleted on `discard` or when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{shared_root(spark)}/ledgersift-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        _SCOPED_FOLDERS.get([]).append(self)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch folders that this thread created within the block.

    Many results are backed by scratch files, which otherwise remain until the application exits. Write
    those results out inside the block, since they cannot be evaluated afterwards.
    """
    created_folders: list[ScratchFolder] = []
    token = _SCOPED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            folder.discard()


@dataclass
class MaterializedFrame:
    """A DataFrame materialized to a scratch folder."""

    rows: DataFrame
    folder: ScratchFolder

    # An Observation could count during the write, but on Spark 4.1 using one leaves the session
    # unserializable, which breaks MLlib classifiers that the caller fits afterwards.
    @cached_property
    def count(self) -> int:
        return self.rows.count()

    def has(self, condition: str) -> bool:
        return not self.rows.filter(condition).isEmpty()

    def discard(self) -> None:
        """Delete the backing files. Nothing derived from `rows` can be evaluated afterwards."""
        self.folder.discard()


def save(rows: DataFrame, **options: str) -> MaterializedFrame:
    """Materialize `rows` to a scratch folder, passing any `options` to the Parquet writer."""
    spark = rows.sparkSession
    folder = ScratchFolder(spark)
    path = f"{folder.path}/rows"
    rows.write.options(**(parquet_options(rows) | options)).parquet(path)
    return MaterializedFrame(spark.read.schema(rows.schema).parquet(path), folder)


def advance(state: MaterializedFrame, rows: DataFrame) -> MaterializedFrame:
    """Materialize the next state of an iteration, then discard the previous state."""
    next_state = save(rows)
    state.discard()
    return next_state
