"""Tuning parameters read from the session config. They affect query plans, never results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.ledgersift.hotKeyRows"
BROADCAST_ROWS = "spark.ledgersift.broadcastRows"
TILE_ROWS = "spark.ledgersift.tileRows"
TASK_ROWS = "spark.ledgersift.taskRows"
FILE_THREADS = "spark.ledgersift.fileThreads"
QUERY_OUTPUT = "spark.ledgersift.queryOutput"


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the previous ones on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply `values` for config keys that are not already set on the session."""
    return overridden(
        spark,
        {
            key: value
            for key, value in values.items()
            if spark.conf.get(key, None) is None
        },
    )


def with_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to input splits small enough for a task to shuffle without spilling.

    A default split of 128 MB may hold six million transfers, whose legs take well over a gigabyte in memory.
    """
    return with_default_conf(spark, {"spark.sql.files.maxPartitionBytes": "32m"})


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallel_tasks(spark: SparkSession) -> int:
    """Return the number of shuffle tasks that can run concurrently."""
    return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for `row_count` rows, rounded up to a multiple of the parallelism, or 1 if one suffices."""
    required_tasks = math.ceil(row_count / task_rows(spark))
    parallelism = parallel_tasks(spark)
    return (
        parallelism * math.ceil(required_tasks / parallelism)
        if required_tasks > 1
        else 1
    )


def hot_key_rows(spark: SparkSession, adaptive_threshold: int = 0) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(max(50_000, adaptive_threshold))))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_ROWS, "500000"))


def tile_rows(spark: SparkSession) -> int:
    """Return the number of rows per side in one tile of a many-to-many join."""
    return int(spark.conf.get(TILE_ROWS, "2048"))


def file_threads(spark: SparkSession) -> int:
    """Return the number of files moved concurrently when a table is published to a fixed path."""
    return int(spark.conf.get(FILE_THREADS, "64"))
