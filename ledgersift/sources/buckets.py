"""Parquet directories bucketed by a key, so that aggregations and joins on that key avoid a shuffle.

Spark only writes and recognises buckets through its catalog. This module registers randomly named external
tables for the duration of one call, so they neither collide nor accumulate, and dropping them keeps the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from ledgersift import settings
from ledgersift.scaling.hot_keys import HotKeys, row_hash_expr
from ledgersift.sources.folders import Folder, escape_glob
from ledgersift.sources.formats import TASK_COMMIT_OPTIONS

# Spark's default limit.
MAX_BUCKETS = 100_000
# Each task writes two files. Unless it is allowed more open writers than that, Spark sorts its rows by
# partition and bucket, hashing two keys on every comparison.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@contextmanager
def _temporary_table(
    spark: SparkSession, schema: StructType, layout: str, location: str
) -> Iterator[str]:
    table_name = f"ledgersift_buckets_{uuid.uuid4().hex}"
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {layout} LOCATION '{escaped_location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, path: str, hot_keys: HotKeys, buckets: int) -> None:
    """Write non-hot rows as one file per bucket, and the rows of `hot_keys` to a separate partition.

    Takes one scan and one shuffle. Hot rows are distributed evenly across all tasks, and their key moves to
    a separate column, so that each task writes them as one file instead of one per bucket. Files are sorted by key.
    """
    spark, (key,) = df.sparkSession, hot_keys.keys
    is_hot, key_col = col("is_hot"), col(key)
    shuffle_key = when(
        hot_keys.is_hot, expr(row_hash_expr(df)).cast(df.schema[key].dataType)
    ).otherwise(key_col)
    sorted_df = (
        df.repartition(buckets, shuffle_key)
        .sortWithinPartitions(key_col)
        .withColumn("is_hot", hot_keys.is_hot)
    )
    output_df = sorted_df.withColumns(
        {key: when(~is_hot, key_col), "hot_key": when(is_hot, key_col)}
    )
    options = ", ".join(
        f"'{option}' = '{value}'" for option, value in TASK_COMMIT_OPTIONS.items()
    )
    layout = f"OPTIONS ({options}) PARTITIONED BY (is_hot) CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    # Use insertInto, since saveAsTable would interpret brackets in the path as a glob pattern.
    with _temporary_table(
        spark, output_df.schema, layout, Folder(spark, path).qualified
    ) as table_name:
        with settings.with_default_conf(
            spark, _CONCURRENT_WRITER_CONF
        ), settings.with_small_splits(spark):
            output_df.select(*df.columns, "hot_key", "is_hot").write.insertInto(
                table_name
            )


def _build_glob_pattern(
    spark: SparkSession, root: str, subfolders: Sequence[str], partition: str
) -> str | None:
    """Return a glob matching `partition` in all given subfolders, or None if none of them contains it."""
    folder = Folder(spark, root)
    existing = [name for name in subfolders if folder.holds(f"{name}/{partition}")]
    return (
        f"{escape_glob(folder.qualified)}/{{{','.join(existing)}}}/{partition}"
        if existing
        else None
    )


def read_buckets(
    spark: SparkSession,
    root: str,
    subfolders: Sequence[str],
    schema: StructType,
    key: str,
    buckets: int,
) -> DataFrame:
    """Read the non-hot rows in the given subfolders of `root` as a table bucketed by `key`.

    Uses a single scan regardless of the number of subfolders: each task reads its bucket's file from all of them.
    """
    pattern = _build_glob_pattern(spark, root, subfolders, "is_hot=false")
    if not pattern:
        return spark.createDataFrame([], schema)
    with _temporary_table(
        spark, schema, f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS", pattern
    ) as table_name:
        return spark.table(table_name).select("*")


def read_hot_rows(
    spark: SparkSession,
    root: str,
    subfolders: Sequence[str],
    schema: StructType,
    key: str,
) -> DataFrame | None:
    """Read the hot-key rows in the given subfolders of `root`, split by size. Return None if there are none."""
    pattern = _build_glob_pattern(spark, root, subfolders, "is_hot=true")
    if not pattern:
        return None
    file_schema = StructType(list(schema)).add("hot_key", schema[key].dataType)
    return (
        spark.read.schema(file_schema)
        .parquet(pattern)
        .withColumn(key, col("hot_key"))
        .drop("hot_key")
    )
