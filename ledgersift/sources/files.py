"""Readers for ledgers, alerts and exchange rates, and writers for feature tables.

An input is a file or a directory of files, either Parquet or CSV with a header. Columns are resolved by
name, in any order, and extra columns are ignored. A ledger may be partitioned by day, as
`txn_date=<day>`; partitions outside the requested range are then pruned without being listed or opened.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgersift import schemas, settings
from ledgersift.functions import fields
from ledgersift.functions.formulas import replace_columns
from ledgersift.sources.folders import Folder, escape_glob
from ledgersift.sources.headed_csv import read_by_layout
from ledgersift.sources.publishing import (
    ExportedTable,
    PublishedTable,
    get_published_table,
    read_exported,
)

_SPLIT_BYTES = 128 * 1024 * 1024
_COLUMN_PARSERS = {
    "string": "CAST({} AS STRING)".format,
    "int": fields.day_number,
    "double": fields.optional_number,
}
# Constraint propagation takes time quadratic in the number of columns. Feature tables do not benefit from it,
# since null accounts are filtered out before every join.
_WIDE_TABLE_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or else the first data file under it, has a `.parquet` extension."""
    folder = Folder(spark, path)
    if folder.path.endswith(".parquet"):
        return True
    return folder.exists() and (folder.first_data_file() or "").endswith(".parquet")


def _read_input(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    subfolders: Sequence[str] = (),
) -> DataFrame:
    folder = Folder(spark, path)
    paths = [escape_glob(f"{folder.path}/{name}") for name in subfolders] or [
        folder.path
    ]
    options = (
        {"basePath": folder.path} if folder.exists() and not folder.is_file() else {}
    )
    if is_parquet(spark, path):
        dfs = [spark.read.options(**options).parquet(*paths)]
    else:
        dfs = read_by_layout(spark, paths, key_column=next(iter(columns)), **options)
    return reduce(
        lambda acc, df: acc.union(df),
        (_cast_to_schema(raw_df, path, columns) for raw_df in dfs),
    )


def _cast_to_schema(
    raw_df: DataFrame, path: str, columns: Mapping[str, str]
) -> DataFrame:
    missing = [name for name in columns if name not in raw_df.columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    # Skip day columns that are already integers, to preserve predicate pushdown.
    int_columns = {
        name for name, dtype in raw_df.dtypes if dtype == "int" == columns.get(name)
    }
    cast_exprs = {
        name: _COLUMN_PARSERS[dtype](name)
        for name, dtype in columns.items()
        if name not in int_columns
    }
    return replace_columns(raw_df.select(*columns), cast_exprs)


def _list_day_partitions(spark: SparkSession, path: str) -> dict[str, int | None]:
    """Map each `txn_date` partition directory to its day, or to None for the null partition and non-integer values."""
    names = Folder(spark, path).names("txn_date=*")
    return {
        name: (
            int(match[1])
            if (match := re.fullmatch("txn_date=(-?[0-9]+)", name))
            else None
        )
        for name in names
    }


def read_transactions(
    spark: SparkSession, path: str, since: int | None = None, until: int | None = None
) -> DataFrame:
    """Read the eight ledger columns, optionally limited to the days from `since` to `until`, inclusive.

    An unparseable day or amount fails at evaluation time. Rows with a null day are included in every range,
    so that a date filter never hides them from validation.
    """
    first_day = -math.inf if since is None else since
    last_day = math.inf if until is None else until
    partitions = {} if since is until is None else _list_day_partitions(spark, path)
    selected_partitions = [
        name
        for name, day in partitions.items()
        if day is None or first_day <= day <= last_day
    ]
    if partitions and not selected_partitions:
        return spark.createDataFrame([], schemas.to_ddl(schemas.TRANSFERS))
    df = _read_input(spark, path, schemas.TRANSFERS, selected_partitions)
    day = col("txn_date")
    if since is not None:
        df = df.filter((day >= since) | day.isNull())
    return df if until is None else df.filter((day <= until) | day.isNull())


def read_recent_transactions(
    spark: SparkSession, path: str, days: int, as_of: int | None = None
) -> DataFrame:
    """Read the last `days` days up to `as_of`, which defaults to the latest day, taken from the partitions if any."""
    if as_of is None:
        as_of = max(
            set(_list_day_partitions(spark, path).values()) - {None}, default=None
        )
    if as_of is None:
        as_of = read_transactions(spark, path).agg(F.max("txn_date")).first()[0] or 0
    return read_transactions(spark, path, as_of - days + 1, as_of)


def write_ledger_by_day(transactions: DataFrame, path: str) -> None:
    """Write a ledger to a new `path` as Parquet, partitioned by day. Spark splits large days into several files."""
    df = transactions.select(*schemas.TRANSFERS)
    # An empty partitioned write would produce no files, so readers could not infer the schema.
    partition_column = None if df.isEmpty() else "txn_date"
    with settings.with_small_splits(df.sparkSession):
        # Use zstd: the default codec only compresses repeats, and few account keys repeat within a day.
        df.hint("rebalance", "txn_date").write.parquet(
            path, partitionBy=partition_column, compression="zstd"
        )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read alerts as `acct` and the integer day number `event_date`."""
    return _read_input(spark, path, schemas.ALERTS)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange rates as `currency_type` and its `rate` in base-currency units."""
    return _read_input(spark, path, schemas.RATES)


def read_features(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of the feature table at `path`, whether published by this library or another writer.

    For a versioned table, reads the exposed version, or the latest if none is exposed.
    """
    export = ExportedTable(spark, path)
    if not export.exists():
        return _read_input(spark, path, columns)
    return _cast_to_schema(
        read_exported(spark, path) if export.exposed_version() else export.read(),
        path,
        columns,
    )


def read_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or stream a single file.

    Each micro-batch reads at most `files_per_batch` files, or by default one input split per shuffle
    partition, so that a backlog is processed in batches of bounded size.
    """
    folder = Folder(spark, path)
    # The file source requires a directory or a glob; appending braces turns a single file's path into a glob.
    source = f"{folder.as_pattern}{{}}" if folder.is_file() else folder.path
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": _SPLIT_BYTES * settings.shuffle_partitions(spark)
        }
    # By default Spark would ignore a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", **rate_limit)
    return reader.schema(schemas.to_ddl(columns)).parquet(source)


def with_wide_table_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that disables constraint propagation, which slows query planning for wide tables."""
    return settings.with_default_conf(spark, _WIDE_TABLE_CONF)


def stage_features(
    features: DataFrame, table: PublishedTable, file_format: str, tag: str
) -> None:
    """Commit a new version of a feature table without exposing it."""
    with with_wide_table_conf(features.sparkSession), settings.with_small_splits(
        features.sparkSession
    ):
        table.stage(features, tag, file_format)


def _write_features(
    features: DataFrame,
    keys: list[str],
    path: str,
    file_format: str,
    tag: str,
    name: str | None,
) -> PublishedTable:
    if features.columns[: len(keys)] != keys:
        raise MissingColumnsError(
            f"This feature table must start with {', '.join(keys)}"
        )
    table = get_published_table(features.sparkSession, path, name)
    stage_features(features, table, file_format, tag)
    table.expose()
    return table


def write_account_features(
    features: DataFrame,
    path: str,
    file_format: str = "csv",
    tag: str = "all",
    name: str | None = None,
) -> PublishedTable:
    """Publish a table with one row per account at `path`, or in the catalog as `name`, replacing earlier output."""
    return _write_features(features, ["acct"], path, file_format, tag, name)


def write_daily_features(
    features: DataFrame,
    path: str,
    file_format: str = "csv",
    tag: str = "all",
    name: str | None = None,
) -> PublishedTable:
    """Publish a table with one row per account and day, in the same way as `write_account_features`."""
    return _write_features(features, ["acct", "txn_date"], path, file_format, tag, name)
