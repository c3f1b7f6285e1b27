"""File formats and options for writing and reading the library's own tables.

Files name every currency column by its exact code, even where two codes differ only in case. Spark sessions
are case-insensitive by default, so these columns are read back under the aliases used in query plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ledgersift import settings
from ledgersift.functions.currency_columns import exact_names
from ledgersift.sources.scratch import parquet_options, save

# By default, output files are renamed sequentially at job commit. Algorithm version 2 moves them at task commit
# instead, which is safe because readers ignore a directory until it is marked as complete. An object store
# committer configured on the cluster takes precedence.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Same content as `csv`, in gzip files that Spark, DuckDB, pandas and Arrow decompress transparently.
GZIP_CSV = "csv.gz"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    GZIP_CSV: _CSV_OPTIONS | _GZIP_OPTIONS,
    "parquet": {},
}
# A null sentinel that never occurs in the data keeps a quoted empty key distinct from a null one.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\x01null\x01"}
READ_OPTIONS = {"csv": _CSV_READ_OPTIONS, GZIP_CSV: _CSV_READ_OPTIONS, "parquet": {}}


def data_source_name(file_format: str) -> str:
    """Return the Spark data source name for a format. Spark infers compression from the file extension."""
    return file_format.partition(".")[0]


def write_files(
    df: DataFrame, path: str, file_format: str, exact: bool = False, **options: str
) -> None:
    """Write to a new directory, using case-sensitive column names if `exact` is set and their aliases otherwise."""
    session_conf = {}
    if file_format == "parquet":
        options = parquet_options(df) | options
    if exact and exact_names(df.schema) != df.columns:
        df = df.toDF(*exact_names(df.schema))
        session_conf = _CASE_SENSITIVE_CONF
    with settings.overridden(df.sparkSession, session_conf):
        df.write.save(
            path,
            data_source_name(file_format),
            **_WRITE_OPTIONS[file_format],
            **TASK_COMMIT_OPTIONS,
            **options,
        )


def read_files(
    spark: SparkSession,
    patterns: Sequence[str],
    file_format: str,
    schema: StructType,
    exact: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read files that `write_files` wrote with this schema. With `line_breaks`, each CSV file is read by one task.

    CSV columns are resolved by position. Parquet columns are resolved by name at execution time, so a table
    whose exact names differ from its aliases is eagerly materialized to scratch with case sensitivity enabled.
    """
    reader = spark.read.options(**READ_OPTIONS[file_format], maxColumns=len(schema) + 1)
    if not line_breaks:
        reader = reader.option("multiLine", False)
    if (
        data_source_name(file_format) == "csv"
        or not exact
        or exact_names(schema) == schema.names
    ):
        return reader.load(list(patterns), data_source_name(file_format), schema)
    file_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(exact_names(schema), schema)
        ]
    )
    with settings.overridden(spark, _CASE_SENSITIVE_CONF):
        return save(
            reader.load(list(patterns), file_format, file_schema)
            .toDF(*schema.names)
            .to(schema.toNullable())
        ).rows
