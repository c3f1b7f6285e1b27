"""Combine feature families into the final feature table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import quoted

_ZERO_FILL_TEMPLATES = {
    "int": "coalesce({0}, 0)",
    "bigint": "coalesce({0}, 0L)",
    # Spark orders NaN above infinity, so a single comparison catches nulls, NaN and both infinities.
    "double": "IF(abs({0}) < double('inf'), {0}, 0D)",
}


def join_features(accounts: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left-join per-account DataFrames on `acct`. Inputs already grouped by `acct` join without a shuffle."""
    return reduce(lambda acc, df: acc.join(df, "acct", "left"), feature_dfs, accounts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def zero_fill_features(features: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite numbers with 0. Call this last, as it affects any ratios computed afterwards."""
    return features.selectExpr(
        *(
            f"{_ZERO_FILL_TEMPLATES.get(dtype, '{0}').format(quoted(name))} AS {quoted(name)}"
            for name, dtype in features.dtypes
        )
    )


def select_features(features: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order. Column names may contain any character."""
    return features.selectExpr(*map(quoted, columns))
