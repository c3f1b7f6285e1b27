"""Queries that fit a model and return its scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.formulas import string_array_literal
from ledgersift.models import explanations, lookalikes
from ledgersift.operators.currency import get_distinct_currencies
from ledgersift.operators.labels import label_accounts
from ledgersift.plans.feature_tables import (
    BASIC_FEATURES,
    basic_account_features,
    build_count_features,
)
from ledgersift.queries.inputs import QueryInputs
from ledgersift.sources.tables import Table


def _labelled_count_features(data: QueryInputs) -> DataFrame:
    return label_accounts(build_count_features(data.transfers), data.alerts)


def alerted_account_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each alerted account's ten nearest non-alerted neighbors by basic features."""
    data = QueryInputs(spark, data_dir)
    labelled_df = basic_account_features(data.transfers, data.alerts, data.rates)
    return lookalikes.find_lookalikes(labelled_df, BASIC_FEATURES)
