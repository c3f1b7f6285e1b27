"""Point-in-time queries with one row per account and active day. Only labels use data after the row's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import currency, forwarding, history, labels
from ledgersift.queries.inputs import QueryInputs


def pass_through_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account both received and sent funds, with each day's flows."""
    return forwarding.pass_through_days(QueryInputs(spark, data_dir).valued_legs())


def daily_running_currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table's cumulative transfer counts, with one row per currency used to date."""
    return currency.currency_counts_by_day(QueryInputs(spark, data_dir).legs())


def currency_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by their cumulative counts summed over all rows of the daily table."""
    return currency.rank_currency_usage(QueryInputs(spark, data_dir).legs())


def daily_calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 30-day recency features as of each active day."""
    return history.daily_rolling_features(QueryInputs(spark, data_dir).valued_legs())


def daily_new_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily growth in each account's distinct counterparties."""
    return history.daily_new_partners(QueryInputs(spark, data_dir).legs())


def daily_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days until the account's next alert and its prior alert count, for each active day."""
    inputs = QueryInputs(spark, data_dir)
    return labels.with_forward_labels(
        inputs.legs().select("acct", "txn_date").distinct(), inputs.alerts
    )
