"""Streaming jobs. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.queries.inputs import QueryInputs
from ledgersift.streaming import bursts, fan_in, features, lateness


def stream_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lifetime totals and exact degree counts per account."""
    data = QueryInputs(spark, data_dir)
    return features.account_totals(
        data.stream("transfers"), data.output(), data.rates
    ).catch_up()


def stream_pass_through_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the days on which an account both receives and sends, updating them as late rows arrive."""
    data = QueryInputs(spark, data_dir)
    return features.pass_through_days(
        data.stream("transfers"), data.output(), data.rates
    ).catch_up()


def stream_fan_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that receive funds from ten or more senders within a sliding 7-day window."""
    data = QueryInputs(spark, data_dir)
    return fan_in.fan_in_windows(
        data.stream("transfers"), data.output(), data.rates
    ).catch_up()


def stream_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's transfers into sessions in which consecutive transfers are under an hour apart."""
    data = QueryInputs(spark, data_dir)
    return bursts.burst_sessions(
        data.stream("transfers"), data.output(), data.rates
    ).catch_up()


def stream_fast_forwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track same-day forwarding per account and day, regardless of the order in which the transfers arrive."""
    data = QueryInputs(spark, data_dir)
    return features.fast_forwards(data.stream("transfers"), data.output()).catch_up()


def stream_new_currency_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect established accounts that start using a new currency, a sign of account takeover."""
    data = QueryInputs(spark, data_dir)
    return features.new_currency_use(data.stream("transfers"), data.output()).catch_up()


def stream_late_transfer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load date, the published account-days made stale by late-arriving feed messages."""
    data = QueryInputs(spark, data_dir)
    return lateness.late_transfer_audit(
        data.stream("transfer_feed"), data.transfers, data.output()
    ).catch_up()
