"""Monitoring queries for investigators: evidence on alerted accounts and suspicious activity patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import forwarding, history, labels, monitoring, network
from ledgersift.queries.inputs import QueryInputs


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's statement, with its running net flow in cents."""
    return monitoring.build_account_statements(
        QueryInputs(spark, data_dir).valued_legs()
    )


def alerted_fast_forward_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each incoming transfer of an alerted account with its later outgoing transfers on the same day."""
    data = QueryInputs(spark, data_dir)
    return forwarding.find_fast_forward_pairs(
        labels.filter_alerted_legs(data.legs(), data.alerts)
    )


def alerted_neighbor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's exposure to alerted accounts through direct transfers and shared senders."""
    data = QueryInputs(spark, data_dir)
    return network.alerted_neighbor_exposure(data.valued_tx(), data.alerts)


def features_before_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alerted account's features as of the day before each alert."""
    data = QueryInputs(spark, data_dir)
    return history.features_before_alert(data.valued_legs(), data.alerts)


def amount_matched_forwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outgoing transfers that exactly match an amount received within the previous 24 hours."""
    return forwarding.find_amount_matched_forwards(QueryInputs(spark, data_dir).tx())


def funds_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each account holds funds, matching outflows to inflows in FIFO order."""
    return forwarding.compute_fifo_holding_time(
        QueryInputs(spark, data_dir).valued_legs()
    )


def peak_sending_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's peak activity over sliding 1-hour and 24-hour windows."""
    return monitoring.peak_sending_velocity(QueryInputs(spark, data_dir).tx())


def dormant_account_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after 30 or more inactive days, with their activity in the first week."""
    return monitoring.find_dormant_reactivations(
        QueryInputs(spark, data_dir).valued_legs()
    )


def unusual_amount_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers more than three standard deviations above the sender's mean amount on earlier days."""
    return monitoring.find_amount_outliers(QueryInputs(spark, data_dir).valued_tx())
