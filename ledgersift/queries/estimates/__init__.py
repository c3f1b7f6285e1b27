"""Approximate queries that use sketches to avoid sorting or deduplicating the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import sketches, timing
from ledgersift.plans.exports import update_degree_sketches
from ledgersift.queries.inputs import QueryInputs


def approx_account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders and recipients, from stored sketches that later days can be merged into."""
    inputs = QueryInputs(spark, data_dir)
    sketch_table = update_degree_sketches(
        inputs.transfers, inputs.output(), tag="ledger"
    )
    return sketches.estimate_degrees(sketch_table.read())


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for each day of the ledger."""
    return sketches.estimate_active_accounts(QueryInputs(spark, data_dir).transfers)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper-tail amount quantiles per channel, for setting review thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return sketches.estimate_amount_quantiles(
        QueryInputs(spark, data_dir).valued_tx(), quantiles
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th percentile and median of the time gaps between each account's transfers."""
    quantiles = {"p10_gap": 0.1, "median_gap": 0.5}
    return timing.gap_quantiles(QueryInputs(spark, data_dir).legs(), quantiles)


def approx_hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: accounts that send or receive at least 0.2% of all transfers."""
    return sketches.find_hub_accounts(QueryInputs(spark, data_dir).legs())
