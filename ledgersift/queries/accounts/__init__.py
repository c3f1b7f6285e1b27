"""Standalone queries for each feature group of the full account table, with one row per account and no nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift.functions.formulas import named, aggregate_by_account
from ledgersift.operators import (
    currency,
    forwarding,
    indicators,
    labels,
    network,
    timing,
    volume,
)
from ledgersift.operators.assembly import join_features, zero_fill_features
from ledgersift.operators.bounds import get_ledger_bounds, filter_as_of, filter_recent
from ledgersift.operators.legs import get_distinct_accounts
from ledgersift.plans.exports import export_currency_counts
from ledgersift.queries.inputs import QueryInputs


def account_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime counts, totals and amount statistics per direction."""
    formulas = volume.TXN_COUNTS | volume.FLOW_TOTALS | volume.AMOUNT_STATS
    return zero_fill_features(
        aggregate_by_account(QueryInputs(spark, data_dir).valued_legs(), formulas)
    )


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders and recipients, and transfers per counterparty."""
    edges = network.aggregate_account_edges(QueryInputs(spark, data_dir).legs())
    features = aggregate_by_account(edges, network.DEGREES | network.EDGE_TRANSFERS)
    per_partner_cols = named(
        indicators.TXN_PER_PARTNER | indicators.RECEIVED_PER_SENDER
    )
    return zero_fill_features(
        features.select("acct", *network.DEGREES, *per_partner_cols)
    )


def account_self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's outgoing transfers to accounts with the same owner."""
    return zero_fill_features(
        volume.self_transfer_features(QueryInputs(spark, data_dir).valued_legs())
    )


def account_round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each account sends a multiple of 1,000 in the base currency."""
    return zero_fill_features(
        volume.round_amount_features(QueryInputs(spark, data_dir).valued_legs())
    )


def account_night_weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's night and weekend activity."""
    formulas = volume.NIGHT_ACTIVITY | volume.WEEKEND_ACTIVITY
    return zero_fill_features(
        aggregate_by_account(QueryInputs(spark, data_dir).legs(), formulas)
    )


def account_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity in the last 7 and 30 days, and its share of lifetime outgoing activity."""
    inputs = QueryInputs(spark, data_dir)
    return zero_fill_features(
        volume.recency_features(inputs.valued_legs(), inputs.bounds())
    )


def account_flow_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imbalance between inflows and outflows, over the account's lifetime and the last 7 days."""
    inputs = QueryInputs(spark, data_dir)
    flow_formulas = (
        volume.TXN_COUNTS
        | volume.FLOW_TOTALS
        | volume.recent_flow_formulas(inputs.bounds(), 7)
    )
    features = aggregate_by_account(inputs.valued_legs(), flow_formulas)
    asymmetry = indicators.recent_asymmetry(indicators.flow_asymmetry(features))
    return zero_fill_features(asymmetry.drop(*flow_formulas))


def account_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spikes in outgoing activity and the share of recipients paid in the last 7 days."""
    inputs = QueryInputs(spark, data_dir)
    legs, bounds = inputs.legs(), inputs.bounds()
    flow_formulas = {
        **volume.TXN_COUNTS,
        **volume.recent_flow_formulas(bounds, 7),
        **volume.recent_flow_formulas(bounds, 30),
    }
    partner_formulas = network.DEGREES | network.recent_partner_formulas(bounds, 7)
    outgoing_edges = network.aggregate_account_edges(legs.filter("is_sent"))
    features = join_features(
        aggregate_by_account(legs, flow_formulas),
        aggregate_by_account(outgoing_edges, partner_formulas),
    )
    momentum = indicators.momentum(indicators.activity_spike(features, bounds))
    return zero_fill_features(momentum.drop(*flow_formulas, *partner_formulas))


def account_currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers per account and currency, and publish a pivoted table with one column per currency."""
    inputs = QueryInputs(spark, data_dir)
    return export_currency_counts(inputs.transfers, inputs.output())


def account_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's currency diversity and concentration, and the shift in the last 7 days."""
    inputs = QueryInputs(spark, data_dir)
    bounds = inputs.bounds()
    usage = currency.aggregate_account_currencies(inputs.legs(), bounds)
    mix = aggregate_by_account(usage, currency.CURRENCY_MIX | currency.RECENT_DIVERSITY)
    return zero_fill_features(indicators.currency_shift(mix, bounds))


def account_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with both incoming and outgoing transfers, and derive the pass-through indicators."""
    inputs = QueryInputs(spark, data_dir)
    legs, bounds = inputs.legs(), inputs.bounds()
    recent_edges = network.aggregate_account_edges(filter_recent(legs, bounds, 7))
    features = join_features(
        forwarding.pass_through_count(legs),
        volume.txn_counts(legs),
        aggregate_by_account(recent_edges, network.recent_partner_formulas(bounds, 7)),
    )
    derived_formulas = {
        **indicators.PASS_THROUGH_SHARE,
        **indicators.TXN_PER_DAY,
        **indicators.PASS_THROUGH_PER_SENDER,
    }
    return zero_fill_features(
        features.select("acct", "pass_through_day_count", *named(derived_formulas))
    )


def account_direction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps in seconds between each account's consecutive transfers, per direction."""
    inputs = QueryInputs(spark, data_dir)
    return zero_fill_features(
        timing.direction_gap_stats(inputs.legs(), inputs.bounds())
    )


def account_timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion and exact median of gaps in each account's merged timeline, plus burst features."""
    inputs = QueryInputs(spark, data_dir)
    formulas = timing.timeline_gap_formulas(inputs.bounds()) | timing.BURSTS
    return zero_fill_features(
        aggregate_by_account(timing.build_account_timeline(inputs.legs()), formulas)
    )


def account_fast_forwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each account sends funds after receiving on the same day."""
    return zero_fill_features(
        forwarding.fast_forward_stats(QueryInputs(spark, data_dir).legs())
    )


def account_counterparty_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficients of each account's transfers across its recipients and its senders."""
    edges = network.aggregate_account_edges(QueryInputs(spark, data_dir).legs())
    return zero_fill_features(network.counterparty_gini(edges))


def account_hour_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-of-day entropy of each account's outgoing and incoming transfers."""
    return zero_fill_features(timing.hour_entropy(QueryInputs(spark, data_dir).legs()))


def account_labels_at_cutoff(
    spark: SparkSession, data_dir: str, as_of: int = 80
) -> DataFrame:
    """Label the accounts seen up to day `as_of`, using the same rules as a full table built on that day."""
    inputs = QueryInputs(spark, data_dir)
    bounds = get_ledger_bounds(inputs.transfers, as_of)
    accounts = get_distinct_accounts(filter_as_of(inputs.transfers, as_of))
    accounts = accounts.withColumn(
        "label_mode", lit(labels.label_mode(inputs.alerts, bounds))
    )
    return labels.label_accounts(
        accounts, labels.select_label_alerts(inputs.alerts, bounds)
    )
