"""Graph queries over the whole transfer network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.graph import (
    communities,
    components,
    cores,
    cycles,
    flow,
    paths,
    relays,
    similarity,
)
from ledgersift.queries.inputs import QueryInputs


def account_flow_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the transfer graph, normalized to a mean of 1."""
    return flow.flow_centrality(QueryInputs(spark, data_dir).tx())


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from alerted accounts along outgoing transfers, decaying by half per hop."""
    inputs = QueryInputs(spark, data_dir)
    return flow.propagate_risk(inputs.valued_tx(), inputs.alerts)


def same_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into owners (connected components of self transfers), with alerted account counts per owner."""
    inputs = QueryInputs(spark, data_dir)
    return components.same_owner_groups(inputs.tx(), inputs.alerts)


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components: groups in which funds can flow from any account to any other."""
    inputs = QueryInputs(spark, data_dir)
    return components.circular_flow_groups(inputs.tx(), inputs.alerts)


def hops_from_alerted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance in hops to each account from the nearest upstream alerted account."""
    inputs = QueryInputs(spark, data_dir)
    return paths.hops_from_alerted(inputs.tx(), inputs.alerts)


def trace_alerted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest time that funds from an alerted account could have reached each account, and via which account."""
    inputs = QueryInputs(spark, data_dir)
    return paths.trace_alerted_funds(inputs.tx(), inputs.alerts)


def account_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's core number in the k-core decomposition of the transfer graph."""
    return cores.core_numbers(QueryInputs(spark, data_dir).tx())


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the transfer graph and report the alerted accounts in each."""
    inputs = QueryInputs(spark, data_dir)
    return communities.detect_communities(inputs.tx(), inputs.alerts)


def three_account_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the directed three-account cycles that each account belongs to."""
    inputs = QueryInputs(spark, data_dir)
    return cycles.three_account_cycles(inputs.tx(), inputs.alerts)


def similar_recipient_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that have at least 30% of their recipients in common."""
    return similarity.similar_recipient_accounts(QueryInputs(spark, data_dir).tx())


def scatter_gather_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that move funds through two or more intermediaries within a day."""
    inputs = QueryInputs(spark, data_dir)
    return relays.scatter_gather_flows(inputs.tx(), inputs.alerts)
