"""Per-account transfer count and amount features.

All formulas here are plain aggregates over legs, so any number of them need only one shuffle of partial
aggregates, and a hub account contributes at most one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import (
    DIRECTIONS,
    RECEIVED,
    SENT,
    sum_amount_where,
    value_if,
    or_zero,
    aggregate_by_account,
    ratio,
    count_where,
)
from ledgersift.operators.assembly import join_features, select_features
from ledgersift.operators.bounds import LedgerBounds, filter_recent
from ledgersift.operators.network import (
    aggregate_account_edges,
    recent_partner_formulas,
)

_IS_SELF_SEND = f"{SENT} AND is_self_txn_enc = 1"
_IS_ROUND_SEND = f"{SENT} AND is_round_amount"


def mean_amount(condition: str) -> str:
    """Return SQL for the mean amount of the rows matching `condition`."""
    return f"avg({value_if(condition, 'txn_amt_twd')})"


def stddev_amount(condition: str) -> str:
    """Return SQL for the sample standard deviation of the matching rows' amounts; exactly 0 if all are equal."""
    amount = value_if(condition, "txn_amt_twd")
    return f"stddev_samp({amount}) * int(min({amount}) < max({amount}))"


TXN_COUNTS = {
    "sent_count": count_where(SENT),
    "received_count": count_where(RECEIVED),
    "total_txn_count": "count(*)",
}
FLOW_TOTALS = {
    "total_sent_twd": sum_amount_where(SENT),
    "total_received_twd": sum_amount_where(RECEIVED),
    "in_out_ratio": ratio(sum_amount_where(SENT), sum_amount_where(RECEIVED)),
}
AMOUNT_STATS = {
    f"{statistic}_{direction}": formula
    for direction, condition in DIRECTIONS.items()
    for statistic, formula in {
        "avg": mean_amount(condition),
        "std": stddev_amount(condition),
        "max": f"max({value_if(condition, 'txn_amt_twd')})",
        "min": f"min({value_if(condition, 'txn_amt_twd')})",
    }.items()
}
AVERAGE_AMOUNT = {
    "avg_txn_amount": f"({or_zero(mean_amount(SENT))} + {or_zero(mean_amount(RECEIVED))}) / 2",
}
SELF_TRANSFERS = {
    "self_txn_count": count_where(_IS_SELF_SEND),
    "self_txn_ratio": ratio(count_where(_IS_SELF_SEND), count_where(SENT)),
    "total_self_txn_amount": sum_amount_where(_IS_SELF_SEND),
    "avg_self_txn_amount": mean_amount(_IS_SELF_SEND),
}
NIGHT_ACTIVITY = {
    "night_txn_count": "count_if(is_night_txn)",
    "night_txn_ratio": ratio("count_if(is_night_txn)", "count(*)"),
}
WEEKEND_ACTIVITY = {
    "weekend_txn_count": "sum(is_weekend)",
    "weekend_txn_ratio": ratio("sum(is_weekend)", "count(*)"),
}
ROUND_AMOUNTS = {
    "round_amount_count": count_where(_IS_ROUND_SEND),
    "round_amount_ratio": ratio(count_where(_IS_ROUND_SEND), count_where(SENT)),
}


def recent_flow_formulas(bounds: LedgerBounds, days: int) -> dict[str, str]:
    """Return aggregates for the transfer count and total amount per direction in the last `days` days."""
    recent_sent, recent_received = (
        f"{condition} AND {bounds.within(days)}" for condition in (SENT, RECEIVED)
    )
    return {
        f"sent_count_last_{days}d": count_where(recent_sent),
        f"received_count_last_{days}d": count_where(recent_received),
        f"total_sent_twd_last_{days}d": sum_amount_where(recent_sent),
        f"total_received_twd_last_{days}d": sum_amount_where(recent_received),
    }


def recent_share_formulas(bounds: LedgerBounds, days: int) -> dict[str, str]:
    """Return aggregates for the share of lifetime sent count and amount that falls in the last `days` days."""
    recent_sent = f"{SENT} AND {bounds.within(days)}"
    return {
        f"recent_sent_count_ratio_{days}d": ratio(
            count_where(recent_sent), count_where(SENT)
        ),
        f"recent_sent_value_ratio_{days}d": ratio(
            sum_amount_where(recent_sent), sum_amount_where(SENT)
        ),
    }


def txn_counts(legs: DataFrame) -> DataFrame:
    """Count sent, received and total transfers, including those with a null amount."""
    return aggregate_by_account(legs, TXN_COUNTS)


def flow_totals(legs: DataFrame) -> DataFrame:
    """Sum the amounts sent and received. Despite its name, `in_out_ratio` is sent divided by received."""
    return aggregate_by_account(legs, FLOW_TOTALS)


def amount_stats(legs: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, maximum and minimum amount per direction."""
    return aggregate_by_account(legs, AMOUNT_STATS)


def average_amount(legs: DataFrame) -> DataFrame:
    """Average the mean sent and received amounts. An account active in only one direction gets half its mean."""
    return aggregate_by_account(legs, AVERAGE_AMOUNT)


def self_transfer_features(legs: DataFrame) -> DataFrame:
    """Aggregate sent transfers that the ledger flags as same-owner, regardless of the destination account."""
    return aggregate_by_account(legs, SELF_TRANSFERS)


def night_activity(legs: DataFrame) -> DataFrame:
    """Compute the count and share of night-time transfers across both directions."""
    return aggregate_by_account(legs, NIGHT_ACTIVITY)


def weekend_activity(legs: DataFrame) -> DataFrame:
    """Compute the count and share of weekend transfers across both directions."""
    return aggregate_by_account(legs, WEEKEND_ACTIVITY)


def round_amount_features(legs: DataFrame) -> DataFrame:
    """Compute the count and share of sent transfers with a round amount."""
    return aggregate_by_account(legs, ROUND_AMOUNTS)


def _recency_formulas(bounds: LedgerBounds, days: int) -> dict[str, str]:
    return recent_flow_formulas(bounds, days) | recent_share_formulas(bounds, days)


def recency_features(legs: DataFrame, bounds: LedgerBounds) -> DataFrame:
    """Compute the `recency_7d` and `recency_30d` features together."""
    flows_7d = recent_flow_formulas(bounds, 7)
    shares_7d = recent_share_formulas(bounds, 7)
    partners_7d = recent_partner_formulas(bounds, 7)
    recency_aggs_30d = _recency_formulas(bounds, 30)
    features = join_features(
        aggregate_by_account(legs, flows_7d | shares_7d | recency_aggs_30d),
        aggregate_by_account(
            aggregate_account_edges(filter_recent(legs, bounds, 7)), partners_7d
        ),
    )
    return select_features(
        features, ["acct", *flows_7d, *partners_7d, *shares_7d, *recency_aggs_30d]
    )


def recency_7d(legs: DataFrame, bounds: LedgerBounds) -> DataFrame:
    """Compute flows, distinct counterparties and the share of lifetime sent volume for the last 7 days."""
    return recency_features(legs, bounds).drop(*_recency_formulas(bounds, 30))


def recency_30d(legs: DataFrame, bounds: LedgerBounds) -> DataFrame:
    """Compute flows and the share of lifetime sent volume for the last 30 days."""
    return aggregate_by_account(legs, _recency_formulas(bounds, 30))
