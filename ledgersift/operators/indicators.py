"""Row-level indicators derived from an account's features.

Apply these before `zero_fill_features`: a null operand yields a null ratio, which is later filled with
0, unless the formula itself coalesces the operand to 0. When that happens in a denominator, the result
is about a million times the numerator and is not clipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import extend, or_zero, ratio
from ledgersift.operators.bounds import LedgerBounds

_SENT_LAST_WEEK = or_zero("sent_count_last_7d")

TXN_PER_DAY = {
    "txn_per_day": "total_txn_count / (coalesce(pass_through_day_count, 1) + 1)"
}
TXN_PER_PARTNER = {"txn_per_partner": ratio("sent_count", or_zero("out_degree"))}
FLOW_ASYMMETRY = {
    "receive_send_ratio": ratio("received_count", "sent_count"),
    "receive_dominance": ratio("received_count - sent_count", "total_txn_count"),
    "received_value_ratio": ratio("total_received_twd", "total_sent_twd"),
}
_RECENT_RECEIVING = ratio("received_count_last_7d", "received_count")
_RECENT_SENDING = ratio("sent_count_last_7d", "sent_count")
RECENT_ASYMMETRY = {
    "recent_receive_ratio_7d": _RECENT_RECEIVING,
    "recent_send_ratio_7d": _RECENT_SENDING,
    "asymmetry_change_7d": f"{_RECENT_RECEIVING} - {_RECENT_SENDING}",
}
PASS_THROUGH_SHARE = {
    "pass_through_ratio": ratio("pass_through_day_count", "total_txn_count")
}
MOMENTUM = {
    "activity_acceleration_30d_vs_7d": ratio(
        f"{_SENT_LAST_WEEK} / 7",
        f"({or_zero('sent_count_last_30d')} - {_SENT_LAST_WEEK}) / 23",
    ),
    "network_expansion_7d": ratio(
        or_zero("unique_recipients_last_7d"), or_zero("out_degree")
    ),
}
PASS_THROUGH_PER_SENDER = {
    "pass_through_per_sender": ratio(
        "pass_through_day_count", or_zero("unique_senders_last_7d")
    ),
}
RECEIVED_PER_SENDER = {
    "received_per_sender": ratio("received_count", or_zero("in_degree"))
}


def spike_formulas(bounds: LedgerBounds) -> dict[str, str]:
    """Return the activity spike expression.

    The cutoff day is used as the history length, which assumes that day numbers start at 1.
    """
    baseline_rate = (
        f"try_divide({or_zero('sent_count')} - {_SENT_LAST_WEEK}, {bounds.cutoff} - 7)"
    )
    return {"activity_spike_7d": ratio(_SENT_LAST_WEEK, baseline_rate)}


def currency_shift_formulas(bounds: LedgerBounds) -> dict[str, str]:
    """Return the currency diversity change expression, using the cutoff day as the history length."""
    weekly_baseline = f"try_divide(currency_diversity * 7, {bounds.cutoff})"
    return {
        "currency_diversity_change": f"currency_diversity_last_7d - {weekly_baseline}"
    }


def activity_intensity(features: DataFrame) -> DataFrame:
    """Add transfers per (pass-through day count + 1), treating a null count as 1, and sends per recipient."""
    return extend(features, TXN_PER_DAY | TXN_PER_PARTNER)


def activity_spike(features: DataFrame, bounds: LedgerBounds) -> DataFrame:
    """Add the ratio of the last 7 days' send count to the average daily send count before that."""
    return extend(features, spike_formulas(bounds))


def currency_shift(features: DataFrame, bounds: LedgerBounds) -> DataFrame:
    """Add the last 7 days' distinct currency count minus the lifetime count prorated to 7 days."""
    return extend(features, currency_shift_formulas(bounds))


def flow_asymmetry(features: DataFrame) -> DataFrame:
    """Add ratios comparing receipts with sends; null for accounts that only send or only receive."""
    return extend(features, FLOW_ASYMMETRY)


def recent_asymmetry(features: DataFrame) -> DataFrame:
    """Add the last 7 days' shares of lifetime receipts and sends, and their difference."""
    return extend(features, RECENT_ASYMMETRY)


def pass_through_share(features: DataFrame) -> DataFrame:
    """Add pass-through days per transfer."""
    return extend(features, PASS_THROUGH_SHARE)


def momentum(features: DataFrame) -> DataFrame:
    """Add the last 7 days' send rate relative to the prior 23 days, and their share of lifetime recipients."""
    return extend(features, MOMENTUM)


def per_sender_ratios(features: DataFrame) -> DataFrame:
    """Add pass-through days per recent sender, and receipts per sender."""
    return extend(features, PASS_THROUGH_PER_SENDER | RECEIVED_PER_SENDER)
