"""Point-in-time account features, with exact distinct counts and no look-ahead leakage.

Distinct counts are not additive across days, but first occurrences are. Counterparties are therefore
reduced to daily increments, so the value as of any past day is a running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from ledgersift.functions.formulas import (
    RECEIVED,
    SENT,
    aggregate,
    extend,
    named,
    or_zero,
    sum_where,
)
from ledgersift.operators.labels import (
    LABEL_HORIZON,
    filter_alerted_legs,
    with_alert_days,
)
from ledgersift.operators.legs import HAS_BOTH_DIRECTIONS, FLOWS, SUMMED_FLOWS
from ledgersift.scaling.hot_keys import transform_by_key

_ACCOUNT_DAY_KEY = ["acct", "txn_date"]
_ACCOUNT_WINDOW = "PARTITION BY acct ORDER BY txn_date"
_PARTNER_WINDOW = "OVER (PARTITION BY acct, is_sent, counterparty ORDER BY txn_date)"

# Lifetime feature aggregates over any set of rows from `daily_flows_with_new_partners`.
_LIFETIME_FORMULAS = {
    "sent_count": or_zero("sum(sent_count)"),
    "received_count": or_zero("sum(received_count)"),
    "total_sent_twd": or_zero("sum(sent_twd)"),
    "total_received_twd": or_zero("sum(received_twd)"),
    "in_degree": or_zero("sum(new_senders)"),
    "out_degree": or_zero("sum(new_recipients)"),
    "pass_through_day_count": f"count_if({HAS_BOTH_DIRECTIONS})",
}


def _aggregate_partner_days(legs: DataFrame) -> DataFrame:
    return aggregate(legs, [*_ACCOUNT_DAY_KEY, "is_sent", "counterparty"], FLOWS)


def daily_flows_with_new_partners(legs: DataFrame) -> DataFrame:
    """Aggregate flows by account and active day, with counts of first-time recipients and senders."""
    is_new = f"counterparty IS NOT NULL AND row_number() {_PARTNER_WINDOW} = 1"
    new_partner_exprs = {
        "new_recipients": f"count_if(is_new AND {SENT})",
        "new_senders": f"count_if(is_new AND {RECEIVED})",
    }
    return aggregate(
        extend(_aggregate_partner_days(legs), {"is_new": is_new}),
        _ACCOUNT_DAY_KEY,
        SUMMED_FLOWS | new_partner_exprs,
    )


def daily_new_partners(legs: DataFrame) -> DataFrame:
    """Count new and cumulative distinct recipients and senders per account and active day."""
    cumulative_exprs = {
        "distinct_recipients_so_far": f"sum(new_recipients) OVER ({_ACCOUNT_WINDOW})",
        "distinct_senders_so_far": f"sum(new_senders) OVER ({_ACCOUNT_WINDOW})",
    }
    return transform_by_key(
        legs,
        ["acct"],
        lambda df: extend(
            daily_flows_with_new_partners(df).drop(*FLOWS), cumulative_exprs
        ),
    )


def _trailing_flow_formulas(days: int) -> dict[str, str]:
    trailing_window = f"OVER ({_ACCOUNT_WINDOW} RANGE {days - 1} PRECEDING)"
    return {
        f"sent_count_last_{days}d": f"sum(sent_count) {trailing_window}",
        f"received_count_last_{days}d": f"sum(received_count) {trailing_window}",
        f"total_sent_twd_last_{days}d": f"sum(sent_twd) {trailing_window}",
        f"total_received_twd_last_{days}d": f"sum(received_twd) {trailing_window}",
    }


def _trailing_partner_formulas(days: int) -> tuple[dict[str, str], dict[str, str]]:
    """Return expressions for daily counterparty counts and for rolling distinct counts over `recent_days`.

    A counterparty seen on k days of a window has k - 1 repeats whose previous occurrence is also in the
    window. Each day therefore stores how many counterparties recurred after a gap (`absence`) of at most
    0, 1, 2, ... days, and the window deduplicates by subtracting those repeats from each daily count.
    """
    daily_exprs, distinct_exprs = {}, {}
    for name, direction_filter in {"recipients": SENT, "senders": RECEIVED}.items():
        partner_filter = f"{direction_filter} AND counterparty IS NOT NULL"
        repeat_counts = (
            f"count_if({partner_filter} AND absence <= {max_gap})"
            for max_gap in range(days)
        )
        daily_exprs[name] = f"count_if({partner_filter})"
        daily_exprs[f"{name}_back"] = f"array({', '.join(repeat_counts)})"
        repeats_in_window = f"day.{name}_back[day.txn_date - (txn_date - {days - 1})]"
        distinct_exprs[f"unique_{name}_last_{days}d"] = (
            f"aggregate(recent_days, 0L, (total, day) -> total + day.{name} - {repeats_in_window})"
        )
    return daily_exprs, distinct_exprs


def daily_rolling_features(
    legs: DataFrame, short_days: int = 7, long_days: int = 30
) -> DataFrame:
    """Compute rolling features per account and active day. Windows span calendar days, including inactive ones."""
    short_flow_exprs = _trailing_flow_formulas(short_days)
    long_flow_exprs = _trailing_flow_formulas(long_days)
    daily_partner_exprs, distinct_partner_exprs = _trailing_partner_formulas(short_days)
    gap_exprs = {"absence": f"txn_date - lag(txn_date) {_PARTNER_WINDOW}"}
    day_struct = f"struct(txn_date, {', '.join(daily_partner_exprs)})"
    recent_days_exprs = {
        "recent_days": f"collect_list({day_struct}) OVER ({_ACCOUNT_WINDOW} RANGE {short_days - 1} PRECEDING)"
    }

    def compute_rolling_features(df: DataFrame) -> DataFrame:
        daily_df = aggregate(
            extend(_aggregate_partner_days(df), gap_exprs),
            _ACCOUNT_DAY_KEY,
            SUMMED_FLOWS | daily_partner_exprs,
        )
        rolling_df = extend(
            daily_df, short_flow_exprs | long_flow_exprs | recent_days_exprs
        )
        return rolling_df.select(
            *_ACCOUNT_DAY_KEY,
            *short_flow_exprs,
            *named(distinct_partner_exprs),
            *long_flow_exprs,
        )

    return transform_by_key(legs, ["acct"], compute_rolling_features)


def features_at_cutoffs(
    legs: DataFrame,
    alerts: DataFrame,
    cutoffs: Sequence[int],
    horizon: int = LABEL_HORIZON,
) -> DataFrame:
    """Compute lifetime features as of each cutoff day, labelled by alerts in the next `horizon` days.

    The ledger is scanned and shuffled once, regardless of the number of cutoffs.
    """
    cutoff_days = lit(sorted(set(cutoffs))).cast("array<int>")
    recent_exprs = {
        f"sent_count_last_{window_days}d": sum_where(
            f"txn_date > cutoff_day - {window_days}", "sent_count"
        )
        for window_days in (7, 30)
    }

    def compute_snapshots(df: DataFrame) -> DataFrame:
        exploded_df = daily_flows_with_new_partners(df).withColumn(
            "cutoff_day", explode(cutoff_days)
        )
        return aggregate(
            exploded_df.filter("txn_date <= cutoff_day"),
            ["cutoff_day", "acct"],
            _LIFETIME_FORMULAS | recent_exprs,
        )

    features_df = transform_by_key(
        legs.filter(col("txn_date") <= max(cutoffs, default=0)),
        ["acct"],
        compute_snapshots,
    )
    is_alert = (
        f"int(exists(alert_days, day -> day - cutoff_day BETWEEN 1 AND {horizon}))"
    )
    return with_alert_days(features_df, alerts).selectExpr(
        *features_df.columns, f"{is_alert} AS is_alert"
    )


def features_before_alert(legs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute each alerted account's features as of the day before each of its alerts."""
    projected_df = legs.select(
        *_ACCOUNT_DAY_KEY, "is_sent", "counterparty", "txn_amt_twd"
    )
    daily_df = daily_flows_with_new_partners(
        filter_alerted_legs(projected_df, alerts)
    ).withColumnRenamed("acct", "active_acct")
    distinct_alerts_df = (
        alerts.select("acct", "event_date").dropna(subset=["acct"]).distinct()
    )
    pre_alert_df = distinct_alerts_df.join(
        daily_df, expr("acct = active_acct AND txn_date < event_date"), "left"
    )
    recency_exprs = {
        "txn_count_prev_7d": sum_where(
            "txn_date >= event_date - 7", "sent_count + received_count"
        ),
        "last_active_day": "max(txn_date)",
    }
    return aggregate(
        pre_alert_df, ["acct", "event_date"], _LIFETIME_FORMULAS | recency_exprs
    )
