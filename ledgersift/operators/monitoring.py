"""Account statements and rule-based monitors that flag individual transfers and days for investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.fields import SECONDS_PER_DAY, SECONDS_PER_HOUR
from ledgersift.functions.formulas import (
    aggregate,
    extend,
    named,
    or_zero,
    aggregate_by_account,
)
from ledgersift.functions.money import to_cents
from ledgersift.operators.legs import aggregate_account_days
from ledgersift.scaling.hot_keys import transform_by_key
from ledgersift.scaling.joins import lookup_join
from ledgersift.scaling.scans import Scan, scan_by_key

_VELOCITY_WINDOWS = {"1h": SECONDS_PER_HOUR, "24h": SECONDS_PER_DAY}


def build_account_statements(legs: DataFrame) -> DataFrame:
    """Return each leg in signed integer cents, with the account's cumulative net flow through that second."""
    entries_df = legs.selectExpr(
        "acct",
        "direction",
        "counterparty",
        "txn_date",
        "txn_timestamp",
        f"IF(is_sent, -1, 1) * {to_cents('txn_amt_twd')} AS signed_cents",
    )

    def add_running_balance(df: DataFrame, scan: Scan) -> DataFrame:
        return scan.through(df, net_cents_so_far=("sum", or_zero("signed_cents")))

    return scan_by_key(entries_df, ["acct"], add_running_balance).drop("txn_date")


def peak_sending_velocity(transactions: DataFrame) -> DataFrame:
    """Return each sender's peak send count in sliding 1-hour and 24-hour windows, and when it first occurred.

    Each day's partition includes a copy of the previous day, which covers the longest lookback.
    Window counts are differences of two running sums, so they take linear time even on high-volume days.
    """
    window_spec = "PARTITION BY acct, scanned_day ORDER BY txn_timestamp"
    window_exprs, peak_exprs = {}, {}
    for name, window_seconds in _VELOCITY_WINDOWS.items():
        expired_sends = f"sum(sends) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {window_seconds} PRECEDING)"
        window_exprs[f"sends_{name}"] = (
            f"sum(sends) OVER ({window_spec}) - {or_zero(expired_sends)}"
        )
        peak_struct = (
            f"max(struct(sends_{name} AS sends, -txn_timestamp AS negated_time))"
        )
        peak_exprs[f"peak_count_{name}"] = f"{peak_struct}.sends"
        peak_exprs[f"peak_end_{name}"] = f"-{peak_struct}.negated_time"

    def compute_peaks(df: DataFrame) -> DataFrame:
        per_second_df = aggregate(
            df, ["acct", "txn_date", "txn_timestamp"], {"sends": "count(*)"}
        )
        overlapping_df = extend(
            per_second_df, {"scanned_day": "explode(array(txn_date, txn_date + 1L))"}
        )
        return aggregate_by_account(
            extend(overlapping_df, window_exprs).filter("scanned_day = txn_date"),
            peak_exprs,
        )

    return transform_by_key(
        transactions.withColumnRenamed("from_acct", "acct").dropna(subset=["acct"]),
        ["acct"],
        compute_peaks,
    )


def find_dormant_reactivations(legs: DataFrame, idle_days: int = 30) -> DataFrame:
    """Find account reactivations after at least `idle_days` inactive days, with the first 7 days' flows."""
    window_spec = "PARTITION BY acct ORDER BY txn_date"
    first_week_window = (
        f"OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND 6 FOLLOWING)"
    )
    reactivation_exprs = {
        "wake_day": "txn_date",
        "idle_days": f"txn_date - lag(txn_date) OVER ({window_spec}) - 1",
        "txn_count_7d": f"sum(sent_count + received_count) {first_week_window}",
        "sent_twd_7d": f"sum(sent_twd) {first_week_window}",
        "received_twd_7d": f"sum(received_twd) {first_week_window}",
    }
    return (
        aggregate_account_days(legs)
        .select("acct", *named(reactivation_exprs))
        .filter(f"idle_days >= {idle_days}")
    )


def _prior_send_stats(sends_df: DataFrame) -> DataFrame:
    """Return the maximum amount per sender and day, with the count, mean and stddev of prior days' amounts.

    Daily moments are centered on the sender's first daily mean rather than zero, to avoid catastrophic
    cancellation in the variance when amounts are large and nearly equal.
    """
    moment_exprs = {
        "amounts": "count(*)",
        "mean": "avg(txn_amt_twd)",
        "variance": "var_pop(txn_amt_twd)",
        "smallest": "min(txn_amt_twd)",
        "largest": "max(txn_amt_twd)",
    }
    window_spec = "PARTITION BY from_acct ORDER BY txn_date"
    daily_df = aggregate(sends_df, ["from_acct", "txn_date"], moment_exprs)
    daily_df = extend(daily_df, {"origin": f"first(mean) OVER ({window_spec})"})
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    cumulative_exprs = {
        "history_count": f"sum(amounts) {preceding_window}",
        "offsets": f"sum(amounts * (mean - origin)) {preceding_window}",
        "squares": f"sum(amounts * (variance + pow(mean - origin, 2))) {preceding_window}",
        "varies": f"min(smallest) {preceding_window} < max(largest) {preceding_window}",
    }
    stats_exprs = {
        "history_mean": "origin + offsets / history_count",
        "history_std": "sqrt(try_divide(squares - offsets * offsets / history_count, history_count - 1))",
    }
    nonzero_variance_df = extend(daily_df, cumulative_exprs).filter("varies")
    return nonzero_variance_df.select(
        "from_acct", "txn_date", "largest", "history_count", *named(stats_exprs)
    )


def find_amount_outliers(
    transactions: DataFrame, min_history: int = 10, threshold: float = 3.0
) -> DataFrame:
    """Find sends more than `threshold` standard deviations above the sender's mean amount on prior days."""
    sends_df = transactions.select(
        "from_acct", "to_acct", "txn_date", "txn_time", "txn_amt_twd"
    )
    sends_df = sends_df.dropna(subset=["from_acct", "txn_amt_twd"])
    z_score_template = "try_divide({} - history_mean, nanvl(history_std, NULL))"
    # Only days whose maximum amount is an outlier are joined back to their transfers.
    outlier_days_df = _prior_send_stats(sends_df).filter(
        f"history_count >= {min_history} AND {z_score_template.format('largest')} > {threshold}"
    )
    scored_df = lookup_join(
        sends_df, outlier_days_df, ["from_acct", "txn_date"]
    ).selectExpr(
        *sends_df.columns,
        "history_count",
        "history_mean",
        "history_std",
        f"{z_score_template.format('txn_amt_twd')} AS z_score",
    )
    return scored_df.filter(f"z_score > {threshold}")
