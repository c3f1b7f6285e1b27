"""Streaming fan-in detection: accounts that receive money from many senders within a sliding window of days.

Deduplicating senders per window in the state store would retain every receipt indefinitely, once for
each window that contains it. Instead, each micro-batch's receipts are aggregated by sender and day into
a table, and the affected windows are recomputed from the surrounding days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgersift import settings
from ledgersift.functions.formulas import aggregate, extend, or_zero, sum_where
from ledgersift.operators.legs import filter_inter_account_transfers
from ledgersift.operators.normalize import Rates, convert_currency
from ledgersift.scaling.hot_keys import transform_by_key
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.tables import Table
from ledgersift.streaming.runtime import StreamJob

_SENDER_DAY_KEY = ["acct", "sender", "txn_date"]
_RECEIPT_AGGREGATES = {
    "received_count": "count(*)",
    "received_twd": or_zero("sum(txn_amt_twd)"),
}


def _aggregate_windows(sender_days: DataFrame, days: int) -> DataFrame:
    """Aggregate senders and receipts for windows with an `is_new` row. Each sender counts once, on its last day in the window."""
    rollup_aggs = {name: f"sum({name})" for name in _RECEIPT_AGGREGATES} | {
        "is_new": "bool_or(is_new)"
    }
    next_day_expr = "lead(txn_date) OVER (PARTITION BY acct, sender ORDER BY txn_date)"
    intervals_df = extend(
        sender_days, {"counts_for": f"least({next_day_expr} - txn_date, {days})"}
    )
    daily_df = aggregate(
        intervals_df,
        ["acct", "txn_date", "counts_for"],
        {"senders": "count(*)", **rollup_aggs},
    )
    exploded_df = extend(
        daily_df,
        {"window_end_day": f"explode(sequence(txn_date, txn_date + {days - 1}))"},
    )
    sender_aggs = {
        "sender_count": sum_where("window_end_day - txn_date < counts_for", "senders")
    }
    return (
        aggregate(exploded_df, ["acct", "window_end_day"], sender_aggs | rollup_aggs)
        .filter("is_new")
        .drop("is_new")
    )


def _filter_candidate_accounts(
    sender_days: DataFrame, days: int, min_senders: int
) -> DataFrame:
    """Filter to accounts with at least `min_senders` rows in some window. No other account can be flagged."""
    threshold_day_expr = f"lead(txn_date, {max(min_senders - 1, 0)}) OVER (PARTITION BY acct ORDER BY txn_date)"
    spans_df = extend(sender_days, {"span": f"bigint({threshold_day_expr}) - txn_date"})
    min_span_df = extend(spans_df, {"shortest": "min(span) OVER (PARTITION BY acct)"})
    return min_span_df.filter(f"shortest < {days}").select(sender_days.columns)


def _read_overlapping_days(sender_days: Table, tag: str, days: int) -> DataFrame:
    """Read the stored days that share a window with the batch. For a small batch, keep only its accounts."""
    batch_df = sender_days.read_tagged(tag)
    counts_by_day = dict(batch_df.groupBy("txn_date").count().collect())
    overlapping_days = {
        day + offset
        for day in counts_by_day.keys() - {None}
        for offset in range(1 - days, days)
    }
    overlapping_df = sender_days.read(
        lambda df: df.filter(col("txn_date").isin(sorted(overlapping_days)))
    )
    if (batch_size := sum(counts_by_day.values())) <= settings.broadcast_rows(
        overlapping_df.sparkSession
    ):
        overlapping_df = lookup_join(
            overlapping_df,
            batch_df.select("acct").distinct(),
            ["acct"],
            "left_semi",
            batch_size,
        )
    return overlapping_df.withColumn("is_new", col("batch").eqNullSafe(tag)).drop(
        "batch"
    )


def fan_in_windows(
    transfers: DataFrame,
    output: str,
    rates: Rates = None,
    days: int = 7,
    min_senders: int = 10,
) -> StreamJob:
    """Build a job that finds windows of `days` days in which an account is paid by at least `min_senders` other accounts."""
    sender_days = Table(transfers.sparkSession, f"{output}/sender_days", day="txn_date")
    table = Table(transfers.sparkSession, f"{output}/table", ["acct", "window_end_day"])
    aggregate_windows = partial(_aggregate_windows, days=days)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        daily_df = transform_by_key(
            batch_df,
            _SENDER_DAY_KEY,
            lambda df: aggregate(df, _SENDER_DAY_KEY, _RECEIPT_AGGREGATES),
        )
        sender_days.append(daily_df.withColumn("batch", lit(tag)), tag)
        overlapping_df = _read_overlapping_days(sender_days, tag, days)
        windows_df = transform_by_key(
            overlapping_df,
            ["acct"],
            lambda df: aggregate_windows(
                _filter_candidate_accounts(df, days, min_senders)
            ),
            aggregate_windows,
        )
        table.upsert(windows_df.filter(f"sender_count >= {min_senders}"), tag)

    receipts_df = filter_inter_account_transfers(
        convert_currency(transfers, rates)
    ).selectExpr("to_acct AS acct", "from_acct AS sender", "txn_date", "txn_amt_twd")
    return StreamJob(receipts_df, output, process_batch, table.read)
