"""Detect funds that are sent on shortly after being received, a typical sign of a mule account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift import settings
from ledgersift.functions.fields import SECONDS_PER_DAY, SECONDS_PER_HOUR
from ledgersift.functions.formulas import (
    RECEIVED,
    SENT,
    aggregate,
    extend,
    value_if,
    or_zero,
    aggregate_by_account,
    ratio,
    count_where,
    sum_where,
)
from ledgersift.functions.money import to_cents
from ledgersift.operators.legs import (
    HAS_BOTH_DIRECTIONS,
    FLOWS,
    aggregate_account_days,
    explode_account_legs,
    aggregate_account_seconds,
    filter_inter_account_transfers,
)
from ledgersift.scaling.hot_keys import transform_by_key
from ledgersift.scaling.joins import tiled_join
from ledgersift.scaling.scans import Scan, scan_by_key
from ledgersift.sources.scratch import save

_FORWARD_PAIR_COUNT = "nullif(sum(forward_pairs), 0)"

# Aggregate expressions over the output of `with_forwarding`.
FAST_FORWARDS = {
    "fast_forward_count": _FORWARD_PAIR_COUNT,
    "fast_forward_ratio": ratio(_FORWARD_PAIR_COUNT, "sum(received_count)"),
    "avg_time_to_forward_hours": f"sum(forward_seconds) / {_FORWARD_PAIR_COUNT} / {SECONDS_PER_HOUR}",
}
PASS_THROUGH_DAYS = {"pass_through_day_count": count_where("completes_pass_through")}


def pass_through_days(legs: DataFrame) -> DataFrame:
    """Return the flows of account-days that have both a send and a receipt, in either order."""
    return (
        aggregate_account_days(legs)
        .filter(HAS_BOTH_DIRECTIONS)
        .select("acct", "txn_date", *FLOWS)
    )


def pass_through_count(legs: DataFrame) -> DataFrame:
    """Count the pass-through days of each account."""
    return aggregate_by_account(
        aggregate_account_days(legs),
        {"pass_through_day_count": count_where(HAS_BOTH_DIRECTIONS)},
    )


def with_forwarding(per_second_df: DataFrame) -> DataFrame:
    """Add same-day forwarding metrics to the output of `aggregate_account_seconds`.

    A send at time t that follows k receipts whose times sum to s forms k pairs with a total delay of
    k * t - s seconds, so the metrics come from running sums without materializing the pairs.
    """
    preceding_window = """OVER (PARTITION BY acct, txn_date ORDER BY txn_timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    second_of_day = f"pmod(txn_timestamp, {SECONDS_PER_DAY})"
    cumulative_exprs = {
        "sends_before": or_zero(f"sum(sent_count) {preceding_window}"),
        "receipts_before": or_zero(f"sum(received_count) {preceding_window}"),
        "receipt_clocks": or_zero(
            f"sum(received_count * {second_of_day}) {preceding_window}"
        ),
        "last_receipt": f"max({value_if('received_count > 0', 'txn_timestamp')}) {preceding_window}",
    }
    forwarding_exprs = {
        "forward_pairs": "sent_count * receipts_before",
        "forward_seconds": f"double(sent_count) * (receipts_before * {second_of_day} - receipt_clocks)",
        "quickest_forward": value_if("sent_count > 0", "txn_timestamp - last_receipt"),
        "completes_pass_through": """least(sends_before, receipts_before) = 0
            AND least(sends_before + sent_count, receipts_before + received_count) > 0""",
    }
    return extend(extend(per_second_df, cumulative_exprs), forwarding_exprs).drop(
        *cumulative_exprs
    )


def fast_forward_stats(legs: DataFrame) -> DataFrame:
    """Return each account's count, rate and mean delay of same-day (receipt, strictly later send) pairs.

    Every pair counts regardless of amount, so the rate per receipt can exceed 1.
    """

    def compute_stats(df: DataFrame) -> DataFrame:
        return aggregate_by_account(
            with_forwarding(aggregate_account_seconds(df)), FAST_FORWARDS
        )

    return transform_by_key(legs, ["acct"], compute_stats)


def fast_forwards_by_day(per_second_df: DataFrame) -> DataFrame:
    """Aggregate fast-forward pairs by account and day, omitting days with no pairs."""
    pair_exprs = {
        "pair_count": "sum(forward_pairs)",
        "min_seconds_to_forward": "min(quickest_forward)",
        "avg_seconds_to_forward": "sum(forward_seconds) / sum(forward_pairs)",
    }
    forwarding_df = with_forwarding(per_second_df).filter("forward_pairs > 0")
    return aggregate(forwarding_df, ["acct", "txn_date"], pair_exprs)


def find_fast_forward_pairs(legs: DataFrame, max_hours: float = 24) -> DataFrame:
    """Return the individual pairs that `fast_forward_stats` counts, for investigating selected accounts.

    The output can be quadratic in a day's transfers, but the cost stays proportional to the output size:
    each day's receipts are split into time-ordered slices, and a send is only joined to slices that
    contain earlier receipts.
    """
    rows_per_slice = settings.tile_rows(legs.sparkSession)
    # Sends sort before receipts within the same second, so they only count strictly earlier receipts.
    events_df = legs.selectExpr(
        "acct",
        "txn_date",
        "txn_hour",
        "counterparty",
        "is_sent",
        "txn_timestamp",
        f"2 * txn_timestamp + int({RECEIVED}) AS tick",
    )

    def count_receipts(df: DataFrame, scan: Scan) -> DataFrame:
        return scan.through(df, receipts=("sum", f"int({RECEIVED})"))

    counted_df = scan_by_key(
        events_df,
        ["acct", "txn_date"],
        count_receipts,
        block="txn_hour",
        position="tick",
    )
    counted_df = save(counted_df.filter("receipts > 0")).rows
    last_slice_expr = f"(receipts - 1) div {rows_per_slice}"
    receipts_df = counted_df.filter(RECEIVED).selectExpr(
        "acct",
        "txn_date",
        f"{last_slice_expr} AS slice",
        "counterparty AS sender",
        "txn_timestamp AS receive_time",
    )
    sends_df = counted_df.filter(SENT).selectExpr(
        "acct",
        "txn_date",
        f"explode(sequence(0, {last_slice_expr})) AS slice",
        "counterparty AS recipient",
        "txn_timestamp AS send_time",
    )
    pairs_df = tiled_join(
        receipts_df, sends_df, ["acct", "txn_date", "slice"]
    ).selectExpr(
        "acct",
        "txn_date",
        "sender",
        "recipient",
        "receive_time",
        "send_time",
        f"(send_time - receive_time) / {SECONDS_PER_HOUR} AS time_to_forward",
    )
    return pairs_df.filter(f"time_to_forward > 0 AND time_to_forward < {max_hours}")


def find_amount_matched_forwards(
    transactions: DataFrame, max_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find sends that match the currency and amount of a receipt less than `max_seconds` earlier.

    Each send is paired with the latest matching receipt, with ties broken by the lowest sender ID.
    Receipts are forward-filled in time order, which avoids a many-to-many join on common amounts.
    """
    eligible_df = filter_inter_account_transfers(transactions).filter(
        "txn_amt > 0 AND currency_type IS NOT NULL"
    )
    events_df = explode_account_legs(eligible_df).selectExpr(
        "acct",
        "currency_type",
        "txn_amt",
        "txn_date",
        "counterparty",
        "is_sent",
        "txn_timestamp",
        f"2 * txn_timestamp + int({RECEIVED}) AS tick",
    )

    def forward_fill_receipts(df: DataFrame, scan: Scan) -> DataFrame:
        receipt_expr = value_if(
            RECEIVED, "struct(-txn_timestamp AS negated_time, counterparty AS sender)"
        )
        return scan.through(df, receipt=("min", receipt_expr))

    filled_df = scan_by_key(
        events_df,
        ["acct", "currency_type", "txn_amt"],
        forward_fill_receipts,
        position="tick",
    )
    return filled_df.filter(
        f"{SENT} AND txn_timestamp + receipt.negated_time < {max_seconds}"
    ).selectExpr(
        "acct",
        "receipt.sender",
        "counterparty AS recipient",
        "currency_type",
        "txn_amt",
        "-receipt.negated_time AS receive_time",
        "txn_timestamp AS send_time",
    )


def compute_fifo_holding_time(legs: DataFrame) -> DataFrame:
    """Compute each account's average holding time, matching sends to the oldest unspent receipts (FIFO).

    Running aggregates replace a simulated queue. The cumulative unfunded amount equals the maximum
    overdraft of the running balance, which gives the funded portion of each send; the funded total then
    determines how much of each receipt was spent. Total holding time is the cent-weighted sum of send
    times minus that of receipt times, computed in exact integer arithmetic.
    """
    is_eligible = f"NOT acct <=> counterparty AND {to_cents('txn_amt_twd')} > 0"
    per_second_exprs = {
        "cents_in": sum_where(f"{RECEIVED} AND {is_eligible}", to_cents("txn_amt_twd")),
        "cents_out": sum_where(f"{SENT} AND {is_eligible}", to_cents("txn_amt_twd")),
    }

    def compute_holding_stats(df: DataFrame, scan: Scan) -> DataFrame:
        flows_df = aggregate(
            df, ["acct", "txn_date", "txn_timestamp"], per_second_exprs
        )
        flows_df = scan.before(
            flows_df, in_before=("sum", "cents_in"), out_before=("sum", "cents_out")
        )
        flows_df = flows_df.fillna(0, ["in_before", "out_before"])
        overdraft = "greatest(0, out_before + cents_out - in_before - cents_in)"
        flows_df = scan.before(flows_df, unfunded_before=("max", overdraft))
        newly_unfunded = f"greatest(0, {overdraft} - {or_zero('unfunded_before')})"
        flows_df = extend(flows_df, {"funded": f"cents_out - {newly_unfunded}"})
        flows_df = scan.overall(flows_df, matched=("sum", "funded"))
        spent_cents = "least(cents_in, greatest(0, matched - in_before))"
        cent_seconds = (
            f"sum(CAST(funded - {spent_cents} AS DECIMAL(20)) * txn_timestamp)"
        )
        holding_exprs = {
            "matched_cents": "sum(funded)",
            "unfunded_cents": "sum(cents_out) - sum(funded)",
            "unspent_cents": "sum(cents_in) - sum(funded)",
            "avg_holding_hours": f"try_divide(double({cent_seconds}), sum(funded)) / {SECONDS_PER_HOUR}",
        }
        return aggregate_by_account(flows_df, holding_exprs)

    return scan_by_key(legs, ["acct"], compute_holding_stats)
