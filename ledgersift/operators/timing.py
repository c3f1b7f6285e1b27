"""Per-account timing features: gaps between transfers, bursts and hour-of-day entropy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgersift.functions.fields import SECONDS_PER_HOUR
from ledgersift.functions.formulas import (
    SqlExpressions,
    aggregate,
    extend,
    named,
    value_if,
    or_zero,
    aggregate_by_account,
    ratio,
    sum_where,
    bigint_literal,
)
from ledgersift.operators.bounds import LedgerBounds
from ledgersift.operators.forwarding import with_forwarding
from ledgersift.operators.legs import FLOWS, SUMMED_FLOWS, aggregate_account_seconds
from ledgersift.scaling.hot_keys import HotKeys, HotKeyLayout
from ledgersift.scaling.scans import Scan, scan_by_key

# Transfers less than this many seconds apart belong to the same burst.
BURST_SECONDS = SECONDS_PER_HOUR
# Added to each share before taking its logarithm, to avoid log(0).
ENTROPY_EPSILON = 1e-10

# Each account has three timelines: sent transfers, received transfers, and both combined.
_TIMELINE_COUNTS = {
    "sent": "sent_count",
    "received": "received_count",
    "all": "sent_count + received_count",
}


def build_account_timeline(
    legs: DataFrame, hot_keys: HotKeys | HotKeyLayout | None = None
) -> DataFrame:
    """Compute the gaps between consecutive transfers on each account's three timelines.

    A row represents `<timeline>_count` transfers, each `<timeline>_gap` seconds after the previous one;
    the gap is null for a timeline's first transfer. Each active second has one row for its first transfer
    and a second row, with a gap of 0, for any others. Forwarding columns are set only on the first row.
    """

    def add_lag_columns(legs_subset: DataFrame, scan: Scan) -> DataFrame:
        lag_aggs = {
            f"{timeline}_previous": ("max", value_if(f"{count} > 0", "txn_timestamp"))
            for timeline, count in _TIMELINE_COUNTS.items()
        }
        return with_forwarding(
            scan.before(aggregate_account_seconds(legs_subset), **lag_aggs)
        )

    account_seconds = scan_by_key(legs, ["acct"], add_lag_columns, hot=hot_keys)
    is_first_expr = (
        f"explode(IF({_TIMELINE_COUNTS['all']} > 1, array(true, false), array(true)))"
    )
    output_exprs = {}
    for timeline, count in _TIMELINE_COUNTS.items():
        output_exprs[f"{timeline}_count"] = (
            f"IF(is_first, least({count}, 1), greatest({count} - 1, 0))"
        )
        output_exprs[f"{timeline}_gap"] = f"""CASE
            WHEN is_first AND {count} > 0 THEN txn_timestamp - {timeline}_previous
            WHEN NOT is_first AND {count} > 1 THEN 0 END"""
    for column in ("forward_pairs", "forward_seconds", "completes_pass_through"):
        output_exprs[column] = value_if("is_first", column)
    return extend(account_seconds, {"is_first": is_first_expr}).select(
        "acct", *named(output_exprs)
    )


def _gap_statistics(timeline: str, bounds: LedgerBounds) -> dict[str, str]:
    """Return aggregates for one timeline's gap statistics, which are null if the timeline is empty.

    A single transfer has no gap, so the standard deviation is 0 and the rest default to the ledger's span.
    """
    gap = f"{timeline}_gap"
    gap_count = f"(sum({timeline}_count) - 1)"
    # Each positive gap has its own row; zero gaps are combined into the variance as a separate group.
    positive_gap = f"nullif({gap}, 0)"
    zero_share = f"try_divide({gap_count} - count({positive_gap}), {gap_count})"
    sum_sq_dev = f"count({positive_gap}) * (var_pop({positive_gap}) + pow(avg({positive_gap}), 2) * {zero_share})"
    span = bigint_literal(bounds.span_seconds)
    statistics = {
        "avg": f"coalesce(try_divide(sum({gap}), {gap_count}), {span})",
        "std": or_zero(f"sqrt(try_divide({sum_sq_dev}, {gap_count} - 1))"),
        "min": f"coalesce(min({gap}), {span})",
        # Gaps sum to at most the span, so `percentile` buffers fewer than sqrt(2 * span) distinct values.
        "median": f"coalesce(percentile({gap}, 0.5, {timeline}_count), {span})",
    }
    return {
        name: value_if(f"{gap_count} >= 0", formula)
        for name, formula in statistics.items()
    }


def direction_gap_formulas(bounds: LedgerBounds) -> dict[str, str]:
    """Return gap aggregates for sent and received transfers, over the output of `build_account_timeline`."""
    return {
        f"{name}_time_between_{timeline}": _gap_statistics(timeline, bounds)[name]
        for timeline in ("sent", "received")
        for name in ("avg", "std", "min")
    }


def timeline_gap_formulas(bounds: LedgerBounds) -> dict[str, str]:
    """Return gap aggregates for the combined timeline, over the output of `build_account_timeline`."""
    statistics = _gap_statistics("all", bounds)
    return {
        f"{name}_time_between_all_txns": statistics[name]
        for name in ("avg", "std", "median")
    }


_BURST_GAP_COUNT = sum_where(f"all_gap < {BURST_SECONDS}", "all_count")
BURSTS = {
    "burst_txn_count": _BURST_GAP_COUNT,
    "burst_txn_ratio": ratio(_BURST_GAP_COUNT, "sum(all_count)"),
}


def direction_gap_stats(legs: DataFrame, bounds: LedgerBounds) -> DataFrame:
    """Compute the mean, standard deviation and minimum of the seconds between transfers, per direction."""
    return aggregate_by_account(
        build_account_timeline(legs), direction_gap_formulas(bounds)
    )


def timeline_gaps(legs: DataFrame, bounds: LedgerBounds) -> DataFrame:
    """Compute the mean, standard deviation and exact median of the seconds between transfers in either direction."""
    return aggregate_by_account(
        build_account_timeline(legs), timeline_gap_formulas(bounds)
    )


def bursts(legs: DataFrame) -> DataFrame:
    """Compute the count and share of transfers made less than an hour after the previous one."""
    return aggregate_by_account(build_account_timeline(legs), BURSTS)


def gap_quantiles(legs: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute nearest-rank quantiles of the combined timeline's gaps, for accounts with at least one gap.

    Quantiles are computed from a histogram of gap lengths, which stays small even for the busiest account.
    """
    gaps = build_account_timeline(legs).filter("all_gap IS NOT NULL")
    histogram = aggregate(gaps, ["acct", "all_gap"], {"gaps": "sum(all_count)"})
    window_exprs = {
        "gaps_up_to": "sum(gaps) OVER (PARTITION BY acct ORDER BY all_gap)",
        "gaps_in_all": """sum(gaps) OVER (PARTITION BY acct ORDER BY all_gap
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""",
    }
    quantile_aggs = {
        name: f"min({value_if(f'gaps_up_to >= {quantile!r}D * gaps_in_all', 'all_gap')})"
        for name, quantile in quantiles.items()
    }
    return aggregate_by_account(
        extend(histogram, window_exprs), {"gap_count": "sum(gaps)", **quantile_aggs}
    )


def aggregate_hourly_runs(legs: DataFrame) -> DataFrame:
    """Aggregate time range and flows per account and hour. Gaps within an hour are too short to end a burst."""
    bucketed = extend(legs, {"hour": f"floor(txn_timestamp / {BURST_SECONDS})"})
    range_aggs = {"start_time": "min(txn_timestamp)", "end_time": "max(txn_timestamp)"}
    return aggregate(bucketed, ["acct", "hour"], range_aggs | FLOWS).drop("hour")


def merge_adjacent_runs(runs: DataFrame, extra_aggs: SqlExpressions) -> DataFrame:
    """Sessionize each account's runs, merging those that overlap or are less than an hour apart.

    `extra_aggs` are also computed for each merged run. The output can be merged again with new runs,
    and an account has at most one run per hour.
    """
    window_spec = "PARTITION BY acct ORDER BY start_time"
    max_previous_end = f"max(end_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_start_flag = extend(
        runs, {"opens": f"IF(start_time - {max_previous_end} < {BURST_SECONDS}, 0, 1)"}
    )
    with_run_id = extend(with_start_flag, {"run": f"sum(opens) OVER ({window_spec})"})
    range_aggs = {"start_time": "min(start_time)", "end_time": "max(end_time)"}
    return aggregate(
        with_run_id, ["acct", "run"], {**range_aggs, **SUMMED_FLOWS, **extra_aggs}
    ).drop("run")


def _entropy(share_column: str) -> str:
    return f"-sum({share_column} * log2({share_column} + {ENTROPY_EPSILON}))"


HOUR_COUNTS = {name: FLOWS[name] for name in ("sent_count", "received_count")}
HOUR_SHARES = {
    f"{direction}_share": f"try_divide({direction}_count, sum({direction}_count) OVER (PARTITION BY acct))"
    for direction in ("sent", "received")
}
HOUR_ENTROPY = {
    "hour_entropy_sent": _entropy("sent_share"),
    "hour_entropy_received": _entropy("received_share"),
    "hour_entropy_avg": f"({or_zero(_entropy('sent_share'))} + {or_zero(_entropy('received_share'))}) / 2",
}


def hour_entropy(legs: DataFrame) -> DataFrame:
    """Compute the entropy, in bits, of the hours of day at which each account sends and receives."""
    hourly_counts = aggregate(legs, ["acct", "txn_hour"], HOUR_COUNTS)
    return aggregate_by_account(extend(hourly_counts, HOUR_SHARES), HOUR_ENTROPY)
