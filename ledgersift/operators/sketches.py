"""Approximate aggregations using fixed-size sketches, for cases where exact results are not worth a shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, percentile_approx

from ledgersift.functions.formulas import (
    RECEIVED,
    SENT,
    aggregate,
    extend,
    named,
    value_if,
    aggregate_by_account,
    sum_where,
)

# HyperLogLog precision (log2 of the bucket count), giving standard errors of about 1.1% and 0.6%.
DEGREE_PRECISION = 13
ACTIVITY_PRECISION = 15
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_DEGREE_SKETCHES = {"senders": RECEIVED, "recipients": SENT}


def _hll_sketch_sql(condition: str, account_expr: str, precision: int) -> str:
    """Return SQL for an HLL sketch of matching accounts. Keys are hashed because the sketch skips empty strings."""
    hashed_key = value_if(
        f"{condition} AND {account_expr} IS NOT NULL", f"xxhash64({account_expr})"
    )
    return f"hll_sketch_agg({hashed_key}, {precision})"


def build_degree_sketches(legs: DataFrame) -> DataFrame:
    """Build HLL sketches of each account's `senders` and `recipients`, at most 8 KB each."""
    sketch_aggs = {
        name: _hll_sketch_sql(cond, "counterparty", DEGREE_PRECISION)
        for name, cond in _DEGREE_SKETCHES.items()
    }
    return aggregate_by_account(legs, sketch_aggs)


def merge_degree_sketches(sketches: DataFrame) -> DataFrame:
    """Union the sketches into one row per account. Merging is idempotent, so repeated transfers have no effect."""
    return aggregate_by_account(
        sketches, {name: f"hll_union_agg({name})" for name in _DEGREE_SKETCHES}
    )


def estimate_degrees(sketches: DataFrame) -> DataFrame:
    """Read the distinct senders and recipients off the sketches."""
    return sketches.selectExpr(
        "acct",
        "hll_sketch_estimate(senders) AS in_degree_estimate",
        "hll_sketch_estimate(recipients) AS out_degree_estimate",
    )


def estimate_active_accounts(
    transactions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return each ledger day's transfer count and the estimated active accounts in each trailing window.

    The ledger is aggregated to one sketch per day; each window is the union of its daily sketches.
    """
    legs = extend(transactions, {"is_sent": "explode(array(true, false))"})
    daily_aggs = {
        "transfers": "count_if(is_sent)",
        "accounts": _hll_sketch_sql(
            "true", "IF(is_sent, from_acct, to_acct)", ACTIVITY_PRECISION
        ),
    }
    daily_sketches = aggregate(legs, ["txn_date"], daily_aggs)
    exploded = extend(
        daily_sketches, {"age": f"explode(sequence(0L, {max(window_days) - 1}))"}
    )
    window_aggs = {
        "transfer_count": sum_where("age = 0", "transfers"),
        **{
            f"active_{days}d": f"hll_sketch_estimate(hll_union_agg({value_if(f'age < {days}', 'accounts')}))"
            for days in window_days
        },
    }
    by_end_day = aggregate(
        extend(exploded, {"end_day": "txn_date + age"}), ["end_day"], window_aggs
    )
    return by_end_day.filter("transfer_count > 0").selectExpr(
        "int(end_day) AS txn_date", *window_aggs
    )


def estimate_amount_quantiles(
    transactions: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count and approximate quantiles of non-null amounts per channel. Quantiles are observed values."""
    non_null = transactions.dropna(subset=["txn_amt_twd"]).withColumnRenamed(
        "channel_type", "channel_code"
    )
    summary = non_null.groupBy("channel_code").agg(
        count("*").alias("amount_count"),
        percentile_approx(
            "txn_amt_twd", list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("found"),
    )
    quantile_exprs = {name: f"found[{index}]" for index, name in enumerate(quantiles)}
    return summary.select("channel_code", "amount_count", *named(quantile_exprs))


def find_hub_accounts(legs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the heavy hitters: accounts with at least `min_share` of all rows in a direction.

    The first pass counts rows per hash bucket. Only buckets that reach the threshold can contain a hub,
    and there are at most 1 / `min_share` of them per direction, so they are broadcast and a second
    pass counts only their accounts. The resulting counts are exact.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError("min_share must be between 0.00001 and 1.")
    bucket_expr = f"pmod(xxhash64(acct), {math.ceil(32 / min_share)})"
    hashed = legs.selectExpr("direction", "acct", f"{bucket_expr} AS bucket")
    buckets = aggregate(hashed, ["direction", "bucket"], {"bucket_rows": "count(*)"})
    buckets = extend(
        buckets, {"total_rows": "sum(bucket_rows) OVER (PARTITION BY direction)"}
    )
    threshold = f"total_rows * {min_share:.10f}BD"
    candidates = hashed.join(
        broadcast(buckets.filter(f"bucket_rows >= {threshold}")),
        ["direction", "bucket"],
    )
    count_aggs = {"estimated_count": "count(*)", "total_rows": "max(total_rows)"}
    return aggregate(candidates, ["direction", "acct"], count_aggs).filter(
        f"estimated_count >= {threshold}"
    )
