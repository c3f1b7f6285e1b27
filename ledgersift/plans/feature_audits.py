"""Exact order statistics for high-cardinality features, which may have one distinct value per account."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from ledgersift.functions.currency_columns import exact_names
from ledgersift.functions.formulas import (
    aggregate,
    extend,
    value_if,
    or_zero,
    aggregate_by_account,
    quoted,
    real_number,
    string_array_literal,
)
from ledgersift.operators.assembly import join_features, zero_fill_features, union_all
from ledgersift.operators.labels import label_accounts
from ledgersift.operators.reports import get_feature_columns
from ledgersift.plans.feature_tables import BASIC_FEATURES, build_basic_features
from ledgersift.scaling.joins import lookup_join
from ledgersift.scaling.ranking import ordered_ids
from ledgersift.scaling.scans import BlockwiseScan
from ledgersift.sources.scratch import save

# Smaller magnitudes are floating-point error, such as the entropy computed for a single hour.
_EPSILON = 1e-6
_PERCENTILES = (50, 99)
_BUCKETS_PER_LOG_UNIT = 64
_MAX_COLUMNS_PER_SCAN = 25


def _unpivot_features(
    table: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per account and feature, where `position` is the feature's index in `features`."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in features)
    return table.selectExpr(
        *id_columns, f"posexplode(array({values_sql})) AS (position, value)"
    )


def _with_count_below(histogram: DataFrame, count: str) -> DataFrame:
    """Add `below`, the sum of `count` over the feature's smaller values, using a prefix sum over sorted ranges."""
    ordered = ordered_ids(histogram, "position", "value")
    cumulative_df = BlockwiseScan(["position"], "id_range", "id").before(
        ordered.rows, below=("sum", count)
    )
    ordered.discard()
    return cumulative_df.fillna(0, ["below"])


def _unpivot_in_column_batches(
    materialized_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Unpivot a materialized table in column batches. Spark disables vectorized reads and codegen for wide scans."""
    return union_all(
        _unpivot_features(
            materialized_df, features[start : start + _MAX_COLUMNS_PER_SCAN]
        ).selectExpr(f"position + {start} AS position", "value")
        for start in range(0, max(len(features), 1), _MAX_COLUMNS_PER_SCAN)
    )


def _find_quantile_buckets(values_df: DataFrame) -> list[Row]:
    """Return the bucket, from `low` to `high`, that contains each percentile of each feature.

    `rank` is the quantile's 1-based rank within the bucket. Buckets are logarithmic, so their number is bounded.
    """
    bucketed_df = extend(
        values_df,
        {
            "band": f"IF(value = 0, 0, signum(value) * ceil({_BUCKETS_PER_LOG_UNIT} * ln(1 + abs(value))))"
        },
    )
    buckets_df = aggregate(
        bucketed_df,
        ["position", "band"],
        {"size": "count(*)", "low": "min(value)", "high": "max(value)"},
    )
    window_exprs = {
        "below": "sum(size) OVER (PARTITION BY position ORDER BY band) - size",
        "total": "sum(size) OVER (PARTITION BY position)",
    }
    candidates_df = extend(
        extend(buckets_df, window_exprs), {"percent": f"explode(array{_PERCENTILES})"}
    )
    ranked_df = extend(
        candidates_df, {"rank": "(percent * total + 99) DIV 100 - below"}
    )
    return (
        ranked_df.filter("rank BETWEEN 1 AND size")
        .select("position", "percent", "low", "high", "rank")
        .collect()
    )


def _compute_exact_quantiles(
    materialized_df: DataFrame, features: Sequence[str]
) -> dict[tuple[int, int], float]:
    """Return exact quantiles keyed by (position, percentile), shuffling and sorting only the values in their buckets."""
    buckets = _find_quantile_buckets(
        _unpivot_in_column_batches(materialized_df, features)
    )
    quantiles = {(bucket.position, bucket.percent): bucket.low for bucket in buckets}
    ranks_by_bucket = defaultdict(dict)
    for bucket in buckets:
        if bucket.low < bucket.high:
            ranks_by_bucket[bucket.position, bucket.low, bucket.high][
                bucket.percent
            ] = bucket.rank
    if not ranks_by_bucket:
        return quantiles
    positions, lows, highs = zip(*ranks_by_bucket)
    values_df = _unpivot_in_column_batches(
        materialized_df, [features[position] for position in positions]
    )
    in_bucket_df = values_df.filter(
        f"value BETWEEN {_lookup_by_position_sql(lows)} AND {_lookup_by_position_sql(highs)}"
    )
    ranked_df = _with_count_below(
        aggregate(in_bucket_df, ["position", "value"], {"size": "count(*)"}), "size"
    )
    rank_exprs = {
        percent: _lookup_by_position_sql(
            ranks.get(percent, 0) for ranks in ranks_by_bucket.values()
        )
        for percent in _PERCENTILES
    }
    quantile_exprs = {
        f"p{percent}": f"max({value_if(f'below < {rank}', 'value')})"
        for percent, rank in rank_exprs.items()
    }
    for bucket_index, *quantile_values in aggregate(
        ranked_df, ["position"], quantile_exprs
    ).collect():
        quantiles |= {
            (positions[bucket_index], p): value
            for p, value in zip(_PERCENTILES, quantile_values)
            if value is not None
        }
    return quantiles


def _lookup_by_position_sql(numbers: Iterable[float]) -> str:
    return f"CAST(array({', '.join(map(real_number, numbers))}) AS ARRAY<DOUBLE>)[position]"


def profile_features(table: DataFrame) -> DataFrame:
    """Return the nonzero count, range, quantiles, mean and standard deviation of each feature in a zero-filled table."""
    features = get_feature_columns(table)
    exact_name_by_column = dict(zip(table.columns, exact_names(table.schema)))
    materialized = save(table)
    summary_exprs = {
        "nonzero_accounts": f"count_if(abs(value) > {_EPSILON})",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
        "std_value": or_zero("stddev_samp(value)"),
    }
    summary_df = save(
        aggregate(
            _unpivot_in_column_batches(materialized.rows, features),
            ["position"],
            summary_exprs,
        )
    ).rows
    quantiles = sorted(_compute_exact_quantiles(materialized.rows, features).items())
    materialized.discard()
    # Adding 0 normalizes -0.0 to 0.0, since the two compare equal and either may be selected.
    quantile_exprs = {
        f"p{p}": _lookup_by_position_sql(
            value + 0 for (_, percent), value in quantiles if percent == p
        )
        for p in _PERCENTILES
    }
    return extend(summary_df, quantile_exprs).selectExpr(
        f"{string_array_literal(map(exact_name_by_column.get, features))}[position] AS feature",
        "nonzero_accounts",
        "min_value",
        *quantile_exprs,
        "max_value",
        "mean_value",
        "std_value",
    )


def audit_leakage(legs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Measure how much of each basic feature's ROC AUC comes from activity after an account's first alert.

    Alerted accounts are evaluated twice: on all legs (`all`) and without post-alert legs (`hidden`).
    Non-alerted accounts are identical in both views, so they are computed and ranked once.
    """
    labelled_df = save(label_accounts(build_basic_features(legs), alerts)).rows
    first_alerts = aggregate_by_account(alerts, {"first_alert_day": "min(event_date)"})
    alerted_legs = lookup_join(legs, first_alerts, ["acct"], "inner", alerts.count())
    pre_alert_features = build_basic_features(
        alerted_legs.filter("txn_date <= first_alert_day")
    )
    hidden_view_df = zero_fill_features(
        join_features(
            labelled_df.filter("is_alert = 1").select("acct", "is_alert"),
            pre_alert_features,
        )
    )
    views_df = extend(
        labelled_df, {"view": "IF(is_alert = 1, 'all', 'other')"}
    ).unionByName(extend(hidden_view_df, {"view": "'hidden'"}))
    count_exprs = {
        f"n_{view}": f"count_if(view = '{view}')" for view in ("all", "hidden", "other")
    }
    histogram = aggregate(
        _unpivot_features(views_df, BASIC_FEATURES, "view"),
        ["position", "value"],
        count_exprs,
    )
    mean_exprs, auc_exprs = {}, {}
    for view in ("all", "hidden"):
        pair_count_sql = f"double(sum(n_{view})) * sum(n_other)"
        mean_exprs[f"mean_alerted_{view}"] = (
            f"try_divide(sum(n_{view} * value), sum(n_{view}))"
        )
        auc_exprs[f"auc_{view}"] = (
            f"try_divide(sum(n_{view} * (below + n_other / 2)), {pair_count_sql})"
        )
    metrics_df = aggregate(
        _with_count_below(histogram, "n_other"), ["position"], mean_exprs | auc_exprs
    )
    feature_names_df = legs.sparkSession.range(1, numPartitions=1).selectExpr(
        f"posexplode({string_array_literal(BASIC_FEATURES)}) AS (position, feature)"
    )
    separation_drop_expr = {
        "separation_drop": "abs(auc_all - 0.5D) - abs(auc_hidden - 0.5D)"
    }
    return extend(
        feature_names_df.join(metrics_df, "position", "left"), separation_drop_expr
    ).drop("position")
