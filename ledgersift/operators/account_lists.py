"""Timeline, counterparty, currency and hour features for non-hub accounts, from a single aggregation of their legs.

Each account's timestamps, days, counterparties, hours and currencies are collected into arrays on one row, and
the features are derived from those arrays. This sorts the legs once, whereas group-bys and windows would re-sort
and re-hash them for each feature family. A hub's arrays would not fit in a row, so hubs must use the group-by path.

SQL lambdas in this module reference only their own arguments. Spark may inline a column's expression, and
inside a lambda that expression would be re-evaluated for every element.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgersift.functions.currency_columns import build_currency_labels
from ledgersift.functions.fields import SECONDS_PER_DAY, SECONDS_PER_HOUR
from ledgersift.functions.formulas import (
    DIRECTIONS,
    RECEIVED,
    SqlExpressions,
    extend,
    value_if,
    or_zero,
    aggregate_by_account,
    quoted,
    ratio,
    bigint_literal,
)
from ledgersift.operators.bounds import LedgerBounds
from ledgersift.operators.currency import (
    LIFETIME_COLUMNS,
    RECENT_COLUMNS,
    with_currency_index,
)
from ledgersift.operators.timing import BURST_SECONDS, ENTROPY_EPSILON

# Two ticks per second (even for sends, odd for receipts), so a send sorts only after strictly earlier receipts.
_TICKS_PER_DAY = 2 * SECONDS_PER_DAY
_CURRENCY_ARRAY_BY_COUNT = {
    "sent_total": "sent_codes",
    "received_total": "received_codes",
    "both_total": "all_codes",
    "both_last_7d": "recent_codes",
}


def _collect_list_where(condition: str, value: str) -> str:
    # Avoid a FILTER clause: Spark looks it up for every row, at a cost that grows with the number of aggregates.
    return f"collect_list({value_if(condition, value)})"


def _collect_sorted_where(condition: str, value: str) -> str:
    return f"sort_array({_collect_list_where(condition, value)})"


def _total(values: str, term: str = "x") -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + {term})"


def _array_scalar_op(values: str, operator: str, operand: str) -> str:
    return f"zip_with({values}, array_repeat({operand}, size({values})), (x, y) -> x {operator} y)"


def _array_tail(values: str) -> str:
    return f"slice({values}, 2, size({values}))"


def _array_diff(values: str) -> str:
    without_last = f"slice({values}, 1, greatest(size({values}) - 1, 0))"
    return f"zip_with({_array_tail(values)}, {without_last}, (x, y) -> x - y)"


def _run_boundaries(values: str) -> str:
    """Build SQL for 0 followed by the end offset of each run in a sorted array. Differences give the value counts."""
    equals_next = f"zip_with({values}, {_array_tail(values)}, (x, y) -> x = y)"
    run_ends = (
        f"array_remove(transform({equals_next}, (x, place) -> IF(x, 0, place + 1)), 0)"
    )
    return f"concat(array(0), IF(get({values}, 0) = try_element_at({values}, -1), array(size({values})), {run_ends}))"


def _hour_boundaries(hours: str) -> str:
    """Build SQL for the run boundaries of sorted hours.

    There are few enough hours to look each up with `array_position`, which supports codegen, unlike a lambda.
    """
    run_starts = ", ".join(
        f"array_position({hours}, {hour})"
        for hour in range(SECONDS_PER_DAY // SECONDS_PER_HOUR)
    )
    return f"array_remove(array({run_starts}, size({hours}) + 1), 0)"


def _array_aggregations(currency_col: str) -> dict[str, str]:
    aggs = {
        "ticks": "sort_array(collect_list(tick))",
        "recent_codes": _collect_list_where("is_recent", currency_col),
    }
    for side, is_side in DIRECTIONS.items():
        columns = {
            "times": "txn_timestamp",
            "partners": "counterparty",
            "hours": "txn_hour",
            "codes": currency_col,
        }
        aggs |= {
            f"{side}_{name}": _collect_sorted_where(is_side, column)
            for name, column in columns.items()
        }
        recent, after_cutoff = (
            _collect_list_where(f"{flag} AND {is_side}", "counterparty")
            for flag in ("is_recent", "is_later")
        )
        aggs[f"{side}_recent_partners"] = (
            f"bigint(size(array_except({recent}, {after_cutoff})))"
        )
        aggs[f"{side}_last_unknown"] = (
            f"max({value_if(f'{is_side} AND counterparty IS NULL', 'txn_date')})"
        )
    days = (_collect_list_where(is_side, "txn_date") for is_side in DIRECTIONS.values())
    return aggs | {"two_way_days": f"bigint(size(array_intersect({', '.join(days)})))"}


def _forwarding_stats_sql() -> str:
    """Build SQL that counts same-day `pairs` of a receipt and a later send, and sums their delays in `seconds`.

    The accumulator tracks the `midnight` after the latest receipt, that day's number of `receipts`, and the
    total `ticks` from those receipts until midnight.
    """

    def build_state(
        midnight: str,
        receipts: str,
        ticks: str,
        pairs: str = "s.pairs",
        seconds: str = "s.seconds",
    ) -> str:
        day_fields = f"'midnight', {midnight}, 'receipts', {receipts}, 'ticks', {ticks}"
        return f"named_struct({day_fields}, 'pairs', {pairs}, 'seconds', {seconds})"

    ticks_to_midnight = f"({_TICKS_PER_DAY} - pmod(tick, {_TICKS_PER_DAY}))"
    delay_seconds = "(s.ticks - s.receipts * (s.midnight - tick - 1)) / 2"
    on_first_receipt = build_state(
        f"tick + {ticks_to_midnight}", "1L", ticks_to_midnight
    )
    on_next_receipt = build_state(
        "s.midnight", "s.receipts + 1", "s.ticks + s.midnight - tick"
    )
    on_send = build_state(
        "s.midnight",
        "s.receipts",
        "s.ticks",
        "s.pairs + s.receipts",
        f"s.seconds + {delay_seconds}",
    )
    next_state = f"""IF(tick < s.midnight,
        IF((tick & 1) = 1, {on_next_receipt}, {on_send}), IF((tick & 1) = 1, {on_first_receipt}, s))"""
    initial_state = build_state(bigint_literal(None), "0L", "0L", "0L", "0D")
    return value_if(
        "two_way_days > 0",
        f"aggregate(ticks, {initial_state}, (s, tick) -> {next_state})",
    )


def _gap_statistics(side: str, bounds: LedgerBounds) -> dict[str, str]:
    times = f"{side}_times"
    gaps = f"{side}_gaps"
    span = bigint_literal(bounds.span_seconds)
    mean = f"try_divide(try_element_at({times}, -1) - get({times}, 0), size({gaps}))"
    sum_of_squares = _total(_array_scalar_op(gaps, "-", mean), "x * x")
    median = f"(get({gaps}, int((size({gaps}) - 1) DIV 2)) + get({gaps}, int(size({gaps}) DIV 2))) / 2"
    statistics = {
        "avg": f"coalesce({mean}, {span})",
        "std": f"IF(size({gaps}) > 1, sqrt({sum_of_squares} / (size({gaps}) - 1)), 0D)",
        "min": f"coalesce(array_min({gaps}), {span})",
        "median": f"coalesce({median}, {span})",
    }
    return {
        name: value_if(f"size({times}) > 0", expr) for name, expr in statistics.items()
    }


def _timeline_features(bounds: LedgerBounds) -> dict[str, str]:
    burst_count = f"bigint(size(filter(all_gaps, x -> x < {BURST_SECONDS})))"
    pair_count = "nullif(forwarded.pairs, 0)"
    gap_stats = {side: _gap_statistics(side, bounds) for side in (*DIRECTIONS, "all")}
    return {
        **{
            f"{name}_time_between_{side}": gap_stats[side][name]
            for side in DIRECTIONS
            for name in ("avg", "std", "min")
        },
        **{
            f"{name}_time_between_all_txns": gap_stats["all"][name]
            for name in ("avg", "std", "median")
        },
        "burst_txn_count": burst_count,
        "burst_txn_ratio": ratio(burst_count, "size(all_times)"),
        "pass_through_day_count": "nullif(two_way_days, 0)",
        "fast_forward_count": pair_count,
        "fast_forward_ratio": ratio(pair_count, "size(received_times)"),
        "avg_time_to_forward_hours": f"forwarded.seconds / {pair_count} / {SECONDS_PER_HOUR}",
    }


def _partner_features(bounds: LedgerBounds) -> dict[str, str]:
    features = {}
    for side, degree, role in (
        ("sent", "out_degree", "recipient"),
        ("received", "in_degree", "sender"),
    ):
        counts = f"{side}_partners_counts"
        recent = f"{side}_recent_partners"
        rank_weighted_sum = _total(
            f"transform(sort_array({counts}), (x, place) -> (2D * place + 1) * x)"
        )
        uniform_sum = f"(double(size({counts})) * size({side}_partners))"
        features |= {
            degree: value_if(f"size({side}_times) > 0", f"bigint(size({counts}))"),
            f"unique_{role}s_last_7d": value_if(
                f"{recent} > 0 OR {bounds.within(7, f'{side}_last_unknown')}", recent
            ),
            f"{role}_concentration_gini": f"try_divide({rank_weighted_sum} - {uniform_sum}, {uniform_sum})",
        }
    return features


def _currency_features(currencies: Sequence[str]) -> dict[str, str]:
    def count_occurrences(codes: str, index: int) -> str:
        return f"IF(array_contains({codes}, {index}), size({codes}) - size(array_remove({codes}, {index})), 0L)"

    counts = {
        template.format(label): count_occurrences(
            _CURRENCY_ARRAY_BY_COUNT[count_name], index
        )
        for index, label in build_currency_labels(currencies).items()
        for template, count_name in (LIFETIME_COLUMNS | RECENT_COLUMNS).items()
    }
    return counts | {
        "currency_diversity": "bigint(size(all_codes_counts))",
        "dominant_currency_ratio": ratio(
            "array_max(all_codes_counts)", "size(all_codes)"
        ),
        "currency_diversity_last_7d": "bigint(size(array_distinct(recent_codes)))",
    }


def _hour_entropy(side: str) -> str:
    probabilities = _array_scalar_op(f"{side}_hours_counts", "/", f"size({side}_hours)")
    return value_if(
        f"size({side}_hours) > 0",
        "-" + _total(probabilities, f"x * log2(x + {ENTROPY_EPSILON})"),
    )


def compute_array_features(
    legs: DataFrame,
    bounds: LedgerBounds,
    currencies: Sequence[str],
    extra_aggs: SqlExpressions,
) -> DataFrame:
    """Return one row per account with the `timing`, `forwarding`, `network` and `currency` features, preserving nulls.

    Additional aggregations of the legs in `extra_aggs` are computed in the same pass.
    """
    currency_col = "code_number" if currencies else "currency_type"
    leg_exprs = {
        "tick": f"2 * txn_timestamp + int({RECEIVED})",
        "is_recent": bounds.within(7),
        "is_later": f"txn_date > {bounds.cutoff}",
    }
    accounts = aggregate_by_account(
        extend(with_currency_index(legs, currencies), leg_exprs),
        {**extra_aggs, **_array_aggregations(currency_col)},
    )
    boundary_fns = dict.fromkeys(
        ("sent_partners", "received_partners", "all_codes"), _run_boundaries
    )
    boundary_fns |= dict.fromkeys(("sent_hours", "received_hours"), _hour_boundaries)
    merged_arrays = {
        f"all_{name}": f"sort_array(concat(sent_{name}, received_{name}))"
        for name in ("times", "codes")
    }
    intermediate_exprs = {
        **{
            f"{name}_borders": boundary_fn(name)
            for name, boundary_fn in boundary_fns.items()
        },
        **{f"{side}_gaps": _array_diff(f"{side}_times") for side in DIRECTIONS},
        "all_gaps": f"sort_array({_array_diff('all_times')})",
        "forwarded": _forwarding_stats_sql(),
    }
    counts = {f"{name}_counts": _array_diff(f"{name}_borders") for name in boundary_fns}
    entropies = {f"hour_entropy_{side}": _hour_entropy(side) for side in DIRECTIONS}
    features = (
        _timeline_features(bounds)
        | _partner_features(bounds)
        | _currency_features(currencies)
        | entropies
    )
    with_features = reduce(
        extend, (merged_arrays, intermediate_exprs, counts, features), accounts
    )
    mean_entropy = f"({' + '.join(map(or_zero, entropies))}) / 2 AS hour_entropy_avg"
    return with_features.selectExpr(
        "acct", *map(quoted, [*extra_aggs, *features]), mean_entropy
    )
