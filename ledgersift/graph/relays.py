"""Scatter-gather detection: account pairs that move money through multiple intermediaries.

Joining each intermediary's senders to its recipients is quadratic for hubs, and nearly all resulting pairs
have only one intermediary. Intermediaries are therefore ranked by join cost, and each account excludes its
costliest one from the join. A pair with two or more is still found through the cheapest. At most one of a
pair's intermediaries is excluded (the cheaper of its two endpoints' costliest), and a lookup join recovers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import RECEIVED, SENT, aggregate, extend, value_if
from ledgersift.operators.labels import label_accounts
from ledgersift.operators.legs import (
    explode_account_legs,
    filter_inter_account_transfers,
)
from ledgersift.scaling.hot_keys import transform_by_key
from ledgersift.scaling.joins import lookup_join, tiled_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

_PAIR_KEYS = ["source_acct", "target_acct"]
_ENDPOINT_KEYS = ["counterparty", "is_sent"]
_SIDES = ((RECEIVED, "source_acct", "in"), (SENT, "target_acct", "out"))
_RELAY_AGGREGATES = {
    "first_in": f"min({value_if(RECEIVED, 'time')})",
    "last_out": f"max({value_if(SENT, 'time')})",
    "targets": f"count_if({SENT})",
}


def _aggregate_daily_contacts(legs: DataFrame) -> DataFrame:
    time_expr = {"time": "IF(is_sent, max(txn_time_seconds), min(txn_time_seconds))"}
    return aggregate(legs, ["acct", "txn_date", *_ENDPOINT_KEYS], time_expr)


def _collect_relay_times(daily_contacts: DataFrame) -> DataFrame:
    eligible = daily_contacts.filter("IF(is_sent, time > first_in, time < last_out)")
    times_expr = {"times": "array_sort(collect_list(struct(txn_date AS day, time)))"}
    return aggregate(eligible, ["acct", "cost", *_ENDPOINT_KEYS], times_expr)


def _compute_local_relay_times(legs: DataFrame) -> DataFrame:
    """Compute join cost and eligible relay times with windows, for accounts whose legs fit in one task."""
    window_exprs = {
        name: f"{sql} OVER (PARTITION BY acct, txn_date)"
        for name, sql in _RELAY_AGGREGATES.items()
    }
    daily_contacts = extend(_aggregate_daily_contacts(legs), window_exprs).filter(
        "first_in < last_out"
    )
    return _collect_relay_times(
        extend(
            daily_contacts,
            {"cost": f"sum({value_if(RECEIVED, 'targets')}) OVER (PARTITION BY acct)"},
        )
    )


def _compute_hub_relay_times(legs: DataFrame) -> DataFrame:
    """Compute join cost and eligible relay times from daily aggregates, avoiding a window over a hub's contacts."""
    contacts = save(_aggregate_daily_contacts(legs))
    daily_stats = aggregate(
        contacts.rows,
        ["acct", "txn_date"],
        _RELAY_AGGREGATES | {"sources": f"count_if({RECEIVED})"},
    )
    cost_expr = {"cost": "sum(sources * targets) OVER (PARTITION BY acct)"}
    daily_contacts = lookup_join(
        contacts.rows,
        extend(daily_stats.filter("first_in < last_out"), cost_expr),
        ["acct", "txn_date"],
    )
    return advance(contacts, _collect_relay_times(daily_contacts)).rows


def _build_relay_edges(tx: DataFrame, alerts: DataFrame) -> MaterializedFrame:
    """Build one row per intermediary `via` and endpoint (source or target), with its daily relay `times`.

    `times` holds a source's first transfer of each day or a target's last. `via` is a struct that sorts by
    join cost, and `costliest` is the endpoint's maximum `via`. Endpoints with only one intermediary are dropped.
    """
    times = transform_by_key(
        explode_account_legs(filter_inter_account_transfers(tx)),
        ["acct"],
        _compute_local_relay_times,
        _compute_hub_relay_times,
    )
    edges = save(
        label_accounts(times, alerts).selectExpr(
            "struct(cost, acct, is_alert) AS via", *_ENDPOINT_KEYS, "times"
        )
    )
    endpoints = (
        aggregate(
            edges.rows, _ENDPOINT_KEYS, {"costliest": "max(via)", "vias": "count(*)"}
        )
        .filter("vias > 1")
        .drop("vias")
    )
    return advance(edges, lookup_join(edges.rows, endpoints, _ENDPOINT_KEYS))


def _aggregate_relay_pairs(edges: DataFrame) -> DataFrame:
    """Aggregate relays per pair, skipping each endpoint's costliest intermediary; `left_out` is the one to recheck."""
    daily_edges = edges.filter("via <> costliest").selectExpr(
        "via", *_ENDPOINT_KEYS, "costliest", "inline(times)"
    )
    sources, targets = (
        daily_edges.filter(side_filter)
        .drop("is_sent")
        .toDF("via", endpoint_col, f"{direction}_top", "day", f"{direction}_time")
        for side_filter, endpoint_col, direction in _SIDES
    )
    relays = tiled_join(sources, targets, ["via", "day"]).filter(
        "in_time < out_time AND source_acct <> target_acct"
    )
    with_excluded = extend(relays, {"left_out": "least(in_top, out_top)"})
    routes = aggregate(
        with_excluded,
        [*_PAIR_KEYS, "left_out", "via"],
        {"first_day": "min(day)", "last_day": "max(day)"},
    )
    agg_exprs = {
        "intermediary_count": "count(*)",
        "alerted_intermediaries": "sum(via.is_alert)",
        "first_day": "min(first_day)",
        "last_day": "max(last_day)",
    }
    return aggregate(routes, [*_PAIR_KEYS, "left_out"], agg_exprs)


def scatter_gather_flows(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find ordered account pairs with relays through two or more intermediaries, with counts and date ranges.

    A relay is a transfer to an intermediary followed by a strictly later transfer from it on the same day,
    involving three distinct accounts. Amounts are ignored.
    """
    edges = _build_relay_edges(tx, alerts)
    pairs = save(_aggregate_relay_pairs(edges.rows))
    enriched = pairs.rows
    for side_filter, endpoint_col, direction in _SIDES:
        lookup = edges.rows.filter(side_filter).selectExpr(
            f"counterparty AS {endpoint_col}",
            "via AS left_out",
            f"times AS {direction}_times",
        )
        enriched = lookup_join(
            enriched, lookup, [endpoint_col, "left_out"], "left", measure_on=pairs.rows
        )
    is_relayed = "paid -> exists(out_times, onward -> onward.day = paid.day AND onward.time > paid.time)"
    days_expr = {"days": f"filter(in_times, {is_relayed}).day"}
    flows = extend(enriched, days_expr).selectExpr(
        *_PAIR_KEYS,
        "intermediary_count + IF(array_size(days) > 0, 1, 0) AS intermediary_count",
        "alerted_intermediaries + IF(array_size(days) > 0, left_out.is_alert, 0) AS alerted_intermediaries",
        "least(first_day, array_min(days)) AS first_day",
        "greatest(last_day, array_max(days)) AS last_day",
    )
    result = advance(pairs, flows.filter("intermediary_count > 1"))
    edges.discard()
    return result.rows
