"""Labelled feature tables at owner and transfer grain, plus per-account counterparty aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import (
    RECEIVED,
    SENT,
    aggregate,
    extend,
    named,
    value_if,
    or_zero,
    aggregate_by_account,
    replace_columns,
)
from ledgersift.graph.components import same_owner_groups
from ledgersift.operators.assembly import join_features, zero_fill_features, union_all
from ledgersift.operators.labels import LABEL_HORIZON, label_accounts, with_alert_days
from ledgersift.operators.legs import (
    SUMMED_FLOWS,
    aggregate_account_days,
    explode_account_legs,
    filter_inter_account_transfers,
)
from ledgersift.plans.feature_tables import BASIC_FEATURES, build_basic_features
from ledgersift.scaling.hot_keys import HotKeys, Transform, transform_by_key
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, save

_ACCOUNT_COLUMN_BY_ROLE = {"sender": "from_acct", "receiver": "to_acct"}
# SQL expressions for a single leg's contribution to each account flow metric.
_PER_LEG_FLOWS = {
    "sent_count": f"bigint({SENT})",
    "received_count": f"bigint({RECEIVED})",
    "sent_twd": value_if(SENT, "txn_amt_twd"),
    "received_twd": value_if(RECEIVED, "txn_amt_twd"),
}


def build_owner_features(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build the basic features per owner, defined as a connected component of the self-transfer graph.

    Transfers between an owner's accounts are excluded regardless of their self-transfer flag, so an owner
    with no other transfers gets zero-filled features. Degrees count distinct owners, and an owner is
    labelled positive if any of its accounts has an alert.
    """
    owner_groups = save(same_owner_groups(tx, alerts)).rows
    owner_lookup = owner_groups.filter("acct <> owner_id").select("acct", "owner_id")
    lookup_count = owner_lookup.count()
    owner_tx = tx.select(*_ACCOUNT_COLUMN_BY_ROLE.values(), "txn_date", "txn_amt_twd")
    for acct_col in _ACCOUNT_COLUMN_BY_ROLE.values():
        joined = lookup_join(
            owner_tx,
            owner_lookup.toDF(acct_col, "owner_id"),
            [acct_col],
            "left",
            lookup_count,
            measure_on=tx,
        )
        owner_tx = replace_columns(
            joined, {acct_col: f"coalesce(owner_id, {acct_col})"}
        ).drop("owner_id")
    inter_owner_tx = save(owner_tx.filter("(from_acct = to_acct) IS NOT TRUE")).rows
    features = join_features(
        owner_groups.filter("acct = owner_id"),
        build_basic_features(explode_account_legs(inter_owner_tx)),
    )
    label_expr = "int(alerted_in_group > 0) AS is_alert"
    return zero_fill_features(
        features.selectExpr("owner_id", "group_size", *BASIC_FEATURES, label_expr)
    )


def build_counterparty_features(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Average the basic features of each account's senders and, separately, of its recipients.

    Edges are deduplicated and self-loops excluded, so each counterparty counts once per mean. Partial
    aggregation runs map-side after the feature join, so a hub receives one partial sum per task instead
    of one row per counterparty.
    """
    basic_features = save(build_basic_features(explode_account_legs(tx)))
    edges = save(
        filter_inter_account_transfers(tx)
        .select(*_ACCOUNT_COLUMN_BY_ROLE.values())
        .distinct()
    ).rows
    counterparty_features = basic_features.rows.withColumnRenamed(
        "acct", "counterparty"
    )
    enriched_legs = lookup_join(
        explode_account_legs(edges),
        counterparty_features,
        ["counterparty"],
        "inner",
        basic_features.count,
    )
    role_filters = {"sender": RECEIVED, "recipient": SENT}
    counts = {
        f"{role}_count": f"count_if({condition})"
        for role, condition in role_filters.items()
    }
    means = {
        f"{role}s_{name}": f"avg({value_if(condition, name)})"
        for role, condition in role_filters.items()
        for name in BASIC_FEATURES
    }
    features = join_features(
        basic_features.rows.select("acct"),
        aggregate_by_account(enriched_legs, counts | means),
    )
    return label_accounts(zero_fill_features(features), alerts)


def _over_prior_days(agg_expr: str, *keys: str) -> str:
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"{agg_expr} OVER (PARTITION BY {', '.join(keys)} ORDER BY txn_date {frame})"


def _add_daily_flows(legs: DataFrame) -> DataFrame:
    """Add daily flow totals to the first leg of each account and day, leaving them null on the other legs."""
    window = "OVER (PARTITION BY acct ORDER BY txn_date)"
    with_totals = extend(
        legs,
        {
            name: f"sum({sql}) OVER (PARTITION BY acct, txn_date)"
            for name, sql in _PER_LEG_FLOWS.items()
        },
    )
    flagged = extend(
        with_totals, {"is_first": f"row_number() {window} = rank() {window}"}
    )
    return replace_columns(
        flagged, {name: value_if("is_first", name) for name in _PER_LEG_FLOWS}
    ).drop("is_first")


def _history(role: str) -> dict[str, str]:
    """Return role-prefixed expressions for an account's cumulative flows and last active day, using prior days only."""
    exprs = {
        name: or_zero(_over_prior_days(sql, "acct"))
        for name, sql in SUMMED_FLOWS.items()
    }
    exprs["last_active_day"] = _over_prior_days("max(txn_date)", "acct")
    return {
        f"{role}_{name}": value_if("acct IS NOT NULL AND txn_date IS NOT NULL", sql)
        for name, sql in exprs.items()
    }


def _add_daily_pair_counts(sends: DataFrame) -> DataFrame:
    join_keys = ["acct", "to_acct", "txn_date"]
    daily_counts = aggregate(
        sends.dropna(subset=join_keys), join_keys, {"transfers": "count(*)"}
    )
    prior_count_exprs = {
        "pair_count": _over_prior_days("sum(transfers)", "acct", "to_acct")
    }
    pair_counts = save(
        daily_counts.select(*join_keys, *named(prior_count_exprs)).dropna()
    )
    return lookup_join(sends, pair_counts.rows, join_keys, "left", pair_counts.count)


def _add_account_history(
    rows: DataFrame,
    role: str,
    legs: DataFrame,
    hubs: HotKeys,
    hub_days: MaterializedFrame,
    add_label: Transform,
) -> DataFrame:
    """Add the history and label of the account in `role` to each transfer, plus `pair_count` for the sender role.

    The transfers already serve as that account's legs in one direction, so only the `legs` in the opposite
    direction are unioned in and shuffled with them.
    """
    is_sender = role == "sender"
    is_transfer = f"is_sent = {is_sender}"

    def transform_regular_keys(df: DataFrame) -> DataFrame:
        transfers = (
            extend(_add_daily_flows(df), _history(role))
            .filter(is_transfer)
            .drop(*_PER_LEG_FLOWS)
        )
        pair_count_exprs = {
            "pair_count": _over_prior_days("count(txn_date)", "acct", "to_acct")
        }
        return add_label(
            extend(transfers, pair_count_exprs) if is_sender else transfers
        )

    def transform_hot_keys(df: DataFrame) -> DataFrame:
        transfers = (
            _add_daily_pair_counts(df.filter(is_transfer))
            if is_sender
            else df.filter(is_transfer)
        )
        hub_history = add_label(
            hub_days.rows.select("acct", "txn_date", *named(_history(role)))
        )
        return lookup_join(
            transfers, hub_history, ["acct", "txn_date"], "left", hub_days.count
        )

    role_legs = extend(
        rows.withColumnRenamed(_ACCOUNT_COLUMN_BY_ROLE[role], "acct"),
        {"is_sent": str(is_sender)},
    )
    enriched = transform_by_key(
        union_all([role_legs, legs.filter(f"NOT ({is_transfer})")]),
        ["acct"],
        transform_regular_keys,
        transform_hot_keys,
        hubs,
    )
    return enriched.drop("is_sent").withColumnsRenamed(
        {"acct": _ACCOUNT_COLUMN_BY_ROLE[role], "is_alert": f"{role}_is_alert"}
    )


def transfer_features(
    tx: DataFrame, alerts: DataFrame, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Return each transfer with point-in-time sender, receiver and pair features computed from prior days.

    `is_alert` indicates whether either account has an alert in the next `horizon` days. A null account has
    null history features. Transfers are shuffled once by sender and once by receiver to compute history
    with window functions. To avoid skewed window partitions, hub history is pre-aggregated by day and
    joined instead.
    """
    legs = explode_account_legs(tx).select("acct", "is_sent", "txn_date", "txn_amt_twd")
    hubs = HotKeys.measure(
        tx.selectExpr("explode(array(from_acct, to_acct)) AS acct"), ["acct"]
    )
    hub_days = save(aggregate_account_days(legs.filter(hubs.is_hot)))
    label_exprs = {
        "is_alert": f"exists(alert_days, day -> bigint(day) - txn_date BETWEEN 1 AND {horizon})"
    }

    def add_label(df: DataFrame) -> DataFrame:
        return extend(with_alert_days(df, alerts), label_exprs).drop("alert_days")

    transfer_cols = [
        *_ACCOUNT_COLUMN_BY_ROLE.values(),
        "txn_date",
        "txn_time",
        "txn_amt_twd",
    ]
    transfers = tx.select(transfer_cols)
    for role in _ACCOUNT_COLUMN_BY_ROLE:
        transfers = _add_account_history(
            transfers, role, legs, hubs, hub_days, add_label
        )
    return transfers.selectExpr(
        *transfer_cols,
        *(name for role in _ACCOUNT_COLUMN_BY_ROLE for name in _history(role)),
        f"{value_if('from_acct IS NOT NULL AND to_acct IS NOT NULL', or_zero('pair_count'))} AS pair_count",
        "IF(sender_is_alert OR receiver_is_alert, 1, 0) AS is_alert",
    )
