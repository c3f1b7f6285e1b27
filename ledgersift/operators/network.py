"""Per-account counterparty features: degree, concentration and exposure to alerted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import (
    DIRECTIONS,
    RECEIVED,
    SENT,
    aggregate,
    extend,
    value_if,
    or_zero,
    aggregate_by_account,
    sum_where,
)
from ledgersift.operators.assembly import join_features, zero_fill_features
from ledgersift.operators.bounds import LedgerBounds
from ledgersift.operators.labels import flag_alerted
from ledgersift.operators.legs import (
    explode_account_legs,
    get_distinct_accounts,
    filter_inter_account_transfers,
)
from ledgersift.scaling.hot_keys import HotKeys, HotKeyLayout, transform_by_key
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save


def _count_partners_where(condition: str) -> str:
    return f"sum({value_if(condition, 'partners')})"


def _gini(condition: str) -> str:
    """Return SQL for the Gini coefficient (half the relative mean absolute difference) of edge transfer counts."""
    transfers = f"sum({value_if(condition, 'double(partners) * transfers')})"
    return f"try_divide(sum({value_if(condition, 'excess')}), {_count_partners_where(condition)} * {transfers})"


DEGREES = {
    "in_degree": _count_partners_where(RECEIVED),
    "out_degree": _count_partners_where(SENT),
}
EDGE_TRANSFERS = {
    f"{direction}_count": f"sum({value_if(condition, 'transfers')})"
    for direction, condition in DIRECTIONS.items()
}
CONCENTRATION = {
    "recipient_concentration_gini": _gini(SENT),
    "sender_concentration_gini": _gini(RECEIVED),
}


def recent_partner_formulas(bounds: LedgerBounds, days: int) -> dict[str, str]:
    """Return aggregates over edges that count distinct recipients and senders in the last `days` days."""
    is_recent = bounds.within(days, "last_day")
    return {
        f"unique_recipients_last_{days}d": _count_partners_where(
            f"{SENT} AND {is_recent}"
        ),
        f"unique_senders_last_{days}d": _count_partners_where(
            f"{RECEIVED} AND {is_recent}"
        ),
    }


def aggregate_account_edges(legs: DataFrame) -> DataFrame:
    """Aggregate legs to one row per account, direction and counterparty, with `transfers` and `last_day`.

    `partners` is 1, or 0 for a null counterparty, so distinct counts can be computed as sums.
    """
    edge_aggs = {
        "transfers": "count(*)",
        "last_day": "max(txn_date)",
        "partners": "int(counterparty IS NOT NULL)",
    }
    return aggregate(legs, ["acct", "is_sent", "counterparty"], edge_aggs)


def degrees(edges: DataFrame) -> DataFrame:
    """Compute exact counts of distinct senders (`in_degree`) and recipients (`out_degree`)."""
    return aggregate_by_account(edges, DEGREES)


def _group_edges_by_count(edges: DataFrame, *extra_keys: str) -> DataFrame:
    """Group each account's edges by transfer count and add each group's term of the Gini numerator.

    N transfers produce fewer than sqrt(2N) distinct counts, so the window is cheap even for a hub
    account with too many counterparties to fit in one task.
    """
    group_aggs = {"partners": "sum(partners)", "last_day": "max(last_day)"}
    histogram = aggregate(
        edges, ["acct", "is_sent", "transfers", *extra_keys], group_aggs
    )
    window = "OVER (PARTITION BY acct, is_sent ORDER BY transfers)"
    diff_sum = f"transfers * double(sum(partners) {window}) - sum(partners * transfers) {window}"
    return extend(histogram, {"excess": f"partners * ({diff_sum})"})


def counterparty_gini(edges: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of transfers per recipient and per sender: 0 if uniform, near 1 if concentrated."""
    return aggregate_by_account(_group_edges_by_count(edges), CONCENTRATION)


def partner_features(
    legs: DataFrame,
    bounds: LedgerBounds,
    hot_keys: HotKeys | HotKeyLayout | None = None,
) -> DataFrame:
    """Compute degrees, 7-day counterparty counts and concentration in a single pass over the edges."""

    def compute_features(legs_subset: DataFrame) -> DataFrame:
        edges = extend(
            aggregate_account_edges(legs_subset),
            {"is_recent": bounds.within(7, "last_day")},
        )
        formulas = DEGREES | recent_partner_formulas(bounds, 7) | CONCENTRATION
        return aggregate_by_account(_group_edges_by_count(edges, "is_recent"), formulas)

    return transform_by_key(legs, ["acct"], compute_features, hot=hot_keys)


def aggregate_counterparty_edges(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and date range per sender-recipient pair, along with the reverse edge's volume.

    Both directions of a pair are aggregated in one group to avoid a self-join on the edges.
    """
    non_null = transactions.dropna(subset=["from_acct", "to_acct"])
    pairs = extend(
        non_null,
        {"low": "least(from_acct, to_acct)", "high": "greatest(from_acct, to_acct)"},
    )
    flow_aggs = {
        direction: f"""struct(
            count_if({condition}) AS transfer_count,
            {sum_where(condition, "txn_amt_twd")} AS total_twd,
            min({value_if(condition, "txn_date")}) AS first_day,
            max({value_if(condition, "txn_date")}) AS last_day)"""
        for direction, condition in {
            "up": "from_acct <= to_acct",
            "down": "from_acct >= to_acct",
        }.items()
    }
    directed_edges = aggregate(pairs, ["low", "high"], flow_aggs).selectExpr(
        """inline(array(
            struct(true AS keep, low AS from_acct, high AS to_acct, up AS flow, down AS back),
            struct(low < high AS keep, high AS from_acct, low AS to_acct, down AS flow, up AS back)))"""
    )
    return directed_edges.filter("keep AND flow.transfer_count > 0").selectExpr(
        "from_acct",
        "to_acct",
        "flow.*",
        "back.transfer_count AS reverse_count",
        "back.total_twd AS reverse_total_twd",
    )


def alerted_neighbor_exposure(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute each account's direct exposure to alerted accounts and count the senders it shares with them.

    An account's own alerts never affect its row, so the features do not leak its label. Shared senders
    are found by counting each sender's alerted recipients, which avoids enumerating recipient pairs.
    """
    edge_aggs = {"total_twd": or_zero("sum(txn_amt_twd)")}
    edges = save(
        aggregate(
            filter_inter_account_transfers(transactions),
            ["from_acct", "to_acct"],
            edge_aggs,
        )
    ).rows
    flagged = flag_alerted(
        edges, alerts, from_alerted="from_acct", to_alerted="to_acct"
    )
    sender_counts = save(
        aggregate(
            flagged.filter("to_alerted"), ["from_acct"], {"alerted_paid": "count(*)"}
        )
    )
    flagged = lookup_join(
        flagged,
        sender_counts.rows,
        ["from_acct"],
        "left",
        sender_counts.count,
        measure_on=edges,
    )
    neighbor_aggs = {
        "is_alerted": "bool_or(IF(is_sent, to_alerted, from_alerted))",
        "sent_twd": sum_where(SENT, "total_twd"),
        "received_twd": sum_where(RECEIVED, "total_twd"),
        "is_shared": f"bool_or({RECEIVED} AND alerted_paid > int(to_alerted))",
    }
    exposure_aggs = {
        "neighbor_count": "count(*)",
        "alerted_neighbor_count": "count_if(is_alerted)",
        "sent_to_alerted_twd": sum_where("is_alerted", "sent_twd"),
        "received_from_alerted_twd": sum_where("is_alerted", "received_twd"),
        "shared_sender_count": "count_if(is_shared)",
    }
    neighbors = aggregate(
        explode_account_legs(flagged), ["acct", "counterparty"], neighbor_aggs
    )
    return zero_fill_features(
        join_features(
            get_distinct_accounts(transactions),
            aggregate_by_account(neighbors, exposure_aggs),
        )
    )
