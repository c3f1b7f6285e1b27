"""Connected and strongly connected components of the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import aggregate, extend, value_if, replace_columns
from ledgersift.graph.structure import (
    Adjacency,
    TransferGraph,
    to_bidirectional_edges,
    to_undirected_edges,
)
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

_CHANGED = "NOT (upstream <=> was_upstream AND downstream <=> was_downstream)"
_LABELS = ("upstream", "downstream", "was_upstream", "was_downstream")


def _randomize_ids(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash account IDs to avoid worst-case ID orderings along a chain, which slow convergence.

    xxhash64 is a bijection on a single 64-bit value, so IDs cannot collide.
    """
    return rows.selectExpr(
        *(f"xxhash64({c}) AS {c}" if c in columns else c for c in rows.columns)
    )


def _propose_labels(
    adjacency: Adjacency, state: MaterializedFrame, size: int
) -> DataFrame:
    """Generate candidate labels for one iteration of min-label propagation.

    Labels propagate across one edge and through two shortcuts, which make the iteration count
    logarithmic in chain length: each account adopts its label's label (pointer jumping), and forwards
    its upstream label to its previous downstream account and vice versa.
    """
    changed = state.rows.filter(_CHANGED)
    neighbor_labels = adjacency.follow(changed).selectExpr(
        "neighbor", value_if("pays", "upstream"), value_if("is_paid", "downstream")
    )
    pointers = state.rows.selectExpr(
        "id", "stack(2, true, upstream, false, downstream) AS (is_up, label)"
    )
    targets = state.rows.selectExpr("id AS label", "upstream", "downstream")
    pointer_jump_labels = lookup_join(
        pointers, targets, ["label"], "inner", size
    ).selectExpr(
        "id", value_if("is_up", "upstream"), value_if("NOT is_up", "downstream")
    )
    forwarded_labels = changed.dropna().selectExpr(
        "stack(2, was_downstream, upstream, NULL, was_upstream, NULL, downstream)"
    )
    return (
        neighbor_labels.union(pointer_jump_labels)
        .union(forwarded_labels)
        .toDF("id", "upstream", "downstream")
    )


def _propagate_min_labels(links: DataFrame) -> MaterializedFrame:
    """Compute the minimum ancestor and descendant ID, including its own, of each account with an edge.

    `links` must list each edge from both endpoints, flagging whether `id` `pays` or `is_paid` by `neighbor`.
    """
    initial_labels = {
        "upstream": f"least(id, min({value_if('is_paid', 'neighbor')}))",
        "downstream": f"least(id, min({value_if('pays', 'neighbor')}))",
        "was_upstream": "id",
        "was_downstream": "id",
    }
    with Adjacency(links) as adjacency:
        state = save(aggregate(adjacency.links, ["id"], initial_labels))
        size = state.count
        while state.has(_CHANGED):
            current = state.rows.select("id", *_LABELS[:2] * 2).toDF("id", *_LABELS)
            candidates = current.unionByName(
                _propose_labels(adjacency, state, size), allowMissingColumns=True
            )
            labels = aggregate(
                candidates, ["id"], {name: f"min({name})" for name in _LABELS}
            )
            state = advance(state, labels)
    return state


def with_component_label(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `label` column identifying each account's weakly connected component in `links`."""
    undirected = to_undirected_edges(
        _randomize_ids(links, "id", "neighbor")
    ).selectExpr("*", "true AS pays", "true AS is_paid")
    labels = _propagate_min_labels(undirected).rows.selectExpr(
        "id AS label", "upstream"
    )
    self_labeled = _randomize_ids(extend(accounts, {"label": "id"}), "label")
    return replace_columns(
        self_labeled.join(labels, "label", "left"),
        {"label": "coalesce(upstream, label)"},
    ).drop("upstream")


def same_owner_groups(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Group accounts by owner, using the connected components of transfers flagged as self-transfers."""
    graph = TransferGraph(tx)
    members = with_component_label(
        graph.accounts, graph.links(where="is_self_txn_enc = 1")
    )
    return graph.describe_groups(members.drop("id"), alerts).withColumnRenamed(
        "group_id", "owner_id"
    )


def filter_intra_group_edges(
    links: DataFrame, groups: DataFrame, size: int
) -> DataFrame:
    """Keep edges whose endpoints both appear in `groups` with the same `part` value."""
    joined = lookup_join(links, groups, ["id"], "inner", size)
    joined = lookup_join(
        joined,
        groups.toDF("neighbor", "other_part"),
        ["neighbor"],
        "inner",
        size,
        links,
    )
    return joined.filter("part = other_part").select("id", "neighbor")


def _trim_sources_and_sinks(links: MaterializedFrame) -> MaterializedFrame:
    """Drop the edges of accounts that only send or only receive, since they cannot be on a cycle."""
    roles = aggregate(
        to_bidirectional_edges(links.rows),
        ["id"],
        {"part": "bool_or(pays) AND NOT bool_and(pays)"},
    )
    return advance(
        links, filter_intra_group_edges(links.rows, roles.filter("part"), links.count)
    )


def circular_flow_groups(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find the strongly connected components with at least two accounts.

    An account whose minimum upstream and downstream labels are equal is in the same component as the
    account with that ID. Members of any other component share both labels, so edges between different
    label pairs are dropped and the much smaller remaining graph is relabeled.
    """
    graph = TransferGraph(tx)
    links = _trim_sources_and_sinks(
        save(_randomize_ids(graph.links(), "id", "neighbor"))
    )
    resolved = graph.accounts.selectExpr("id", "id AS label").limit(0)
    while links.count:
        labels = _propagate_min_labels(
            to_bidirectional_edges(links.rows).selectExpr("*", "NOT pays AS is_paid")
        )
        resolved = resolved.union(
            labels.rows.filter("upstream = downstream").select("id", "upstream")
        )
        unresolved = labels.rows.filter("upstream <> downstream")
        groups = unresolved.selectExpr("id", "struct(upstream, downstream) AS part")
        links = _trim_sources_and_sinks(
            advance(links, filter_intra_group_edges(links.rows, groups, labels.count))
        )
    members = _randomize_ids(graph.accounts, "id").join(resolved, "id")
    return graph.describe_groups(members, alerts).filter("group_size > 1")
