"""Shortest-path and earliest-arrival searches from alerted accounts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame

from ledgersift.functions.fields import SECONDS_PER_DAY
from ledgersift.functions.formulas import (
    SqlExpressions,
    aggregate,
    extend,
    value_if,
    aggregate_by_account,
    replace_columns,
    bigint_literal,
)
from ledgersift.graph.state import FallingValues, min_value_by_id
from ledgersift.graph.structure import Adjacency, TransferGraph
from ledgersift.operators.labels import alerted_accounts
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save

# Most searches converge within this many steps. Longer ones are traversing long chains and need path compression.
_STEPS_BEFORE_SHORTCUTS = 16


@dataclass(frozen=True)
class _RelaxationRules:
    """SQL expressions for relaxing an edge from `id` to `neighbor`, given the `cost` and `origin` of `id`.

    `joined` merges an edge with its incoming edge `feed`, which is only valid where `joinable` is true.
    """

    cost: str
    origin: str
    joined: SqlExpressions
    usable: str = "true"
    joinable: str = "true"

    def offers(self, adjacency: Adjacency, frontier: DataFrame) -> DataFrame:
        """Relax the frontier's outgoing edges and return the minimum candidate `value` per neighbor."""
        value_expr = f"struct({self.cost} AS cost, {self.origin} AS origin) AS value"
        return min_value_by_id(
            adjacency.follow(frontier)
            .filter(self.usable)
            .selectExpr("neighbor AS id", value_expr)
        )


_FEWEST_HOPS = _RelaxationRules(
    cost="cost + hops", origin="origin", joined={"hops": "feed.hops + hops"}
)
_EARLIEST_ARRIVAL = _RelaxationRules(
    cost="arrives",
    origin="via",
    joined={"leaves": "feed.leaves"},
    usable="leaves > cost",
    joinable="leaves > feed.arrives",
)


def _compress_paths(
    adjacency: Adjacency, best: FallingValues, rules: _RelaxationRules
) -> Adjacency:
    """Prune edges that can no longer improve any value, and halve the length of the remaining chains.

    An account with in-degree 1 can only forward values from its predecessor, so its outgoing edges can
    start there instead. Edges from accounts in the current frontier are not moved.
    """
    min_cost = best.changed.rows.selectExpr("min(value.cost)").first()[0]
    target_costs = best.all().selectExpr("id AS neighbor", "value.cost AS known")
    with_min_cost = extend(
        lookup_join(adjacency.links, target_costs, ["neighbor"], "left"),
        {"cost": bigint_literal(min_cost)},
    )
    active_edges = save(
        with_min_cost.filter(
            f"{rules.usable} AND (known IS NULL OR {rules.cost} <= known)"
        ).drop("cost", "known")
    )
    in_edges = active_edges.rows.selectExpr("neighbor AS id", "struct(*) AS feed")
    in_edges_and_frontier = in_edges.unionByName(
        best.changed.rows.select("id"), allowMissingColumns=True
    )
    predecessors = aggregate(
        in_edges_and_frontier, ["id"], {"feed": value_if("count(*) = 1", "min(feed)")}
    )
    with_predecessor = lookup_join(
        active_edges.rows,
        predecessors,
        ["id"],
        "inner",
        active_edges.count + best.changed.count,
    )
    shortcut_exprs = {
        name: f"coalesce({sql}, {name})"
        for name, sql in {"id": "feed.id", **rules.joined}.items()
    }
    compressed = Adjacency(
        replace_columns(
            with_predecessor.filter(f"feed IS NULL OR {rules.joinable}"), shortcut_exprs
        ).drop("feed")
    )
    active_edges.discard()
    return compressed


def _find_shortest_paths(
    adjacency: Adjacency, initial_values: DataFrame, rules: _RelaxationRules
) -> DataFrame:
    """Relax edges from `initial_values` until convergence and return each account's minimum (`cost`, `origin`).

    Each step writes only the frontier's candidate values and the resulting improvements.
    Paths are compressed at increasing intervals. Releases `adjacency`, so callers must not reuse it.
    """
    best = FallingValues(initial_values)
    for num_steps in chain([_STEPS_BEFORE_SHORTCUTS], count(2)):
        with adjacency:
            for _ in range(num_steps):
                candidates = save(
                    rules.offers(adjacency, best.changed.rows.select("id", "value.*"))
                )
                with_best = candidates.rows.join(
                    best.of(candidates).toDF("id", "known"), "id", "left"
                )
                best.lower(
                    with_best.filter("known IS NULL OR value < known").drop("known")
                )
                candidates.discard()
                if not best.changed.count:
                    return best.all().select("id", "value.*")
            adjacency = _compress_paths(adjacency, best, rules)


def hops_from_alerted(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's hop count from the nearest alerted source, breaking ties by smallest source account."""
    graph = TransferGraph(tx)
    sources = graph.accounts.join(alerted_accounts(alerts), "acct")
    adjacency = Adjacency(extend(graph.links(), {"hops": "1L"}))
    nearest = _find_shortest_paths(
        adjacency,
        sources.selectExpr("id", "struct(0L AS cost, id AS origin) AS value"),
        _FEWEST_HOPS,
    )
    distances = graph.accounts.join(
        graph.named(nearest, "origin", "source_acct"), "id", "left"
    )
    return distances.selectExpr("acct", "int(cost) AS hops", "source_acct")


def trace_alerted_funds(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the earliest time that funds from an alerted account could reach each account, and the direct sender.

    Paths start on or after the source's first alert date and must have strictly increasing timestamps.
    """
    graph = TransferGraph(tx)
    initial_cost = {"cost": f"min(event_date) * {SECONDS_PER_DAY}L - 1"}
    sources = graph.accounts.join(
        aggregate_by_account(alerts, initial_cost), "acct"
    ).select("id", "cost")
    temporal_edges = graph.numbered(
        graph.transfers.selectExpr(
            "from_acct", "to_acct", "txn_timestamp AS leaves"
        ).distinct()
    )
    adjacency = Adjacency(extend(temporal_edges, {"arrives": "leaves", "via": "id"}))
    earliest = _find_shortest_paths(
        adjacency, _EARLIEST_ARRIVAL.offers(adjacency, sources), _EARLIEST_ARRIVAL
    )
    reached = graph.accounts.join(graph.named(earliest, "origin", "via_acct"), "id")
    return reached.selectExpr("acct", "cost AS reached_time", "via_acct")
