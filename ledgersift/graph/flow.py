"""PageRank centrality and risk propagation on the transfer graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ledgersift.functions.formulas import aggregate
from ledgersift.graph.blocks import (
    BlockMessages,
    GraphBlock,
    PartitionedGraph,
    Message,
    aggregate_metrics,
)
from ledgersift.graph.structure import Adjacency, TransferGraph
from ledgersift.operators.labels import label_accounts
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import advance, save

_CHECKPOINT_INTERVAL = 6


def _normalize_weights(
    edges: DataFrame, endpoint_col: str, num_accounts: int
) -> DataFrame:
    """Convert each edge's `weight` to its `share` of the total weight per `endpoint_col`."""
    edges = save(edges).rows
    totals = aggregate(edges, [endpoint_col], {"total": "sum(weight)"})
    with_totals = lookup_join(edges, totals, [endpoint_col], "inner", num_accounts)
    return with_totals.selectExpr("id", "neighbor", "weight / total AS share")


def _propagate_values(
    adjacency: Adjacency, values: DataFrame, factor: float, base: DataFrame
) -> DataFrame:
    """Return each account's base value plus `factor` times the weighted sum of its senders' values."""
    contributions = adjacency.follow(values).selectExpr(
        "neighbor AS id", f"{factor!r}D * share * value AS value"
    )
    return aggregate(contributions.union(base), ["id"], {"value": "sum(value)"})


def _pagerank_step(
    block: GraphBlock, given: BlockMessages, damping: float, is_kept: bool = False
) -> Iterator[Message]:
    """Set each rank to 1 + `damping` * incoming contributions, then split it evenly over outgoing transfers."""
    ranks = np.ones(len(block.link_counts))
    if len(contributions := given["passed"]):
        ranks += damping * block.summed(
            block.stored["weights"] * block.per_link(contributions)
        )
    if is_kept:
        yield block.number, "value", ranks
    yield from block.to_neighbors(
        "passed", ranks / np.maximum(block.stored["outward_weights"], 1)
    )


def _emit_rank_gain(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    yield block.number, "growth", (1 - given["was"] / given["value"]).max()
    yield block.number, "gained", (given["value"] - 1).sum()


def flow_centrality(
    tx: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute PageRank weighted by transfer count, normalized to a mean of 1.

    Redistributing the rank of dangling nodes uniformly only rescales the result, so it is omitted from
    the iterations and handled by the final normalization. Ranks then increase monotonically, and
    iteration stops once every rank's relative increase over six steps is within `tolerance`. At the
    default damping, the remaining error is about 0.6 times that.
    """
    graph = TransferGraph(tx)
    edges = save(graph.links({"weight": "count(*)"}))
    step = partial(_pagerank_step, damping=damping)
    output_step = partial(_pagerank_step, damping=damping, is_kept=True)
    with PartitionedGraph.of(edges, directed=True) as blocks:
        state, max_delta = advance(edges, blocks.step(None, output_step)), np.inf
        while max_delta > tolerance:
            previous_state, contributions = state, state.rows.filter("name = 'passed'")
            state = save(
                blocks.step(
                    contributions, *[step] * (_CHECKPOINT_INTERVAL - 1), output_step
                )
            )
            previous_ranks = previous_state.rows.filter("name = 'value'").withColumn(
                "name", lit("was")
            )
            metrics = blocks.step(
                state.rows.filter("name = 'value'").union(previous_ranks),
                _emit_rank_gain,
            )
            max_delta, total_gain = aggregate_metrics(
                metrics, growth="max", gained="sum"
            )
            previous_state.discard()
        ranks = advance(state, blocks.unpacked(state.rows, "value", kind="double")).rows
    centrality = coalesce("value", lit(1.0)) / (1 + total_gain / max(graph.size, 1))
    return graph.accounts.join(ranks, "id", "left").select(
        "acct", centrality.alias("centrality")
    )


def propagate_risk(
    tx: DataFrame, alerts: DataFrame, steps: int = 10, decay: float = 0.5
) -> DataFrame:
    """Propagate risk scores from senders to recipients for a fixed number of steps.

    Alerted accounts are fixed at 1. Each step sets every other account's risk to `decay` times the
    amount-weighted mean of its senders' risk. The state is sparse: it holds only accounts with some risk.
    """
    graph = TransferGraph(tx)
    accounts = label_accounts(graph.accounts, alerts)
    sources = save(accounts.filter("is_alert = 1").selectExpr("id", "1D AS value"))
    edges = _normalize_weights(
        graph.links({"weight": "sum(txn_amt_twd)"}, "txn_amt_twd > 0"),
        "neighbor",
        graph.size,
    )
    alerted = sources.rows.selectExpr("id AS neighbor")
    with Adjacency(
        lookup_join(edges, alerted, ["neighbor"], "left_anti", sources.count)
    ) as adjacency:
        risks = sources.rows
        for step in range(1, steps + 1):
            risks = _propagate_values(adjacency, risks, decay, sources.rows)
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                risks = save(risks).rows
    return accounts.join(risks, "id", "left").selectExpr(
        "acct", "is_alert", "coalesce(value, 0) AS risk"
    )
