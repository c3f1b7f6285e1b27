"""K-core decomposition of the transfer graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from ledgersift.graph.blocks import (
    BlockMessages,
    GraphBlock,
    PartitionedGraph,
    Message,
    aggregate_metrics,
    downcast_unsigned,
)
from ledgersift.graph.components import with_component_label, filter_intra_group_edges
from ledgersift.graph.state import min_value_by_id
from ledgersift.graph.structure import TransferGraph
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

# A sweep is cheaper than materializing its result, so run several per checkpoint.
_CHAINED_SWEEPS = 4
# If the update count does not halve within this many steps, the loop is peeling long chains; decrement those in bulk.
_STEPS_BEFORE_COLLAPSE = 16


def _send_core_bounds(block: GraphBlock, bounds: np.ndarray) -> Iterator[Message]:
    yield block.number, "core", downcast_unsigned(bounds)
    yield from block.to_neighbors("their_core", downcast_unsigned(bounds))


def _init_core_bounds(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    return _send_core_bounds(
        block, given["core"] if len(given["core"]) else block.link_counts
    )


def _compute_slack(
    block: GraphBlock, bounds: np.ndarray, neighbor_bounds: np.ndarray
) -> np.ndarray:
    """Count each account's neighbors with an equal or higher bound, minus its own bound. Assumes degree >= 1."""
    is_supporting = neighbor_bounds >= np.repeat(bounds, block.link_counts)
    return (
        np.add.reduceat(
            is_supporting,
            np.cumsum(block.link_counts) - block.link_counts,
            dtype=np.int64,
        )
        - bounds
    )


def _update_core_bounds(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    """Lower each bound with negative slack to the h-index: the largest k such that k neighbors have a bound >= k."""
    bounds = given["core"]
    neighbor_bounds = block.per_link(given["their_core"])
    needs_update = _compute_slack(block, bounds, neighbor_bounds) < 0
    degrees = block.link_counts[needs_update]
    neighbor_bounds = neighbor_bounds[np.repeat(needs_update, block.link_counts)]
    account_idx = np.repeat(np.arange(len(degrees)), degrees)
    stride = int(neighbor_bounds.max(initial=0)) + 1
    sorted_bounds = np.sort(account_idx * stride + neighbor_bounds) % stride
    descending_rank = np.repeat(np.cumsum(degrees), degrees) - np.arange(
        len(neighbor_bounds)
    )
    bounds[needs_update] = np.bincount(
        account_idx[sorted_bounds >= descending_rank], minlength=len(degrees)
    )
    yield block.number, "falls", len(degrees)
    yield from _send_core_bounds(block, bounds)


def _emit_slack(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    yield block.number, "part", given["core"]
    yield block.number, "spare", _compute_slack(
        block, given["core"], block.per_link(given["their_core"])
    )


def _cascade_decrements(
    blocks: PartitionedGraph, links: DataFrame, bounds: DataFrame
) -> MaterializedFrame:
    """Decrement the bound of every account that a cascading decrease is guaranteed to reach.

    An account with no slack must decrease as soon as a neighbor with the same bound does. A connected
    component of such accounts is therefore decremented as a whole if any member has negative slack.
    """
    slack = save(blocks.unpacked(blocks.step(bounds, _emit_slack), "part", "spare"))
    levels = slack.rows.filter("spare < 0").select("part").distinct()
    candidates = lookup_join(
        slack.rows.filter("spare <= 0 AND part > 1"),
        levels,
        ["part"],
        "left_semi",
        levels.count(),
    )
    no_slack = save(candidates.select("id", "part", "spare"))
    components = with_component_label(
        no_slack.rows,
        filter_intra_group_edges(links, no_slack.rows.drop("spare"), no_slack.count),
    )
    affected_labels = components.filter("spare < 0").select("label").distinct()
    decremented = lookup_join(
        components, affected_labels, ["label"], "left_semi", no_slack.count
    ).selectExpr("id", "part - 1")
    new_bounds = min_value_by_id(
        slack.rows.selectExpr("id", "part AS value").union(decremented)
    ).toDF("id", "core")
    result = advance(
        no_slack, blocks.step(blocks.packed(new_bounds, "core"), _init_core_bounds)
    )
    slack.discard()
    return result


def _converge_core_bounds(
    blocks: PartitionedGraph, links: DataFrame
) -> MaterializedFrame:
    """Initialize each account's `core` bound to its degree and lower it until convergence."""
    bounds = save(
        blocks.step(None, _init_core_bounds, *[_update_core_bounds] * _CHAINED_SWEEPS)
    )
    baseline_updates = blocks.size
    stalled_steps = 0
    max_stalled_steps = _STEPS_BEFORE_COLLAPSE
    while num_updates := aggregate_metrics(bounds.rows, falls="sum")[0]:
        stalled_steps += _CHAINED_SWEEPS
        if 2 * num_updates <= baseline_updates:
            baseline_updates, stalled_steps = num_updates, 0
        elif stalled_steps > max_stalled_steps:
            previous_bounds = bounds
            bounds = _cascade_decrements(blocks, links, bounds.rows)
            previous_bounds.discard()
            max_stalled_steps *= 2
        bounds = advance(
            bounds, blocks.step(bounds.rows, *[_update_core_bounds] * _CHAINED_SWEEPS)
        )
    return advance(bounds, blocks.unpacked(bounds.rows, "link_counts", "core"))


def core_numbers(tx: DataFrame) -> DataFrame:
    """Compute each account's degree and core number, the largest k for which it is in the undirected k-core.

    The degree is an upper bound on the core number. Repeatedly replacing each bound with the h-index of
    its neighbors' bounds converges to the core numbers (Montresor, De Pellegrini and Miorandi, 2013).
    """
    graph = TransferGraph(tx)
    links = save(graph.links())
    with PartitionedGraph.of(links) as blocks:
        converged = _converge_core_bounds(blocks, links.rows).rows.toDF(
            "id", "neighbor_count", "core"
        )
    links.discard()
    cores = graph.accounts.join(converged, "id", "left")
    return cores.selectExpr(
        "acct", "neighbor_count", "int(core) AS core_number"
    ).fillna(0)
