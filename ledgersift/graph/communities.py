"""Modularity-based community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from operator import itemgetter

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
from ledgersift.graph.structure import TransferGraph
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

log = logging.getLogger(__name__)

# Each sweep moves only a random subset of the nodes, so convergence is measured over several sweeps.
_CONVERGENCE_SWEEPS = 3
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def _accepts_nodes(labels: np.ndarray, seed: int) -> np.ndarray:
    """Return `xxhash64(community, seed) > 0` per community, a pseudorandom flag that every block can compute locally."""
    p1, p2, p3, p4, p5 = np.array(_XXHASH_PRIMES, np.uint64)[:, None]

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> 64 - shift

    def avalanche(bits: np.ndarray) -> np.ndarray:
        bits = (bits ^ bits >> 33) * p2
        bits = (bits ^ bits >> 29) * p3
        return bits ^ bits >> 32

    hashed = avalanche(
        rotate_left(
            (p5 + 42 + 8) ^ rotate_left(labels.astype(np.uint64) * p2, 31) * p1, 27
        )
        * p1
        + p4
    )
    return (
        avalanche(rotate_left((hashed + p5 + 4) ^ p1 * seed, 23) * p2 + p3).astype(
            np.int64
        )
        > 0
    )


def _weighted_degrees(block: GraphBlock) -> np.ndarray:
    return block.summed(block.stored["weights"]) + block.stored["loops"]


def _emit_assignments(block: GraphBlock, community: np.ndarray) -> Iterator[Message]:
    """Emit each node's `next` community and this block's partial volume for each of those communities."""
    labels, label_idx = np.unique(community, return_inverse=True)
    yield block.number, "next", community
    yield from block.to_owners(
        labels,
        label=labels,
        share=downcast_unsigned(np.bincount(label_idx, _weighted_degrees(block))),
    )


def _init_communities(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    return _emit_assignments(
        block, given["community"] if len(given["community"]) else block.stored["ids"]
    )


def _aggregate_volumes(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    """Sum the partial volumes by community and send the totals back to the contributing blocks."""
    _, label_idx = np.unique(given["label"], return_inverse=True)
    volumes = downcast_unsigned(np.bincount(label_idx, given["share"]))[label_idx]
    requests = given.by_origin["label"]
    yield block.number, "next", given["next"]
    for origin, response in zip(
        requests,
        np.split(
            volumes, np.cumsum([len(part) for part in requests.values()], dtype=int)
        ),
    ):
        yield origin, "volume", response


def _send_community_volumes(
    block: GraphBlock, given: BlockMessages
) -> Iterator[Message]:
    """Send each node's community and that community's volume to the node and its neighbors."""
    labels, label_idx = np.unique(given["next"], return_inverse=True)
    volumes = np.empty_like(given["volume"])
    volumes[np.argsort(labels % block.count, kind="stable")] = given["volume"]
    for name, values in (("community", given["next"]), ("volume", volumes[label_idx])):
        yield block.number, name, values
        yield from block.to_neighbors(f"their_{name}", values)


def _sum_weights_by_label(
    block: GraphBlock, groups: np.ndarray, neighbor_labels: np.ndarray, num_labels: int
) -> tuple[np.ndarray, ...]:
    """Sum edge weights by (group, neighbor label), returning sorted groups, labels and sums. Labels are < `num_labels`."""
    pairs, pair_idx = np.unique(
        groups * num_labels + block.per_link(neighbor_labels), return_inverse=True
    )
    return *np.divmod(pairs, num_labels), np.bincount(pair_idx, block.stored["weights"])


def _index_communities(given: BlockMessages) -> tuple[np.ndarray, ...]:
    """Return the distinct communities seen by a block, and indices into them for its nodes and their neighbors."""
    labels, label_idx = np.unique(
        np.concatenate([given["community"], given["their_community"]]),
        return_inverse=True,
    )
    return labels, *np.split(label_idx, [len(given["community"])])


def _move_nodes(
    block: GraphBlock, given: BlockMessages, ends: int, seed: int
) -> Iterator[Message]:
    """Emit the current score (`worth`), the potential gain from ideal moves (`promised`) and each node's next community.

    Each community is randomly assigned to either release or accept nodes in this sweep, so that no node
    joins a community whose members are leaving, and no two nodes swap communities.
    """
    ids = block.stored["ids"]
    community = given["community"]
    degree = _weighted_degrees(block)
    labels, own_idx, neighbor_idx = _index_communities(given)
    volume = np.zeros(len(labels))
    is_accepting = _accepts_nodes(labels, seed)
    volume[own_idx], volume[neighbor_idx] = given["volume"], given["their_volume"]
    node, candidate, weight = _sum_weights_by_label(
        block, block.seats, neighbor_idx, len(labels)
    )
    is_own = candidate == own_idx[node]
    current_gain = np.bincount(node, weight * is_own, len(ids)) - degree * (
        (volume[own_idx] - degree) / ends
    )
    gain = np.where(is_own, -np.inf, weight - degree[node] * (volume[candidate] / ends))
    # Becoming a singleton has a gain of 0. A node leaving the community labelled with its own id takes the label ~id.
    baseline_gain = np.maximum(current_gain, 0)
    is_better = gain > baseline_gain[node]
    node = node[is_better]
    candidate = candidate[is_better]
    gain = gain[is_better]
    ideal_gain = baseline_gain.copy()
    best_gain = baseline_gain.copy()
    target_idx = np.full(len(ids), -1)
    np.maximum.at(ideal_gain, node, gain)
    np.maximum.at(best_gain, node, np.where(is_accepting[candidate], gain, 0))
    np.maximum.at(
        target_idx,
        node,
        np.where(is_accepting[candidate] & (gain == best_gain[node]), candidate, -1),
    )
    fallback = np.where(
        current_gain < 0, np.where(community == ids, ~ids, ids), community
    )
    yield block.number, "community", community
    yield block.number, "worth", current_gain.sum()
    yield block.number, "promised", 2 * (ideal_gain - current_gain).sum()
    yield from _emit_assignments(
        block,
        np.where(
            is_accepting[own_idx],
            community,
            np.where(target_idx < 0, fallback, labels[target_idx]),
        ),
    )


def _send_communities(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    yield block.number, "community", given["community"]
    yield from block.to_neighbors("their_community", given["community"])


def _merge_edges(block: GraphBlock, given: BlockMessages) -> Iterator[Message]:
    labels, own_idx, neighbor_idx = _index_communities(given)
    loop_nodes = np.flatnonzero(block.stored["loops"])
    self_loops = (
        own_idx[loop_nodes],
        own_idx[loop_nodes],
        block.stored["loops"][loop_nodes],
    )
    src, dst, weight = map(
        np.concatenate,
        zip(
            _sum_weights_by_label(
                block, own_idx[block.seats], neighbor_idx, len(labels)
            ),
            self_loops,
        ),
    )
    return block.to_owners(
        labels[src],
        id=labels[src],
        neighbor=labels[dst],
        weight=downcast_unsigned(weight),
    )


def _compute_modularity(
    block: GraphBlock, _: BlockMessages, ends: int
) -> Iterator[Message]:
    yield block.number, "modularity", (
        block.stored["loops"] / ends - (_weighted_degrees(block) / ends) ** 2
    ).sum()


def _contract_graph(
    links: PartitionedGraph, assignment: MaterializedFrame
) -> tuple[PartitionedGraph, MaterializedFrame]:
    """Return the graph of communities, with intra-community edges as self-loops, and each node's `community`."""
    contracted = links.rebuilt(
        links.step(
            assignment.rows.filter("name = 'community'"),
            _send_communities,
            _merge_edges,
        )
    )
    return contracted, advance(assignment, links.unpacked(assignment.rows, "community"))


class _Louvain:
    """Louvain optimization on an undirected graph whose edges all have weight 1."""

    def __init__(self, links: PartitionedGraph, min_gain: float):
        self._links, self._ends = links, links.size
        self._min_gain = min_gain
        self._seeds = count()

    def split(self) -> DataFrame | None:
        """Return the `id` and `community` of each account with an edge, or None if all should remain singletons."""
        labels, modularity = None, -math.inf
        while self._ends and (assignment := self._regroup(self._links, labels)):
            prev_modularity = modularity
            labels, modularity = self._merge_upwards(assignment)
            log.info("Communities reached a modularity of %.3f", modularity)
            if modularity - prev_modularity < self._min_gain:
                break
        return labels

    def _merge_upwards(self, assignment: MaterializedFrame) -> tuple[DataFrame, float]:
        """Contract the graph and merge communities, level by level. Return the labels and their modularity."""
        graph, labels = _contract_graph(self._links, assignment)
        finer_labels = []
        while coarser_assignment := self._regroup(graph):
            finer_labels.append(labels)
            with graph as level_graph:
                graph, labels = _contract_graph(level_graph, coarser_assignment)
        with graph:
            (modularity,) = aggregate_metrics(
                graph.step(None, partial(_compute_modularity, ends=self._ends)),
                modularity="sum",
            )
        for level_labels in reversed(finer_labels):
            nodes = level_labels.rows.toDF("id", "node")
            communities = labels.rows.toDF("node", "community")
            labels = advance(
                labels,
                lookup_join(nodes, communities, ["node"], "inner", labels.count).drop(
                    "node"
                ),
            )
            level_labels.discard()
        return labels.rows, modularity

    def _regroup(
        self, links: PartitionedGraph, initial_labels: DataFrame | None = None
    ) -> MaterializedFrame | None:
        """Run the local moving phase, starting from `initial_labels` or else from singleton communities.

        Return the best assignment found, or None if the initial assignment has already converged.
        """
        messages = links.step(
            (
                None
                if initial_labels is None
                else links.packed(initial_labels, "community")
            ),
            _init_communities,
        )
        history = []
        while True:
            move = partial(_move_nodes, ends=self._ends, seed=next(self._seeds))
            state = save(
                links.step(messages, _aggregate_volumes, _send_community_volumes, move)
            )
            score, potential_gain = aggregate_metrics(
                state.rows, worth="sum", promised="sum"
            )
            history.append((score, state))
            earlier_score = (
                history[-1 - _CONVERGENCE_SWEEPS][0]
                if len(history) > _CONVERGENCE_SWEEPS
                else -math.inf
            )
            if (
                min(potential_gain, (score - earlier_score) / _CONVERGENCE_SWEEPS)
                < self._min_gain * self._ends
            ):
                break
            messages = state.rows.filter("name <> 'community'")
        best_state = max(history, key=itemgetter(0))[1] if len(history) > 1 else None
        for _, state in history:
            if state is not best_state:
                state.discard()
        return best_state


def detect_communities(
    tx: DataFrame, alerts: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Detect communities in the undirected transfer graph and count the alerted accounts in each.

    At each level, nodes move while a sweep improves modularity by at least `min_gain`; each community is
    then contracted into one node of the next level. The process restarts at the account level from the
    resulting assignment, until a full pass improves modularity by less than `min_gain`.
    """
    graph = TransferGraph(tx)
    edges = save(graph.links())
    with PartitionedGraph.of(edges) as partitioned_graph:
        labels = _Louvain(partitioned_graph, min_gain).split()
    edges.discard()
    if labels is None:
        members = graph.accounts.selectExpr("acct", "id AS label")
    else:
        members = graph.accounts.join(labels, "id", "left").selectExpr(
            "acct", "coalesce(community, id) AS label"
        )
    community_stats = graph.describe_groups(members, alerts)
    return community_stats.toDF(
        "acct", "community_id", "community_size", "alerted_in_community"
    )
