"""Iterative algorithms on block-partitioned edges match the reference results for any number of blocks."""

import itertools
import random

import numpy as np
import pytest

from ledgersift.graph import blocks, communities, cores, flow
from ledgersift.graph.blocks import PartitionedGraph
from ledgersift.graph.structure import to_undirected_edges
from ledgersift.sources.scratch import save
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import make_alerts_df, ledger, transfer


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_LINKS_PER_BLOCK", 50)


def make_links_df(spark, edges):
    return ledger(spark, [transfer(*edge) for edge in edges]).coalesce(1)


def test_superstep_shuffles_one_row_per_block_pair_and_no_edges(spark, plan_of):
    edges = spark.range(40_000).selectExpr(
        "id % 1999 AS id", "2000 + pmod(xxhash64(id), 500) AS neighbor"
    )

    def send_ids(block, _):
        return block.to_neighbors("sent", block.stored["ids"])

    def sum_messages(block, inbox):
        return [(block.number, "total", block.summed(block.per_link(inbox["sent"])))]

    with PartitionedGraph.of(save(edges)) as graph:
        messages = save(graph.step(None, send_ids))
        assert messages.count <= graph.count**2
        totals_df = graph.step(messages.rows, sum_messages)
        assert "Exchange" not in plan_of(totals_df).partition("InMemoryTableScan")[0]
        assert_rows_equal(
            graph.unpacked(totals_df, "total"),
            collect_rows(to_undirected_edges(edges).groupBy("id").sum("neighbor")),
        )


def test_node_acceptance_matches_spark_xxhash64(spark):
    labels, expected = zip(
        *collect_rows(
            spark.range(-50, 50).selectExpr("id << 31", "xxhash64(id << 31, 7) > 0")
        )
    )
    assert tuple(communities._accepts_nodes(np.array(labels), 7)) == expected


def test_cliques_spanning_blocks_are_detected_as_communities(spark, small_blocks):
    edges = [
        (f"{name}{a}", f"{name}{b}")
        for name in "abcd"
        for a, b in itertools.combinations(range(6), 2)
    ]
    df = make_links_df(
        spark, [*edges, ("a0", "b1"), ("b1", "a0"), ("c0", "d1"), ("lone", None)]
    )
    expected = [
        (f"{name}{i}", f"{name}0", 6, int(name == "b"))
        for name in "abcd"
        for i in range(6)
    ]
    assert_rows_equal(
        communities.detect_communities(df, make_alerts_df(spark, [("b3", 1)])),
        [*expected, ("lone", "lone", 1, 0)],
    )


def test_core_decomposition_across_blocks_runs_few_jobs_per_iteration(
    spark, small_blocks, large_plans
):
    clique = [(f"k{a}", f"k{b}") for a, b in itertools.permutations(range(7), 2)]
    chain = [("k0", "t0"), *((f"t{i}", f"t{i + 1}") for i in range(11))]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "peeling")
    try:
        cores_df = cores.core_numbers(make_links_df(spark, clique + chain))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    expected = [(f"k{i}", 6 + (i == 0), 6) for i in range(7)]
    assert_rows_equal(
        cores_df, expected + [(f"t{i}", 2 - (i == 11), 1) for i in range(12)]
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("peeling")) < 80


def test_centrality_propagates_across_blocks_without_per_iteration_join(
    spark, small_blocks, monkeypatch
):
    monkeypatch.delattr(flow.Adjacency, "follow")
    rng, size = random.Random(4), 30
    edges = [(0, i) for i in range(1, size)] + [
        rng.sample(range(20), 2) for _ in range(50)
    ] * 2
    weights = np.zeros((size + 1, size + 1))
    for sender, receiver in edges:
        weights[receiver, sender] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(size + 1) - 0.85 * weights / weights.sum(axis=0), np.full(size + 1, 0.15)
    )
    ranks_df = flow.flow_centrality(
        make_links_df(spark, [map(str, edge) for edge in [*edges, (size, size)]])
    )
    assert {int(acct): rank for acct, rank in ranks_df.collect()} == pytest.approx(
        dict(enumerate(expected)), rel=0.005
    )
