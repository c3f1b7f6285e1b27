"""Compare graph algorithms with brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgersift.graph import components, cores, paths, state
from ledgersift.queries import catalog, graphs
from tests.comparing import assert_rows_equal, index_by_key
from tests.ledgers import (
    EDGE_CASE_KEYS,
    clock_at,
    read_rows,
    timestamp_of,
    transfer,
    write_dataset,
)
from tests.running import LARGE_SCALE_CONF, run_concurrently


class ReferenceGraph:
    """Pure-Python transfer graph of a dataset, used to compute expected results."""

    def __init__(self, folder):
        self.folder = folder
        rows = read_rows(folder, "transfers")
        self.accounts = sorted({acct for row in rows for acct in row[:2]} - {None})
        self.transfers = [
            row for row in rows if None not in row[:2] and row[0] != row[1]
        ]
        self.alerts = [
            row for row in read_rows(folder, "alerts") if row[0] in self.accounts
        ]
        self.alerted = {acct for acct, _ in self.alerts}
        self.pays = self.links(self.transfers)
        self.neighbors = self.links(self.transfers, both_ways=True)

    @staticmethod
    def links(transfers, both_ways=False):
        adjacency = defaultdict(set)
        for sender, receiver, *_ in transfers:
            adjacency[sender].add(receiver)
            if both_ways:
                adjacency[receiver].add(sender)
        return adjacency

    def describe(self, acct, group):
        return acct, min(group), len(group), len(self.alerted & set(group))


def shortest_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for acct in queue:
        for neighbor in adjacency[acct] - distances.keys():
            distances[neighbor] = distances[acct] + 1
            queue.append(neighbor)
    return distances


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a dataset with chained cycles, a clique, shared recipients, a hub, edge-case keys and isolated accounts."""
    rng = random.Random(3)
    edges = [("loop", "loop"), ("orphan", None), (None, None)]
    edges += [("c0.0", "c1.0"), ("c1.1", "c2.2"), ("c2.0", "k0")]
    for cycle, size in enumerate((2, 3, 5, 4)):
        edges += [(f"c{cycle}.{i}", f"c{cycle}.{(i + 1) % size}") for i in range(size)]
    edges += itertools.permutations([f"k{i}" for i in range(5)], 2)
    ring_edges = [
        (f"ring{member}", rng.choice(EDGE_CASE_KEYS))
        for member in range(6)
        for _ in range(5 + 2 * member)
    ]
    accounts = sorted({acct for edge in ring_edges for acct in edge})
    edges += (
        ring_edges
        + [(acct, "hub") for acct in accounts]
        + [("hub", acct) for acct in accounts[::2]]
    )
    rows = [
        transfer(
            *edge,
            day=rng.randrange(1, 4),
            clock=clock_at(rng.randrange(3)),
            amount=rng.choice([None, 0.0, 10.0, 250.0, 999.5]),
            flag=rng.choice(["Y", "N", "N", "y", None, "UNK"]),
        )
        for edge in edges * 2
    ]
    alerts = [
        ("c0.1", 1),
        ("c0.1", 3),
        ("～", 2),
        ("\U0001f600", 2),
        ("k3", 9),
        ("loop", 1),
        (None, 1),
    ]
    folder = tmp_path_factory.mktemp("shapes")
    return write_dataset(
        folder, transfers=rows + rows[:9], alerts=alerts * 2, fx_rates=[("TWD", 1.0)]
    )


@pytest.fixture(scope="module", params=["small_dir", "shapes_dir"])
def net(request):
    return ReferenceGraph(request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def result_of(spark, net, shapes_dir):
    queries = [
        query for query in catalog().values() if query.__module__ == graphs.__name__
    ]
    return run_concurrently(
        spark, queries, net.folder, LARGE_SCALE_CONF if net.folder == shapes_dir else {}
    )


def test_centrality_matches_exact_pagerank(net, result_of):
    num_nodes = len(net.accounts)
    weights = np.zeros((num_nodes, num_nodes))
    for sender, receiver, *_ in net.transfers:
        weights[net.accounts.index(receiver), net.accounts.index(sender)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15),
    )
    actual = dict(result_of(graphs.account_flow_centrality).collect())
    assert actual == pytest.approx(dict(zip(net.accounts, expected)), rel=0.005)


def test_risk_propagation_matches_reference_after_ten_iterations(net, result_of):
    rates = dict(read_rows(net.folder, "fx_rates"))
    inflows_by_acct = defaultdict(list)
    for sender, receiver, _, amount, _, _, currency, _ in net.transfers:
        if (value := (amount or 0) * rates.get(currency, 0)) > 0:
            inflows_by_acct[receiver].append((sender, value))
    risk = {acct: float(acct in net.alerted) for acct in net.accounts}
    for _ in range(10):
        risk = risk | {
            acct: sum(risk[sender] * value for sender, value in inflows)
            / sum(value for _, value in inflows)
            / 2
            for acct, inflows in inflows_by_acct.items()
            if acct not in net.alerted
        }
    expected = [(acct, int(acct in net.alerted), value) for acct, value in risk.items()]
    assert_rows_equal(result_of(graphs.alert_risk_propagation), expected)


def test_same_owner_groups_match_connected_components(net, result_of):
    adjacency = net.links(
        [row for row in net.transfers if row[2] == "Y"], both_ways=True
    )
    expected = [
        net.describe(acct, shortest_distances(adjacency, acct)) for acct in net.accounts
    ]
    assert_rows_equal(result_of(graphs.same_owner_groups), expected)


def test_circular_flow_groups_match_strongly_connected_components(net, result_of):
    reachable = {acct: shortest_distances(net.pays, acct) for acct in net.accounts}
    groups = {
        acct: [other for other in reachable[acct] if acct in reachable[other]]
        for acct in net.accounts
    }
    expected = [
        net.describe(acct, group) for acct, group in groups.items() if len(group) > 1
    ]
    assert_rows_equal(result_of(graphs.circular_flow_groups), expected)


@pytest.mark.parametrize(
    "query", [graphs.same_owner_groups, graphs.circular_flow_groups]
)
def test_long_cycle_converges_in_few_iterations(spark, tmp_path, monkeypatch, query):
    cycle = [
        transfer(f"{i:04d}", f"{(i - 1) % 2000:04d}", flag="Y") for i in range(2000)
    ]
    calls, original_advance = [], components.advance
    monkeypatch.setattr(
        components,
        "advance",
        lambda *args: calls.append(args) or original_advance(*args),
    )
    groups_df = query(spark, write_dataset(tmp_path, transfers=cycle))
    assert_rows_equal(groups_df, [(f"{i:04d}", "0000", 2000, 0) for i in range(2000)])
    assert len(calls) < 30


def fewest_hops(net):
    distances = {source: shortest_distances(net.pays, source) for source in net.alerted}
    expected = []
    for acct in net.accounts:
        candidates = [
            (hops[acct], source) for source, hops in distances.items() if acct in hops
        ]
        expected.append((acct, *min(candidates, default=(None, None))))
    return expected


def earliest_arrivals(net):
    first_alert_day = {
        acct: min(day for other, day in net.alerts if other == acct)
        for acct in net.alerted
    }
    arrivals = {}
    for time, sender, receiver, day in sorted(
        (timestamp_of(row), *row[:2], row[4]) for row in net.transfers
    ):
        if (
            day >= first_alert_day.get(sender, day + 1)
            or arrivals.get(sender, (time,))[0] < time
        ):
            arrivals.setdefault(receiver, (time, sender))
    assert arrivals
    return [(acct, *arrival) for acct, arrival in arrivals.items()]


def peeled_cores(net):
    remaining, core_numbers, k = set(net.accounts), {}, 0
    while remaining:
        to_remove = {
            acct for acct in remaining if len(net.neighbors[acct] & remaining) <= k
        }
        core_numbers |= dict.fromkeys(to_remove, k)
        remaining -= to_remove
        k += not to_remove
    return [
        (acct, len(net.neighbors[acct]), core) for acct, core in core_numbers.items()
    ]


REFERENCE_SEARCHES = {
    graphs.hops_from_alerted: fewest_hops,
    graphs.trace_alerted_funds: earliest_arrivals,
    graphs.account_core_numbers: peeled_cores,
}


@pytest.mark.parametrize("query", REFERENCE_SEARCHES)
def test_searches_match_brute_force(net, result_of, query):
    assert_rows_equal(result_of(query), REFERENCE_SEARCHES[query](net))


def test_searches_traverse_long_chain_in_few_iterations(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    branch_edges = [
        (start, start + rng.randrange(2, 9)) for start in (40, 110, 150)
    ] + [(90, 20), (200, 180)]
    edges = [(i, i + 1) for i in range(200)] + branch_edges
    rows = [
        transfer(f"c{src}", f"c{dst}", day=2, clock=clock_at(10 * src))
        for src, dst in edges
    ]
    for i in range(2, 200, 3):
        near_arrival_time = clock_at(10 * i - rng.choice([5, 10, 15]))
        rows.append(transfer(f"c{i}", f"side{i}", day=2, clock=near_arrival_time))
    rows += [transfer(f"loose{i}", f"loose{i + 1}") for i in range(400)]
    net = ReferenceGraph(
        write_dataset(tmp_path, transfers=rows, alerts=[("c0", 1), ("c3", 2)])
    )
    calls = Counter()
    original = state.FallingValues.lower
    monkeypatch.setattr(
        state.FallingValues,
        "lower",
        lambda self, step: calls.update([self]) or original(self, step),
    )
    monkeypatch.setattr(paths, "_STEPS_BEFORE_SHORTCUTS", 2)
    monkeypatch.setattr(cores, "_STEPS_BEFORE_COLLAPSE", 2)
    result_of = run_concurrently(spark, REFERENCE_SEARCHES, net.folder, {})
    for query, brute_force in REFERENCE_SEARCHES.items():
        assert_rows_equal(result_of(query), brute_force(net))
    assert max(calls.values()) < 30


def test_three_account_cycles_match_brute_force(net, result_of):
    expected = []
    for acct in net.accounts:
        cycle_pairs = [
            {b, c} for b in net.pays[acct] for c in net.pays[b] if acct in net.pays[c]
        ]
        if cycle_pairs:
            expected.append(
                (
                    acct,
                    len(cycle_pairs),
                    sum(bool(pair & net.alerted) for pair in cycle_pairs),
                )
            )
    assert_rows_equal(result_of(graphs.three_account_cycles), expected)


def test_finds_all_pairs_meeting_jaccard_threshold(net, result_of):
    expected = []
    for a, b in itertools.combinations(
        [acct for acct in net.accounts if len(net.pays[acct]) >= 5], 2
    ):
        intersection_size = len(net.pays[a] & net.pays[b])
        union_size = len(net.pays[a] | net.pays[b])
        if 10 * intersection_size >= 3 * union_size:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert expected
    assert_rows_equal(result_of(graphs.similar_recipient_accounts), expected)


def modularity(net, community_by_acct):
    total_degree = sum(len(net.neighbors[acct]) for acct in net.accounts)
    internal_degree = sum(
        community_by_acct[a] == community_by_acct[b]
        for a in net.accounts
        for b in net.neighbors[a]
    )
    volumes = Counter(
        community_by_acct[acct] for acct in net.accounts for _ in net.neighbors[acct]
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_communities_are_connected_and_meet_modularity_threshold(net, result_of):
    rows = index_by_key(result_of(graphs.account_communities))
    assert sorted(rows) == net.accounts
    members = defaultdict(set)
    for acct, row in rows.items():
        members[row.community_id].add(acct)
    for acct, row in rows.items():
        assert tuple(row) == net.describe(acct, members[row.community_id])
    assert all(
        group <= shortest_distances(net.neighbors, label).keys()
        for label, group in members.items()
    )
    assert (
        modularity(net, {acct: row.community_id for acct, row in rows.items()}) >= 0.3
    )


def test_detects_weak_community_structure(spark, tmp_path):
    rng = random.Random(2)
    pairs = itertools.combinations(range(600), 2)
    edge_probability = {True: 0.082, False: 0.018}
    rows = [
        transfer(str(a), str(b))
        for a, b in pairs
        if rng.random() < edge_probability[a % 2 == b % 2]
    ]
    net = ReferenceGraph(write_dataset(tmp_path, transfers=rows))
    detected = {
        row.acct: row.community_id
        for row in graphs.account_communities(spark, net.folder).collect()
    }
    assert modularity(net, detected) >= 0.85 * modularity(
        net, {acct: int(acct) % 2 for acct in net.accounts}
    )


def test_chain_traversal_does_not_rewrite_unchanged_state(spark, tmp_path, monkeypatch):
    star = [transfer("c0", f"leaf{i}") for i in range(500)]
    chain = [transfer(f"c{i}", f"c{i + 1}") for i in range(8)]
    saved_row_counts, original_save = [], state.save

    def save_and_count(df):
        saved = original_save(df)
        saved_row_counts.append(saved.count)
        return saved

    monkeypatch.setattr(state, "save", save_and_count)
    folder = write_dataset(tmp_path, transfers=star + chain, alerts=[("c0", 1)])
    assert index_by_key(graphs.hops_from_alerted(spark, folder))["c8"].hops == 8
    assert sum(saved_row_counts) < 530
