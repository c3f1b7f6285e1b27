"""Directed triangle (3-cycle) counting on the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import aggregate
from ledgersift.graph.structure import TransferGraph, to_bidirectional_edges
from ledgersift.operators.labels import label_accounts
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save


def three_account_cycles(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count the directed 3-cycles through each account, and how many include another alerted account.

    Each cycle is found once, at the edge opposite its highest-degree vertex, by intersecting two lists of
    higher-degree neighbors. With M edges, each list has at most sqrt(2M) entries. Hubs have the
    shortest lists, so pairs of their neighbors are never enumerated.
    """
    graph = TransferGraph(tx)
    edges = save(graph.links())
    degrees = aggregate(
        to_bidirectional_edges(edges.rows), ["id"], {"degree": "count(*)"}
    )
    # Encode the alert flag in the lowest bit of `member` to avoid joining cycles back to the alerts.
    vertices = label_accounts(graph.accounts, alerts).selectExpr(
        "acct", "id", "2 * id + is_alert AS member"
    )
    vertices = save(vertices.join(degrees, "id")).rows
    ranks = vertices.selectExpr("id", "struct(degree, member)")
    ranked_edges = edges.rows
    for endpoint_col, rank_col in {"id": "payer", "neighbor": "payee"}.items():
        ranked_edges = lookup_join(
            ranked_edges,
            ranks.toDF(endpoint_col, rank_col),
            [endpoint_col],
            "inner",
            graph.size,
            edges.rows,
        )
    ranked_edges = save(
        ranked_edges.selectExpr(
            "payer.member AS payer", "payee.member AS payee", "payer < payee AS goes_up"
        )
    ).rows

    higher_out_neighbors = aggregate(
        ranked_edges.filter("goes_up"), ["payer"], {"onward": "collect_list(payee)"}
    )
    higher_in_neighbors = aggregate(
        ranked_edges.filter("NOT goes_up"), ["payee"], {"back": "collect_list(payer)"}
    )
    candidates = lookup_join(
        ranked_edges,
        higher_out_neighbors.toDF("payee", "onward"),
        ["payee"],
        "inner",
        edges.count,
    )
    candidates = lookup_join(
        candidates,
        higher_in_neighbors.toDF("payer", "back"),
        ["payer"],
        "inner",
        edges.count,
        ranked_edges,
    )
    cycles = candidates.selectExpr(
        "payer", "payee", "explode(array_intersect(onward, back)) AS apex"
    )
    cycle_members = cycles.selectExpr(
        "explode(array(payer, payee, apex)) AS member",
        "payer % 2 + payee % 2 + apex % 2 AS alerted",
    )
    count_exprs = {
        "cycle_count": "count(*)",
        "alerted_cycle_count": "count_if(alerted > member % 2)",
    }
    return vertices.join(
        aggregate(cycle_members, ["member"], count_exprs), "member"
    ).select("acct", *count_exprs)
