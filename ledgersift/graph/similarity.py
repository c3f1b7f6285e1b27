"""Jaccard similarity join on recipient sets, used to detect accounts in the same fraud ring."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from ledgersift import settings
from ledgersift.functions.formulas import aggregate, extend
from ledgersift.graph.structure import TransferGraph
from ledgersift.scaling.joins import lookup_join, tiled_join
from ledgersift.scaling.scans import Scan, scan_by_key
from ledgersift.sources.scratch import MaterializedFrame, save


def _meets_jaccard_threshold(
    overlap: str, size_a: str, size_b: str, threshold: Fraction
) -> str:
    """Build a SQL predicate for Jaccard similarity >= `threshold`, using only integer arithmetic."""
    return f"{threshold.denominator} * {overlap} >= {threshold.numerator} * ({size_a} + {size_b} - {overlap})"


def _build_recipient_sets(
    graph: TransferGraph, min_recipients: int
) -> MaterializedFrame:
    """Return eligible accounts' edges with the recipient set's `size` and the recipient's in-degree (`popularity`)."""
    edges = save(graph.links()).rows
    sizes = aggregate(edges, ["id"], {"size": "count(*)"}).filter(
        f"size >= {min_recipients}"
    )
    popularity = aggregate(edges, ["neighbor"], {"popularity": "count(*)"}).filter(
        "popularity > 1"
    )
    members = lookup_join(edges, sizes, ["id"], "inner", graph.size)
    return save(
        lookup_join(members, popularity, ["neighbor"], "inner", graph.size, edges)
    )


def _generate_candidate_pairs(
    members: DataFrame, min_recipients: int, threshold: Fraction
) -> DataFrame:
    """Generate the pairs that could meet `threshold`, based on their rarest shared recipient.

    A pair's overlap is bounded by the number of recipients at least as popular as that one. A hub sorts
    last in every set, where the bound is too low, so its senders are never paired through it (prefix
    filtering; Xiao, Wang, Lin and Yu, 2008).
    """

    def count_remaining(df: DataFrame, scan: Scan) -> DataFrame:
        return scan.through(df, remaining=("sum", "1"))

    with_sort_keys = extend(
        members, {"rarity": "-popularity", "tie_break": "neighbor % 1024"}
    )
    ranked = scan_by_key(
        with_sort_keys, ["id"], count_remaining, block="rarity", position="tie_break"
    )
    min_partner_size = f"greatest({min_recipients}, remaining)"
    prefixes = save(
        ranked.filter(
            _meets_jaccard_threshold("remaining", "size", min_partner_size, threshold)
        )
    ).rows
    prefixes = prefixes.select("neighbor", "id", "size", "remaining")
    index_prefixes = prefixes.filter(
        _meets_jaccard_threshold("remaining", "size", "size", threshold)
    )
    pairs = tiled_join(
        index_prefixes.toDF("neighbor", "a", "size_a", "remaining_a"),
        prefixes.toDF("neighbor", "b", "size_b", "remaining_b"),
        ["neighbor"],
    )
    can_meet_threshold = _meets_jaccard_threshold(
        "least(remaining_a, remaining_b)", "size_a", "size_b", threshold
    )
    is_ordered = "size_a < size_b OR (size_a = size_b AND a < b)"
    return (
        pairs.filter(is_ordered)
        .filter(can_meet_threshold)
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _count_shared_recipients(
    candidates: DataFrame, members: MaterializedFrame
) -> DataFrame:
    """Count each pair's shared recipients. Sets are hash-sharded, with power-of-two shard counts so shards align."""
    rows_per_shard = settings.tile_rows(candidates.sparkSession)

    def num_shards_expr(size_col: str) -> str:
        return f"shiftleft(1L, int(ceil(log2(ceil({size_col} / {rows_per_shard})))))"

    sharded = extend(
        members.rows, {"shard": f"pmod(xxhash64(neighbor), {num_shards_expr('size')})"}
    )
    recipient_sets = aggregate(
        sharded, ["id", "shard"], {"recipients": "collect_list(neighbor)"}
    )
    shard_pairs = extend(
        candidates,
        {"shard_b": f"explode(sequence(0L, {num_shards_expr('size_b')} - 1))"},
    )
    shard_pairs = save(
        extend(shard_pairs, {"shard_a": f"shard_b % {num_shards_expr('size_a')}"})
    ).rows
    joined = shard_pairs
    for side in ("a", "b"):
        join_keys = [side, f"shard_{side}"]
        joined = lookup_join(
            joined,
            recipient_sets.toDF(*join_keys, f"set_{side}"),
            join_keys,
            "inner",
            members.count,
            shard_pairs,
        )
    return aggregate(
        joined,
        candidates.columns,
        {"shared": "sum(size(array_intersect(set_a, set_b)))"},
    )


def similar_recipient_accounts(
    tx: DataFrame, min_recipients: int = 5, threshold: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Find all account pairs whose recipient sets have Jaccard similarity >= `threshold`. The result is exact."""
    graph = TransferGraph(tx)
    members = _build_recipient_sets(graph, min_recipients)
    overlaps = _count_shared_recipients(
        _generate_candidate_pairs(members.rows, min_recipients, threshold), members
    )
    similar_pairs = overlaps.filter(
        _meets_jaccard_threshold("shared", "size_a", "size_b", threshold)
    ).selectExpr(
        "least(a, b) AS first",
        "greatest(a, b) AS second",
        "shared AS shared_recipients",
        "shared / (size_a + size_b - shared) AS similarity",
    )
    account_pairs = graph.named(
        graph.named(save(similar_pairs).rows, "first", "acct_a"), "second", "acct_b"
    )
    return account_pairs.select("acct_a", "acct_b", "shared_recipients", "similarity")
