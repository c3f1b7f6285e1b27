"""Graph representations for iterative algorithms: integer account IDs and pre-partitioned edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift import settings
from ledgersift.functions.formulas import SqlExpressions, aggregate
from ledgersift.operators.labels import label_accounts
from ledgersift.operators.legs import (
    get_distinct_accounts,
    filter_inter_account_transfers,
)
from ledgersift.scaling.hot_keys import SALT_COLUMN, HotKeys
from ledgersift.scaling.joins import lookup_join
from ledgersift.scaling.ranking import ordered_ids
from ledgersift.sources.scratch import save

_MIN_EDGES_PER_TASK = 25_000


class TransferGraph:
    """Transfer graph with integer account IDs, so iterations shuffle 8 bytes instead of a variable-length key.

    IDs follow the code point order of the keys, so the smallest `id` maps to the smallest account key.
    """

    def __init__(self, tx: DataFrame):
        self.transfers = filter_inter_account_transfers(tx)
        account_ids = ordered_ids(get_distinct_accounts(tx), "acct")
        self.accounts = account_ids.rows.select("acct", "id")
        self.size = account_ids.count

    def links(
        self, agg_exprs: SqlExpressions | None = None, where: str = "true"
    ) -> DataFrame:
        """Return one edge per sender `id` and recipient `neighbor`, with aggregates over their transfers."""
        return self.numbered(
            aggregate(
                self.transfers.filter(where), ["from_acct", "to_acct"], agg_exprs or {}
            )
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace `from_acct` with `id` and `to_acct` with `neighbor` in a DataFrame derived from the transfers."""
        for key_col, id_col in {"from_acct": "id", "to_acct": "neighbor"}.items():
            ids = self.accounts.toDF(key_col, id_col)
            df = lookup_join(
                df, ids, [key_col], "inner", self.size, self.transfers
            ).drop(key_col)
        return df

    def named(self, df: DataFrame, id_col: str, key_col: str) -> DataFrame:
        """Replace the nullable account IDs in `id_col` with their account keys in `key_col`."""
        return lookup_join(
            df, self.accounts.toDF(key_col, id_col), [id_col], "left", self.size
        ).drop(id_col)

    def describe_groups(self, members: DataFrame, alerts: DataFrame) -> DataFrame:
        """Return each `acct` with the smallest account key, size and alerted account count of its `label` group."""
        members = save(
            label_accounts(members, alerts).select("acct", "label", "is_alert")
        )
        agg_exprs = {
            "group_id": "min(acct)",
            "group_size": "count(*)",
            "alerted_in_group": "sum(is_alert)",
        }
        groups = aggregate(members.rows, ["label"], agg_exprs)
        return lookup_join(
            members.rows, groups, ["label"], "inner", members.count
        ).select("acct", *agg_exprs)


def to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Emit each edge in both directions; `pays` is true where `id` is the sender."""
    return links.selectExpr("""inline(array(
            struct(id, neighbor, true AS pays),
            struct(neighbor AS id, id AS neighbor, false AS pays)))""")


def to_undirected_edges(links: DataFrame) -> DataFrame:
    """Return one row per account and neighbor, ignoring transfer direction."""
    return to_bidirectional_edges(links).drop("pays").distinct()


class Adjacency:
    """Cached edges, partitioned by `id` once so that each iteration shuffles only account values.

    A hub's edges are salted across several partitions, and its value is replicated to each of them.
    The cache is backed by a materialized table, from which lost partitions are recomputed.
    """

    def __init__(self, links: DataFrame):
        self._saved = save(links)
        self.links, self.size = self._saved.rows, self._saved.count
        self._hot = HotKeys.measure(self.links, ["id"])
        join_keys = self._hot.join_keys
        max_partitions = 1 + self.size // _MIN_EDGES_PER_TASK
        num_partitions = min(
            max_partitions, settings.shuffle_partitions(links.sparkSession)
        )
        partitioned = self._hot.scatter(self.links).repartition(
            num_partitions, *join_keys
        )
        self._placed = partitioned.sortWithinPartitions(*join_keys).persist()

    def follow(self, values: DataFrame) -> DataFrame:
        """Join the accounts in `values` to their outgoing edges."""
        return self._placed.join(self._hot.replicate(values), self._hot.join_keys).drop(
            SALT_COLUMN
        )

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_) -> None:
        self._placed.unpersist()
        self._saved.discard()
