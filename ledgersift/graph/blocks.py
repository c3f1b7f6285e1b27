"""The graph as a row-partitioned sparse matrix, for iterative algorithms that repeatedly scan every edge.

A join shuffles one row per edge in every iteration. Here edges are partitioned into blocks once, and each step
shuffles one packed array per pair of blocks: the values of the source block's accounts that have a neighbor in
the destination block. Both blocks know the order of these values, so account ids need not be shuffled with them.

The block count grows with the edge count. All of an account's edges are in one block, using at most 16 bytes each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from ledgersift import settings
from ledgersift.functions.formulas import extend, value_if, or_zero
from ledgersift.sources.scratch import MaterializedFrame, save

_MIN_EDGES_PER_BLOCK = 25_000
_MAX_LINKS_PER_BLOCK = 2_000_000
_MESSAGE_SCHEMA = (
    "block int, origin int, name string, dtype string, packed binary, figure double"
)
_ARROW_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.binary(),
    pa.float64(),
)

# (destination block, name, payload), where the payload is an array or a scalar metric.
Message = tuple[int, str, np.ndarray | float]


def _messages_to_table(origin: int, pieces: Iterable[Message]) -> pa.Table:
    rows = [
        {"block": int(block), "origin": origin, "name": name}
        | (
            {"dtype": value.dtype.str, "packed": value.tobytes()}
            if np.ndim(value)
            else {"figure": float(value)}
        )
        for block, name, value in pieces
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(zip(_MESSAGE_SCHEMA.split()[::2], _ARROW_TYPES))
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    max_value = int(values.max(initial=0))
    return values.astype(
        np.min_scalar_type(max_value) if max_value < 2**32 else np.int64
    )


class BlockMessages:
    """The messages received by one block. Arrays with the same name are concatenated in source block order."""

    def __init__(self, pieces: pa.Table):
        self.by_origin: dict[str, dict[int, np.ndarray]] = defaultdict(dict)
        for row in sorted(pieces.to_pylist(), key=lambda row: row["origin"]):
            self.by_origin[row["name"]][row["origin"]] = np.frombuffer(
                row["packed"], row["dtype"]
            )

    def __getitem__(self, name: str) -> np.ndarray:
        return np.concatenate(
            list(self.by_origin[name].values()) or [np.zeros(0, np.int64)]
        )


class GraphBlock:
    """One graph partition: the accounts with `id % count == number`, sorted by id, and their incoming edges."""

    def __init__(self, number: int, count: int, stored: BlockMessages):
        self.number = number
        self.count = count
        self.stored = stored
        self.link_counts = stored["link_counts"].astype(np.int64)

    @cached_property
    def seats(self) -> np.ndarray:
        """The block-local account index of each edge, in ascending order."""
        return np.repeat(np.arange(len(self.link_counts)), self.link_counts)

    def summed(self, edge_values: np.ndarray) -> np.ndarray:
        """Sum per-edge values by account."""
        return np.bincount(self.seats, edge_values, len(self.link_counts))

    def per_link(self, shared: np.ndarray) -> np.ndarray:
        """Return, for each edge, the value that its source account sent via `to_neighbors`."""
        return shared[self.stored["slots"]]

    def to_neighbors(self, name: str, values: np.ndarray) -> Iterator[Message]:
        """Send each account's value once to every block that it has an edge into."""
        parts = np.split(
            values[self.stored["routes"]], np.cumsum(self.stored["route_sizes"])
        )
        return ((block, name, part) for block, part in enumerate(parts) if len(part))

    def to_owners(self, ids: np.ndarray, **columns: np.ndarray) -> Iterator[Message]:
        """Route each row of `columns` to the block that owns the corresponding entry of `ids`."""
        order = np.argsort(downcast_unsigned(ids % self.count), kind="stable")
        for block, rows in enumerate(
            np.split(order, np.cumsum(np.bincount(ids % self.count)))
        ):
            yield from (
                (block, name, values[rows])
                for name, values in columns.items()
                if len(rows)
            )


def _build_block(block_id: int, count: int, ends: dict[str, np.ndarray]) -> pa.Table:
    """Build a block from its accounts' edge endpoints. Duplicate edges sum their weights, or count once if unweighted."""
    ids, node_idx = np.unique(ends["id"], return_inverse=True)
    neighbors = ends["neighbor"]
    is_loop = ends["id"] == ends["neighbor"]
    is_incoming, is_outgoing = (
        (~ends["pays"], ends["pays"]) if "pays" in ends else (~is_loop, ~is_loop)
    )
    sources, source_idx = np.unique(neighbors[is_incoming], return_inverse=True)
    slots = np.empty(len(sources), np.int64)
    slots[np.argsort(downcast_unsigned(sources % count), kind="stable")] = np.arange(
        len(sources)
    )
    edges, edge_idx = np.unique(
        node_idx[is_incoming] * len(sources) + slots[source_idx], return_inverse=True
    )
    routes, _ = np.unique(
        neighbors[is_outgoing] % count * len(ids) + node_idx[is_outgoing],
        return_counts=True,
    )
    block_data = {
        "size": len(edges),
        "ids": ids,
        "link_counts": downcast_unsigned(
            np.bincount(edges // len(sources), minlength=len(ids))
        ),
        "slots": downcast_unsigned(edges % len(sources)),
        "routes": downcast_unsigned(routes % len(ids)),
        "route_sizes": np.bincount(routes // len(ids)),
        "weights": np.ones(len(edges), np.uint8),
        "loops": np.zeros(len(ids), np.uint8),
    }
    if "weight" in ends:
        block_data["weights"] = downcast_unsigned(
            np.bincount(edge_idx, ends["weight"][is_incoming])
        )
        for name, mask in (("loops", is_loop), ("outward_weights", is_outgoing)):
            block_data[name] = downcast_unsigned(
                np.bincount(node_idx[mask], ends["weight"][mask], len(ids))
            )
    return _messages_to_table(
        block_id, ((block_id, name, value) for name, value in block_data.items())
    )


def _group_by_block(rows: DataFrame, count: int) -> GroupedData:
    if "block" not in rows.columns:
        rows = extend(rows, {"block": f"int(pmod(id, {count}))"})
    return rows.repartitionById(count, "block").groupBy("block")


class PartitionedGraph:
    """A graph cached as one block per partition, so blocks are not reshuffled. A saved table backs the cache."""

    def __init__(self, blocks_df: DataFrame, count: int):
        self._saved, self.count = save(blocks_df), count
        self.size = int(aggregate_metrics(self._saved.rows, size="sum")[0])
        self._placed = (
            self._saved.rows.filter("packed IS NOT NULL")
            .repartitionById(count, "block")
            .persist()
        )
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self._placed.count()

    @classmethod
    def of(cls, links: MaterializedFrame, directed: bool = False) -> PartitionedGraph:
        """Build a graph from `id` -> `neighbor` edges with no self-loops and an optional integer `weight`."""
        num_endpoints = 2 * links.count
        parallelism = min(
            1 + num_endpoints // _MIN_EDGES_PER_BLOCK,
            settings.parallel_tasks(links.rows.sparkSession),
        )
        count = parallelism * (
            1 + num_endpoints // (parallelism * _MAX_LINKS_PER_BLOCK)
        )
        stack_expr = (
            "stack(2, id, neighbor, true, neighbor, id, false) AS (id, neighbor, pays)"
        )
        endpoints = links.rows.selectExpr(
            stack_expr, *{"weight"}.intersection(links.rows.columns)
        )

        def build_block(key: tuple, rows: pa.Table) -> pa.Table:
            return _build_block(
                key[0].as_py(),
                count,
                {name: rows[name].to_numpy() for name in rows.column_names},
            )

        return cls(
            _group_by_block(
                endpoints if directed else endpoints.drop("pays"), count
            ).applyInArrow(build_block, _MESSAGE_SCHEMA),
            count,
        )

    def rebuilt(self, pieces: DataFrame) -> PartitionedGraph:
        """Build a new graph from `id`, `neighbor` and `weight` messages sent via `to_owners` for both edge endpoints."""
        count = self.count

        def build_block(key: tuple, rows: pa.Table) -> pa.Table:
            messages = BlockMessages(rows)
            return _build_block(
                key[0].as_py(),
                count,
                {name: messages[name] for name in ("id", "neighbor", "weight")},
            )

        return PartitionedGraph(
            _group_by_block(pieces, count).applyInArrow(build_block, _MESSAGE_SCHEMA),
            count,
        )

    def step(
        self,
        pieces: DataFrame | None,
        *updates: Callable[[GraphBlock, BlockMessages], Iterable[Message]],
    ) -> DataFrame:
        """Run one superstep per update: deliver each block's messages, if any, and gather the ones it emits."""
        messages = self._saved.rows.limit(0) if pieces is None else pieces
        for update in updates:
            messages = self._updated(messages, update)
        return messages

    def _updated(
        self,
        pieces: DataFrame,
        update: Callable[[GraphBlock, BlockMessages], Iterable[Message]],
    ) -> DataFrame:
        count = self.count

        def apply_update(
            key: tuple, block_data: pa.Table, messages: pa.Table
        ) -> pa.Table:
            block_id = key[0].as_py()
            return _messages_to_table(
                block_id,
                update(
                    GraphBlock(block_id, count, BlockMessages(block_data)),
                    BlockMessages(messages),
                ),
            )

        grouped_messages = _group_by_block(
            pieces.filter("packed IS NOT NULL").toDF(*pieces.columns), count
        )
        return (
            self._placed.select("*")
            .groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(apply_update, _MESSAGE_SCHEMA)
        )

    def packed(self, rows: DataFrame, name: str) -> DataFrame:
        """Pack a column into one message per block. `rows` must have one row for every `id` in the graph."""

        def pack(key: tuple, block_rows: pa.Table) -> pa.Table:
            return _messages_to_table(
                key[0].as_py(),
                [(key[0].as_py(), name, block_rows.sort_by("id")[name].to_numpy())],
            )

        return _group_by_block(rows.select("id", name), self.count).applyInArrow(
            pack, _MESSAGE_SCHEMA
        )

    def unpacked(self, pieces: DataFrame, *names: str, kind: str = "long") -> DataFrame:
        """Unpack the named message or block arrays into one row per `id`. Evaluate the result before `discard`."""

        def unpack(rows: pa.Table) -> pa.Table:
            messages = BlockMessages(rows)
            dtype = {"long": np.int64, "double": np.float64}[kind]
            return pa.table(
                {"id": messages["ids"]}
                | {name: messages[name].astype(dtype) for name in names}
            )

        combined = pieces.union(self._saved.rows)
        schema = ", ".join(["id long", *(f"{name} {kind}" for name in names)])
        return _group_by_block(
            combined.filter(combined["name"].isin("ids", *names)), self.count
        ).applyInArrow(unpack, schema)

    def discard(self) -> None:
        self._placed.unpersist()
        self._saved.discard()

    def __enter__(self) -> PartitionedGraph:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def aggregate_metrics(pieces: DataFrame, **aggregates: str) -> tuple[float, ...]:
    """Aggregate each named scalar metric across blocks with the given SQL function, defaulting to 0 if absent."""
    agg_exprs = (
        or_zero(f"{function}({value_if(f'name = {name!r}', 'figure')})")
        for name, function in aggregates.items()
    )
    return tuple(pieces.selectExpr(*agg_exprs).first())
