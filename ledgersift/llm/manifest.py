"""Merkle manifests: a root digest that identifies a whole dataset, plus an inclusion proof for each row.

Each group's rows, ordered by id, are the leaves of one tree, and the group roots (subroots) are the leaves
of a top-level tree. Bitmap ranking assigns each leaf a position, which determines its parent and its slot
in that parent, so each level is a single aggregation with a few nodes per key. Proofs are propagated down
the same levels and exploded to one per row only after the last shuffle. All digests are lowercase
hexadecimal SHA-256.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from ledgersift.functions.formulas import aggregate, extend
from ledgersift.llm.bitmap_rank import rank_by_id
from ledgersift.scaling.joins import lookup_join
from ledgersift.scaling.ranking import numbered
from ledgersift.sources.scratch import MaterializedFrame, save

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RUN_DIGEST = "sha2(array_join(slots.digest, ''), 256)"


def leaf_digest(*fields: Column) -> Column:
    """Compute a row's digest. Each field is encoded as `<UTF-8 byte length>:<text>`, or as `-` if null."""
    texts = (field.cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and a proof. It matches the manifest root only if the proof is for that leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof into one digest, in leaf-to-root and left-to-right order."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _prepend_proof_step(digests: str, slot: str, parent_proof: str) -> str:
    """Build SQL for the proof of the node at `slot`: its left and right siblings, then its parent's proof."""
    before = f"slice({digests}, 1, {slot})"
    after = f"slice({digests}, {slot} + 2, size({digests}))"
    return f"array_prepend({parent_proof}, struct(array_join({before}, '') AS before, array_join({after}, '') AS after))"


@dataclass(frozen=True)
class _MerkleForest:
    """One Merkle tree per `group_key`, stored by level, leaves first. Each row is a `run` of siblings in `slots`."""

    levels: list[MaterializedFrame]
    arity: int

    @classmethod
    def over(cls, nodes: DataFrame, max_width: int, arity: int) -> _MerkleForest:
        """Build a forest from rows with a `position`, their group's `width`, and a `node` struct with a `digest`."""
        agg_exprs = {
            "by_slot": f"map_from_entries(collect_list(struct(int(position % {arity}), node)))"
        }
        slots = (
            "transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot]) AS slots"
        )
        levels: list[MaterializedFrame] = []
        while not levels or max_width > arity ** len(levels):
            runs = aggregate(
                extend(nodes, {"run": f"position DIV {arity}"}),
                ["group_key", "width", "run"],
                agg_exprs,
            )
            levels.append(save(runs.selectExpr("group_key", "width", "run", slots)))
            nodes = (
                levels[-1]
                .rows.filter(f"width > {arity}")
                .selectExpr(
                    "group_key",
                    f"(width - 1) DIV {arity} + 1 AS width",
                    "run AS position",
                    f"struct({_RUN_DIGEST} AS digest) AS node",
                )
            )
        return cls(levels, arity)

    def roots(self) -> DataFrame:
        """Return each group's root `digest`. The root of a single-leaf group is the leaf digest itself."""
        digest = f"IF(width = 1, slots[0].digest, {_RUN_DIGEST}) AS digest"
        roots_by_level = (
            level.rows.filter(f"width <= {self.arity}").selectExpr("group_key", digest)
            for level in self.levels
        )
        return reduce(lambda acc, df: acc.union(df), roots_by_level)

    def proofs(self) -> DataFrame:
        """Return each leaf's `node`, `position` and inclusion `proof` up to its group's root."""
        empty_proof = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"
        runs = extend(self.levels[-1].rows, {"above": empty_proof})
        for level in reversed(self.levels[:-1]):
            parents = runs.selectExpr(
                "group_key",
                "run AS parent",
                "slots.digest AS siblings",
                "above AS higher",
            )
            children = extend(level.rows, {"parent": f"run DIV {self.arity}"})
            parent_proof = f"coalesce({_prepend_proof_step('siblings', f'int(run % {self.arity})', 'higher')}, {empty_proof}) AS above"
            joined = children.join(
                parents.hint("merge"), ["group_key", "parent"], "left"
            )
            runs = joined.selectExpr(*level.rows.columns, parent_proof)
        leaves = runs.selectExpr("*", "slots.digest AS siblings").selectExpr(
            "*", "posexplode(slots) AS (slot, node)"
        )
        proof = f"IF(width = 1, above, {_prepend_proof_step('siblings', 'slot', 'above')}) AS proof"
        return leaves.selectExpr(
            "group_key", "node", f"run * {self.arity} + slot AS position", proof
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle `root` (None if the dataset is empty) and its `entries`, one per input row.

    Each entry has the row's id and group, its `position` in the group, its `leaf` digest, the group's
    `subroot`, the `root`, and a `proof`. For each level, the proof holds the concatenated sibling digests
    `before` and `after` the node on the path to the root.
    """

    root: str | None
    entries: DataFrame
    scratch: list[MaterializedFrame]

    def discard(self) -> None:
        """Delete the scratch files. `entries` cannot be evaluated afterwards."""
        for frame in self.scratch:
            frame.discard()


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_column: str = "doc_id",
    group_column: str = "lang",
    arity: int = 8,
    extra_columns: Mapping[str, Column] | None = None,
) -> Manifest:
    """Build a manifest by hashing each row's `fields` into a leaf and every `arity` consecutive nodes into a parent.

    The last run of a level may have fewer nodes, and is hashed even if it has only one. Groups are sorted
    by their UTF-8 bytes, and null is a separate group that sorts first. Within a group, null ids sort
    first and ties on id are broken by leaf digest; duplicate rows become separate leaves. A null field
    hashes differently from an empty one, text is never truncated before hashing, and empty input produces
    no entries. Other columns are ignored regardless of their names, unless `extra_columns` adds them to
    the entries.

    The documents are read once and never shuffled, and the result is independent of row order and
    partitioning. No task holds an entire group, and only the root and a few counts are collected to the driver.
    """
    if arity < 2:
        raise ValueError("A node must be able to have two children.")
    aliased_extras = [
        column.alias(name) for name, column in (extra_columns or {}).items()
    ]
    leaves = save(
        documents.select(
            coalesce(
                concat(lit("="), documents[group_column].cast("string")), lit("")
            ).alias("group_key"),
            documents[id_column].cast("long").alias("id"),
            leaf_digest(*(documents[name] for name in fields)).alias("digest"),
            struct(
                documents[id_column], documents[group_column], *aliased_extras
            ).alias("own"),
        )
    )
    ranked = rank_by_id(leaves.rows, tie_break="digest")
    widths = save(ranked.widths)
    group_count, max_width = widths.rows.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()
    nodes = lookup_join(
        ranked.rows,
        widths.rows,
        ["group_key"],
        "inner",
        group_count,
        measure_on=leaves.rows,
    )
    group_trees = _MerkleForest.over(
        extend(nodes, {"node": "struct(digest, own)"}), max_width, arity
    )

    subroots = numbered(group_trees.roots(), "place", "group_key")
    leaf_exprs = [
        "'' AS group_key",
        f"{group_count}L AS width",
        "place - 1 AS position",
    ]
    top_tree = _MerkleForest.over(
        subroots.rows.selectExpr(*leaf_exprs, "struct(digest, group_key) AS node"),
        group_count,
        arity,
    )
    subroot_proofs = save(
        top_tree.proofs().selectExpr(
            "node.group_key", "node.digest AS subroot", "proof AS crown"
        )
    )
    root = next((row.digest for row in top_tree.roots().collect()), None)
    for intermediate in (leaves, *ranked.scratch, widths, subroots, *top_tree.levels):
        intermediate.discard()

    estimated_digest_count = group_count * arity * len(top_tree.levels)
    entries = lookup_join(
        group_trees.proofs(),
        subroot_proofs.rows,
        ["group_key"],
        "inner",
        estimated_digest_count,
        group_trees.levels[0].rows,
    )
    digest_columns = [
        col("node.digest").alias("leaf"),
        "subroot",
        lit(root).cast("string").alias("root"),
    ]
    entries = entries.select(
        "node.own.*",
        "position",
        *digest_columns,
        concat("proof", "crown").alias("proof"),
    )
    return Manifest(root, entries, [*group_trees.levels, subroot_proofs])
