"""Identify the rows of a dataset that differ from its Merkle manifest.

Rebuilding the manifest detects whether anything changed; this module reports what changed. Only the root
hash must be trusted: a stored entry is valid only if its Merkle proof verifies against that root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, to_json

from ledgersift.functions.formulas import aggregate, extend
from ledgersift.llm.manifest import (
    DOCUMENT_FIELDS,
    compute_root_from_proof,
    leaf_digest,
)

_DIGEST_LENGTH = 64
_COUNT_AGGREGATES = {
    "found": "count_if(is_proven IS NULL)",
    "proven": "count_if(is_proven)",
    "unproven": "count_if(NOT is_proven)",
}
_DIFF_AGGREGATES = {
    "intact_rows": "sum(least(found, proven))",
    "unlisted_rows": "sum(greatest(found - proven, 0))",
    "lost_rows": "sum(greatest(proven - found, 0))",
    "unproven_entries": "sum(unproven)",
}
_STATUS_EXPR = """CASE
    WHEN unproven_entries > 0 THEN 'unproven'
    WHEN unlisted_rows > 0 AND lost_rows > 0 THEN 'changed'
    WHEN unlisted_rows > 0 THEN 'added'
    WHEN lost_rows > 0 THEN 'missing'
    ELSE 'intact' END"""


def _proof_matches_root(root: str | None) -> Column:
    return (
        compute_root_from_proof(col("leaf"), col("proof")) == lit(root).cast("string")
    ).eqNullSafe(True)


def audit_dataset(
    documents: DataFrame,
    entries: DataFrame,
    root: str | None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per id in either table, with its audit `status` and the underlying counts.

    `intact_rows` counts rows with an entry that verifies against `root`, `unlisted_rows` counts rows without
    one, and `lost_rows` counts verified entries with no matching row. The status is `intact`, `added`,
    `missing`, `changed` (both unlisted and lost rows) or `unproven` (an entry fails verification). Rows
    deleted from both tables are not detected here; use `find_manifest_gaps` for those.

    Null ids are grouped as one id. Each duplicate row needs its own entry, and duplicate entries count once.
    Texts are hashed in full, null and empty fields are distinct, other columns are ignored regardless of name,
    and two empty tables produce no rows. Each table is scanned once, and only pre-aggregated ids and digests
    are shuffled, so any number of duplicates costs one shuffled row per task.
    """
    is_proven = _proof_matches_root(root).alias("is_proven")
    proof_hash = sha2(to_json("proof"), 256).alias("path")
    expected_df = (
        entries.select(entries[id_column].alias("id"), "leaf", is_proven, proof_hash)
        .distinct()
        .drop("path")
    )
    digest = leaf_digest(*(documents[name] for name in fields))
    actual_df = documents.select(documents[id_column].alias("id"), digest.alias("leaf"))
    counts_df = aggregate(
        expected_df.unionByName(actual_df, allowMissingColumns=True),
        ["id", "leaf"],
        _COUNT_AGGREGATES,
    )
    return extend(
        aggregate(counts_df, ["id"], _DIFF_AGGREGATES), {"status": _STATUS_EXPR}
    ).withColumnRenamed("id", id_column)


def find_manifest_gaps(entries: DataFrame, root: str | None) -> DataFrame:
    """Locate missing entries. The result is empty if and only if every leaf under `root` has a verified entry.

    Each row is the `path` (child indices from the root) of a node whose first leaf has no verified entry. That
    leaf represents the node within its sibling group, and any proof through a group reveals the group's size.
    Other leaves under a reported node may also be missing, as may those to its right if no other entry
    represents their group.

    Null or unverifiable entries count as missing, duplicates count once, and other columns are ignored. With no
    verified entries the empty path is returned, unless the dataset was empty and therefore has no root. The shuffle
    carries roughly one small row per entry, without digests, and each key collects one sibling group's indices.
    """
    verified_df = entries.select("leaf", "proof").filter(_proof_matches_root(root))
    slots_df = verified_df.selectExpr(
        f"transform(proof, step -> int(length(step.before) DIV {_DIGEST_LENGTH})) AS slots",
        f"transform(proof, step -> int(length(step.before || step.after) DIV {_DIGEST_LENGTH})) AS last_slots",
    )
    levels_expr = "coalesce(nullif(array_position(transform(slots, slot -> slot > 0), true), 0), size(slots))"
    nodes_df = slots_df.selectExpr(
        "*", f"posexplode(slice(slots, 1, int({levels_expr}))) AS (level, slot)"
    ).selectExpr(
        "reverse(slice(slots, level + 2, size(slots))) AS run",
        "slot",
        "last_slots[level] AS last_slot",
    )
    groups_df = aggregate(
        nodes_df,
        ["run"],
        {"vacant": "array_except(sequence(0, max(last_slot)), collect_set(slot))"},
    )
    gaps_df = groups_df.selectExpr("run", "explode(vacant) AS slot").selectExpr(
        "array_append(run, slot) AS path"
    )
    if root is None:
        return gaps_df
    all_missing_df = aggregate(verified_df.limit(1), [], {"found": "count(*)"}).filter(
        "found = 0"
    )
    return gaps_df.union(all_missing_df.selectExpr("CAST(array() AS ARRAY<INT>)"))
