"""Tests for the Merkle manifest against a sort-based pure Python reference. All documents are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgersift.llm.bitmap_rank import rank_by_id
from ledgersift.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import make_df, get_executed_plan

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof as (left, right) sibling hashes per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, arity=8):
    """Return the expected (row, position, subroot, root, proof) for every row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    groups = [
        list(group_rows)
        for _, group_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, group_rows)), arity)
        for group_rows in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, position, subroot, root, proofs[position] + subroot_proof)
        for group_rows, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(group_rows)
    ]


def assert_matches_reference_manifest(documents, rows, arity=8):
    manifest = build_manifest(documents, arity=arity)
    proof = col("proof")
    proof_columns = [
        proof_digest(proof),
        compute_root_from_proof(col("leaf"), proof),
        F.size(proof),
    ]
    expected = [
        (
            row[0],
            row[2],
            position,
            plain_leaf(row),
            subroot,
            root,
            digest(map("".join, steps)),
            root,
            len(steps),
        )
        for row, position, subroot, root, steps in reference_manifest(rows, arity)
    ]
    assert Counter(
        collect_rows(manifest.entries.select("*", *proof_columns).drop("proof"))
    ) == Counter(expected)
    assert manifest.root == expected[0][5]
    manifest.discard()
    assert not any(scratch_table.folder.exists() for scratch_table in manifest.scratch)


def make_document(doc_id, lang, text="text"):
    return doc_id, "web", lang, text and len(text) or None, text


def test_matches_reference_across_group_sizes_and_id_ranges(spark):
    rng = random.Random(3)
    group_sizes = {
        None: 9,
        "": 1,
        "-": 2,
        "B": 8,
        "a": 64,
        "é": 65,
        "～": 513,
        "\U0001f600": 7,
        "z": 1,
    }
    rows = [
        make_document(doc_id, lang)
        for lang, size in group_sizes.items()
        for doc_id in rng.sample(range(-5000, 5000), size)
    ]
    sparse_ids = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        63,
        64,
        *(rng.getrandbits(64) - 2**63 for _ in range(60)),
    ]
    rows += [make_document(doc_id, "far") for doc_id in sparse_ids] + [
        make_document(doc_id, "dense") for doc_id in range(4000, 4300)
    ]
    rng.shuffle(rows)
    assert_matches_reference_manifest(make_df(spark, rows, SCHEMA).repartition(5), rows)


def test_large_input_plans_handle_nulls_ties_duplicates_and_column_name_collisions(
    spark, large_plans
):
    rows = (
        [(None,) * 5] * 3
        + [make_document(7, "en")] * 20
        + [make_document(doc_id, "en") for doc_id in (6, 8, 70, 5000, None)]
    )
    rows += [
        make_document(7, "en", text) for text in (None, "", "-", "1:a", "ü" * 500_000)
    ]
    colliding_columns = (
        f"0 AS {name}"
        for name in "id group_key own word position width leaf root subroot proof".split()
    )
    assert_matches_reference_manifest(
        make_df(spark, rows, SCHEMA).selectExpr("*", *colliding_columns), rows, arity=4
    )


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark):
    rows = [make_document(1, "en")]
    assert_matches_reference_manifest(make_df(spark, rows, SCHEMA), rows)
    empty_manifest = build_manifest(make_df(spark, [], SCHEMA))
    assert (empty_manifest.root, empty_manifest.entries.collect()) == (None, [])


def test_only_unchanged_rows_pass_proof_verification(spark):
    rows = [make_document(doc_id, "en", f"text {doc_id}") for doc_id in range(12)]
    manifest = build_manifest(make_df(spark, rows, SCHEMA))
    rows[3], rows[4] = make_document(3, "en", "Text 3"), (4, None, *rows[4][2:])
    modified_df = make_df(spark, rows, SCHEMA).join(
        manifest.entries.select("doc_id", "proof"), "doc_id"
    )
    computed_root = compute_root_from_proof(
        leaf_digest(*map(col, DOCUMENT_FIELDS)), col("proof")
    )
    assert_rows_equal(
        modified_df.filter(computed_root != manifest.root).select("doc_id"),
        [(3,), (4,)],
    )
    assert "Python" not in get_executed_plan(manifest.entries)


def test_ranks_distinct_ids_without_sort_or_shuffle(spark):
    df = spark.range(0, 30_000, 3, 4).selectExpr("string(id % 2) AS group_key", "id")
    ranked_df = rank_by_id(df, tie_break="id").rows
    assert not any(
        operator in get_executed_plan(ranked_df)
        for operator in ("Sort", "Window", "Exchange hash", "Exchange range")
    )
    assert_rows_equal(
        ranked_df,
        [(str(row_id % 2), row_id, row_id // 6) for row_id in range(0, 30_000, 3)],
    )
