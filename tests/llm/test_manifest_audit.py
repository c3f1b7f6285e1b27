"""Tests for auditing datasets against a stored manifest. All documents are synthetic and tampering is deliberate."""

import pytest
from pyspark.sql.functions import expr

from ledgersift.llm.manifest import build_manifest
from ledgersift.llm.manifest_audit import audit_dataset
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_df, get_executed_plan

SCHEMA = "doc_id long, lang string, text string"
FIELDS = ("doc_id", "lang", "text")
ROWS = [
    (1, "en", "kept"),
    (2, "en", "long " * 100_000),
    (3, "en", "removed"),
    (4, None, None),
    *[(5, "de", "copy")] * 3,
    (None, "de", "no id"),
]


@pytest.fixture(scope="module")
def pinned(spark, tmp_path_factory):
    """Return the manifest entries after a Parquet round trip, along with the Merkle root."""
    manifest = build_manifest(make_df(spark, ROWS, SCHEMA), FIELDS)
    path = f"{tmp_path_factory.mktemp('pinned')}/entries"
    manifest.entries.write.parquet(path)
    manifest.discard()
    return spark.read.parquet(path), manifest.root


def run_audit(spark, rows, entries, root):
    colliding_columns = (
        f"0 AS {name}" for name in "id leaf path is_proven found status".split()
    )
    return audit_dataset(
        make_df(spark, rows, SCHEMA).selectExpr("*", *colliding_columns),
        entries,
        root,
        FIELDS,
    )


def test_unchanged_dataset_is_intact_regardless_of_row_order(spark, pinned):
    result = run_audit(spark, ROWS[::-1], *pinned)
    assert not any(
        operator in get_executed_plan(result) for operator in ("Python", "Join")
    )
    assert_rows_equal(
        result,
        [
            (doc_id, 3 if doc_id == 5 else 1, 0, 0, 0, "intact")
            for doc_id in (1, 2, 3, 4, 5, None)
        ],
    )


def test_reports_changed_missing_and_added_rows(spark, pinned):
    modified_rows = [
        ROWS[0],
        (2, "en", ROWS[1][2] + "!"),
        (4, None, ""),
        ROWS[4],
        ROWS[-1],
        ROWS[-1],
        (6, "en", "new"),
    ]
    expected = [
        (1, 1, 0, 0, 0, "intact"),
        (2, 0, 1, 1, 0, "changed"),
        (3, 0, 0, 1, 0, "missing"),
        (4, 0, 1, 1, 0, "changed"),
        (5, 1, 0, 2, 0, "missing"),
        (6, 0, 1, 0, 0, "added"),
        (None, 1, 1, 0, 0, "added"),
    ]
    assert_rows_equal(run_audit(spark, modified_rows, *pinned), expected)


def test_forged_or_duplicate_entries_do_not_verify_rows(spark, pinned):
    entries, root = pinned
    tampered_proof = expr(
        "CASE doc_id WHEN 2 THEN slice(proof, 2, 9) WHEN 3 THEN NULL ELSE proof END"
    )
    forged_entries = entries.withColumn("proof", tampered_proof).union(
        entries.filter("doc_id = 1")
    )
    result = run_audit(spark, [*ROWS, ROWS[0]], forged_entries, root).filter(
        "status <> 'intact'"
    )
    assert_rows_equal(
        result,
        [
            (1, 1, 1, 0, 0, "added"),
            (2, 0, 1, 0, 1, "unproven"),
            (3, 0, 1, 0, 1, "unproven"),
        ],
    )


def test_empty_tables(spark, pinned):
    entries, root = pinned
    assert_rows_equal(
        run_audit(spark, [], entries, root).groupBy("status").sum("lost_rows"),
        [("missing", len(ROWS))],
    )
    assert_rows_equal(
        run_audit(spark, ROWS[:1], entries.limit(0), None), [(1, 0, 1, 0, 0, "added")]
    )
    assert_rows_equal(run_audit(spark, [], entries.limit(0), None), [])
