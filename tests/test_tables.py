"""Tests for published tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgersift.sources import tables
from ledgersift.sources.folders import Folder
from ledgersift.sources.publishing import ExportedTable
from ledgersift.sources.scratch import advance, save, scratch_scope, shared_root
from ledgersift.sources.tables import Table
from tests.comparing import assert_rows_equal
from tests.ledgers import EDGE_CASE_KEYS, make_alerts_df


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_replace_round_trips_edge_case_keys(spark, tmp_path, file_format):
    table = Table(spark, str(tmp_path))
    rows = [
        *zip(EDGE_CASE_KEYS, range(len(EDGE_CASE_KEYS))),
        ("carriage\r\nreturn", None),
        (None, 1),
    ]
    table.replace(make_alerts_df(spark, [("earlier", 0)]))
    table.replace(make_alerts_df(spark, rows), file_format=file_format)
    assert_rows_equal(table.read(), rows)
    assert table.superseded() == [table.location(table.history()[0])]


def test_failed_write_preserves_previous_version_and_unmanaged_files(
    spark, tmp_path, stop_before_publishing
):
    (tmp_path / "notes.txt").write_text("not the library's")
    table = Table(spark, str(tmp_path))
    table.replace(make_alerts_df(spark, [("A", 1)]))
    with stop_before_publishing("00000002"):
        table.replace(make_alerts_df(spark, [("B", 2)]))
    assert_rows_equal(table.read(), [("A", 1)])
    table.replace(make_alerts_df(spark, [("C", 3)]))
    assert_rows_equal(table.read(), [("C", 3)])
    assert (tmp_path / "notes.txt").exists()


def test_export_exposes_single_version_to_external_readers(
    spark, tmp_path, stop_before_publishing
):
    (tmp_path / "_notes.txt").write_text("not the library's")
    export = ExportedTable(spark, str(tmp_path))
    export.replace(make_alerts_df(spark, [("A", 1), ("B", 2)]))
    with stop_before_publishing("00000002"):
        export.replace(make_alerts_df(spark, [("C", 3)]))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("A", 1), ("B", 2)])
    export.replace(make_alerts_df(spark, [("D", 4)]), file_format="csv")
    assert_rows_equal(spark.read.csv(str(tmp_path), header=True), [("D", "4")])
    assert (tmp_path / "_notes.txt").exists()


def test_export_interrupted_between_moves_is_readable_and_resumable(
    spark, tmp_path, monkeypatch
):
    export = ExportedTable(spark, str(tmp_path))
    rows = [("A", 1), ("B", 2), ("C", 3)]
    original_move = Folder.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Folder, "move", move_then_fail)
        export.replace(make_alerts_df(spark, rows).repartitionByRange(3, "acct"))
    assert_rows_equal(export.read(), rows)
    export.expose()
    assert_rows_equal(spark.read.parquet(str(tmp_path)), rows)


def test_lookup_with_one_old_day_scans_same_row_count_as_history_grows(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})

    def count_scanned_rows(days):
        table = Table(spark, str(tmp_path / str(days)), day="day")
        table.append(
            spark.range(0, days * 1000, 1, 2).selectExpr(
                "id", f"int(id % {days}) AS day"
            ),
            "all",
        )
        lookup_df = (
            spark.range(days - 12, days)
            .union(spark.range(1))
            .selectExpr("int(id) AS day")
        )
        matched_df = table.read_matching(lookup_df)
        assert len(matched_df.collect()) == 13_000
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(200) == count_scanned_rows(20) == 13_000


def test_append_compaction_preserves_rows_and_tags(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    table = Table(spark, str(tmp_path), day="event_date")
    for batch_id in [*range(6), 0]:
        table.append(make_alerts_df(spark, [("it's", batch_id)]), f"part-{batch_id}")
    assert [write.mode for write in table.current()] == ["bundle2", "bundle1"]
    assert_rows_equal(
        table.read_matching(table.read_tagged("part-5").select("acct")),
        [("it's", n) for n in range(6)],
    )


def test_upsert_replaces_all_rows_per_key_and_is_idempotent_by_tag(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["acct"])
    table.upsert(make_alerts_df(spark, [("A", 1), ("A", 2), ("B", 1)]), "first")
    table.upsert(make_alerts_df(spark, [("A", 3), ("C", 1)]), "second")
    table.upsert(make_alerts_df(spark, [("C", 2), ("C", 3)]), "third")
    table.upsert(make_alerts_df(spark, [("A", 9)]), "first")
    assert_rows_equal(table.read(), [("A", 3), ("B", 1), ("C", 2), ("C", 3)])
    assert_rows_equal(
        table.read_matching(make_alerts_df(spark, [("A", 0)]).select("acct")),
        [("A", 3)],
    )


def test_compaction_preserves_rows_without_rewriting_base_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    table = Table(spark, str(tmp_path), key=["acct"])
    expected = {"base": 0, "k0": 0}
    table.replace(make_alerts_df(spark, expected.items()))
    for batch_id in range(1, 8):
        change = {f"k{batch_id % 5}": batch_id}
        expected |= change
        table.upsert(make_alerts_df(spark, change.items()), f"change-{batch_id}")
    assert [write.mode for write in table.current()] == [
        "replace",
        "level2",
        "level1",
        "upsert",
    ]
    assert len(table.superseded()) == len(table.history()) - 4
    assert_rows_equal(table.read(), expected.items())


def test_append_is_idempotent_by_tag(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for tag in ("one", "two", "one"):
        table.append(make_alerts_df(spark, [("A", 1)]), tag)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="A tag may only hold"):
        table.append(make_alerts_df(spark, []), "../elsewhere")


def test_iteration_state_is_stored_in_checkpoint_dir_and_cleaned_up(spark):
    initial_state = save(spark.range(3))
    next_state = advance(initial_state, initial_state.rows.filter("id > 0"))
    assert next_state.count == 2
    assert Path(next_state.folder.path).parent == Path(shared_root(spark))
    assert not initial_state.folder.exists()


def test_scratch_scope_cleans_up_only_data_saved_within_it(spark):
    saved_before_scope = save(spark.range(1))
    with scratch_scope():
        saved_in_scope = advance(save(spark.range(2)), spark.range(3))
    assert saved_before_scope.folder.exists() and not saved_in_scope.folder.exists()


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
