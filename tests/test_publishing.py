"""Tests for what external readers see, by path and by catalog name, while a table is replaced."""

import csv
import json
import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from ledgersift import cli, settings
from ledgersift.plans import jobs
from ledgersift.sources.files import (
    read_features,
    write_account_features,
    write_daily_features,
)
from ledgersift.sources.folders import Folder
from ledgersift.sources.publishing import (
    CatalogTable,
    IncompleteTableError,
    read_exported,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import EDGE_CASE_KEYS, make_alerts_df, transfer, write_dataset


def make_daily_df(spark, day, rows, tasks=8):
    return spark.range(0, rows, 1, tasks).selectExpr(
        "string(id) AS acct", f"{day} AS txn_date"
    )


def read_as_external_reader(folder):
    """Return the txn_date values read without the library, or None if the _SUCCESS marker is missing."""
    if not (folder / "_SUCCESS").exists():
        return None
    files = sorted(folder.glob("*.csv"))
    assert [file.name for file in files] == json.loads(
        (folder / "_SUCCESS").read_text()
    )["files"]
    return [
        int(row["txn_date"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def fail_after_moves(patch, max_moves):
    original_move, call_counter = Folder.move, count()

    def failing_move(*args):
        if next(call_counter) >= max_moves:
            raise OSError("stopped by the test")
        original_move(*args)

    patch.setattr(Folder, "move", failing_move)


def test_large_export_recovers_from_failures_moving_old_and_new_files(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    export = write_daily_features(make_daily_df(spark, 1, 2000), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 2000
    assert read_as_external_reader(tmp_path) == [1] * 2000
    for attempt in (
        lambda: write_daily_features(make_daily_df(spark, 2, 2000), str(tmp_path)),
        export.expose,
    ):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped by the test"
        ):
            fail_after_moves(patch, 1500)
            attempt()
        assert read_as_external_reader(tmp_path) is None
        assert len({file.name.split("-")[1] for file in tmp_path.glob("*.csv")}) == 1
        with pytest.raises(IncompleteTableError):
            read_exported(spark, str(tmp_path))
    assert_rows_equal(export.read().groupBy("txn_date").count(), [(2, 2000)])
    cli.main(["expose", f"--output={tmp_path}"])
    assert read_as_external_reader(tmp_path) == [2] * 2000
    assert len(list(tmp_path.glob("_versions/00000001-*/*.csv"))) == 2000


@pytest.mark.parametrize("moves", range(6))
def test_failure_at_any_move_leaves_old_table_or_no_success_marker(
    spark, tmp_path, monkeypatch, moves
):
    write_daily_features(make_daily_df(spark, 1, 2, tasks=2), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        fail_after_moves(patch, moves)
        write_daily_features(make_daily_df(spark, 2, 2, tasks=2), str(tmp_path))
    assert read_as_external_reader(tmp_path) == (None if moves else [1, 1])
    write_daily_features(make_daily_df(spark, 3, 3), str(tmp_path))
    assert read_as_external_reader(tmp_path) == [3, 3, 3]


def test_files_are_moved_concurrently(spark, tmp_path, configure, monkeypatch):
    configure({settings.FILE_THREADS: 16})
    original_move = Folder.move
    barrier = threading.Barrier(16, timeout=30)

    def move_with_barrier(folder, name, *destination):
        if name.startswith("part-"):
            barrier.wait()
        original_move(folder, name, *destination)

    monkeypatch.setattr(Folder, "move", move_with_barrier)
    for day in (1, 2):
        write_daily_features(make_daily_df(spark, day, 32, tasks=32), str(tmp_path))
    assert read_as_external_reader(tmp_path) == [2] * 32


def test_task_commits_from_failed_write_are_invisible_to_readers(spark, tmp_path):
    export = write_daily_features(make_daily_df(spark, 1, 2), str(tmp_path))
    failing_df = make_daily_df(
        spark, "IF(id < 99, 2, raise_error('the last task fails'))", rows=100, tasks=100
    )
    with pytest.raises(Exception, match="the last task fails"):
        write_daily_features(failing_df, export.path)
    assert list(tmp_path.glob("_versions/00000002-*/part-*.csv"))
    assert read_as_external_reader(tmp_path) == [1, 1]
    assert export.read().count() == 2


def test_copied_export_preserves_schema_and_partial_copy_is_rejected(spark, tmp_path):
    write_daily_features(make_daily_df(spark, 1, 3, tasks=3), f"{tmp_path}/out")
    full_copy = shutil.copytree(
        tmp_path / "out",
        tmp_path / "copy [1]",
        ignore=shutil.ignore_patterns("_versions"),
    )
    assert_rows_equal(
        read_exported(spark, str(full_copy)), [("0", 1), ("1", 1), ("2", 1)]
    )
    partial_copy = shutil.copytree(
        full_copy, tmp_path / "partial", ignore=shutil.ignore_patterns("*-00001-*")
    )
    with pytest.raises(IncompleteTableError, match="not those"):
        read_exported(spark, str(partial_copy))


def test_refuses_to_overwrite_another_writers_output(spark, tmp_path):
    make_daily_df(spark, 1, 2).write.csv(f"{tmp_path}/out")
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="another writer"):
        write_daily_features(make_daily_df(spark, 2, 2), f"{tmp_path}/out")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_export_rolls_back_and_forward_between_versions(spark, tmp_path, capsys):
    for day in (1, 2):
        export = write_daily_features(
            make_daily_df(spark, day, 2, tasks=2), str(tmp_path)
        )
    v1_file_names = sorted(
        file.name for file in tmp_path.glob("_versions/00000001-*/*.csv")
    )
    for version in (1, 2, 1):
        cli.main(["expose", f"--output={tmp_path}", f"--version={version}"])
        assert read_as_external_reader(tmp_path) == [version] * 2
        assert (
            len(json.loads(capsys.readouterr().out.splitlines()[0])["superseded"])
            == version - 1
        )
    assert sorted(file.name for file in tmp_path.glob("*.csv")) == v1_file_names
    assert_rows_equal(
        read_features(spark, export.path, {"txn_date": "int"}), [(1,), (1,)]
    )
    with pytest.raises(FileNotFoundError, match="no version 3"):
        export.version(3)
    write_daily_features(make_daily_df(spark, 3, 1), export.path)
    assert read_as_external_reader(tmp_path) == [3]


def test_version_with_exposed_files_is_never_superseded(spark, tmp_path, monkeypatch):
    export = write_daily_features(make_daily_df(spark, 1, 2, tasks=2), str(tmp_path))
    export.stage(make_daily_df(spark, 2, 2), file_format="csv")
    assert (read_as_external_reader(tmp_path), export.superseded()) == ([1, 1], [])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        fail_after_moves(patch, 2)
        export.expose()
    assert (read_as_external_reader(tmp_path), export.superseded()) == (None, [])
    export.expose(export.version(1))
    assert (read_as_external_reader(tmp_path), export.superseded()) == ([1, 1], [])
    export.expose()
    assert (read_as_external_reader(tmp_path), export.superseded()) == (
        [2, 2],
        [export.location(export.version(1))],
    )


def write_job_inputs(folder, transfers):
    dataset_dir = write_dataset(folder, transfers=transfers)
    return jobs.JobInputs(
        f"{dataset_dir}/transfers.parquet", f"{dataset_dir}/alerts.parquet"
    )


def test_failure_on_last_table_keeps_previous_version_of_all_tables(
    spark, tmp_path, stop_before_publishing, monkeypatch
):
    def select_active_days(ledger, alerts):
        return ledger.parts[0].legs.select("acct", "txn_date")

    def publish(inputs):
        jobs.publish_all(spark, inputs, f"{tmp_path}/out", file_format="csv")

    def read_exposed_days():
        return [read_as_external_reader(tmp_path / "out" / kind) for kind in kinds]

    kinds = ("basic", "daily", "full")
    monkeypatch.setattr(jobs, "_TABLES", dict.fromkeys(kinds, select_active_days))
    old_inputs, new_inputs = (
        write_job_inputs(tmp_path / str(day), [transfer("A", None, day)])
        for day in (1, 2)
    )
    publish(old_inputs)
    with stop_before_publishing("/full/"):
        publish(new_inputs)
    assert read_exposed_days() == [[1]] * 3
    publish(new_inputs)
    assert read_exposed_days() == [[2]] * 3


def test_csv_with_single_line_edge_case_keys_is_splittable(spark, tmp_path, configure):
    keys = [
        None,
        "\ufeffmark",
        "\0",
        "a\u2028b",
        *(key for key in EDGE_CASE_KEYS if "\n" not in key),
    ]
    rows = [(key, i) for i in range(200) for key in keys]
    export = write_account_features(
        make_alerts_df(spark, rows).coalesce(1), str(tmp_path)
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2048,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    split_df = export.read_in_splits()
    assert (
        export.read().rdd.getNumPartitions() == 1
        and split_df.rdd.getNumPartitions() > 10
    )
    assert_rows_equal(split_df, rows)
    assert_rows_equal(split_df.select("event_date"), [row[1:] for row in rows])


@pytest.mark.parametrize(
    "key, currency, is_split",
    [("B", "TWD", True), ("two\nlines", "TWD", False), ("B", "T\nWD", False)],
    ids=repr,
)
def test_daily_report_splits_files_unless_values_contain_newlines(
    spark, tmp_path, configure, key, currency, is_split
):
    inputs = write_job_inputs(
        tmp_path, [transfer(None, key, day, currency=currency) for day in (1, 2)]
    )
    run = jobs.run_daily(spark, inputs, f"{tmp_path}/out")
    configure(
        {"spark.sql.files.maxPartitionBytes": 128, "spark.sql.files.openCostInBytes": 0}
    )
    assert (
        run.read().rdd.getNumPartitions() > len(run.read().inputFiles())
    ) == is_split
    assert_rows_equal(run.report(), [(2, 27, 0, 0.0, [currency], [3])])


@pytest.fixture
def named(spark, tmp_path):
    table = CatalogTable(spark, str(tmp_path), "default.accounts_under_test")
    yield table
    table.unregister()


def test_catalog_swaps_rows_schema_and_format_atomically_without_moving_files(
    spark, tmp_path, named, monkeypatch
):
    fail_after_moves(monkeypatch, 0)
    old_rows = [*zip(EDGE_CASE_KEYS, range(len(EDGE_CASE_KEYS))), (None, None)]
    write_account_features(
        make_alerts_df(spark, old_rows), str(tmp_path), "csv", name=named.name
    )
    snapshot_df = spark.table(named.name)
    wider_df = spark.sql("SELECT 'A' AS acct, 1.5D AS x, 2 AS y")
    write_account_features(wider_df, str(tmp_path), "parquet", name=named.name)
    assert_rows_equal(spark.newSession().table(named.name), [("A", 1.5, 2)])
    assert_rows_equal(snapshot_df, old_rows)
    assert named.superseded() == [named.location(named.history()[0])]
    named.expose(named.history()[0])
    assert_rows_equal(spark.table(named.name), old_rows)
    assert named.superseded() == []


def test_concurrent_catalog_readers_see_only_complete_versions(spark, named):
    reader_session = spark.newSession()
    stop_event = threading.Event()
    snapshots = set()

    def read_counts_by_day():
        return tuple(
            collect_rows(reader_session.table(named.name).groupBy("txn_date").count())
        )

    def poll_table():
        while not stop_event.is_set():
            snapshots.add(read_counts_by_day())

    named.replace(make_daily_df(spark, 0, 100))
    with ThreadPoolExecutor(2) as pool:
        futures = [pool.submit(poll_table) for _ in range(2)]
        try:
            for day in range(1, 6):
                named.replace(make_daily_df(spark, day, 100, tasks=20))
        finally:
            stop_event.set()
    assert not any(future.result() for future in futures)
    assert len(snapshots) > 1 and snapshots <= {((day, 100),) for day in range(6)}
    assert read_counts_by_day() == ((5, 100),)


def test_failure_before_catalog_swap_keeps_old_table(
    spark, named, stop_before_publishing, monkeypatch
):
    named.replace(make_daily_df(spark, 1, 1))
    with stop_before_publishing("00000002"):
        named.replace(make_daily_df(spark, 2, 1))
    with monkeypatch.context() as patch:
        patch.setattr(CatalogTable, "expose", lambda table: None)
        named.replace(make_daily_df(spark, 3, 1))
    assert_rows_equal(spark.table(named.name), [("0", 1)])
    assert named.superseded() == []
    named.expose()
    assert_rows_equal(spark.table(named.name), [("0", 3)])


def test_rejects_conflicting_or_invalid_table_name(spark, tmp_path):
    spark.sql("CREATE VIEW someone_elses AS SELECT 1 AS acct")
    with pytest.raises(FileExistsError, match="another writer"):
        CatalogTable(spark, str(tmp_path), "someone_elses").replace(
            make_daily_df(spark, 1, 1)
        )
    spark.sql("DROP VIEW someone_elses")
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="may only hold"):
        CatalogTable(spark, str(tmp_path), "two words")
