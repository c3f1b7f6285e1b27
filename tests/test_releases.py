"""Tests that all tables read from a release come from the same run."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgersift.plans import jobs
from ledgersift.sources.publishing import CatalogTable
from ledgersift.sources.releases import Release
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import transfer, write_dataset

TABLE_KINDS = ("basic", "full")
RUN_PAIRS_SQL = """SELECT one.basic.run, other.full.run FROM risk_all one JOIN risk_all other
    ON one.basic.acct = other.full.acct WHERE one.table_name = 'basic' AND other.table_name = 'full'"""


@pytest.fixture
def tables(spark, tmp_path):
    catalog_tables = {
        kind: CatalogTable(spark, f"{tmp_path}/{kind}", f"risk_{kind}")
        for kind in TABLE_KINDS
    }
    yield catalog_tables
    for table in catalog_tables.values():
        table.unregister()


@pytest.fixture
def release(spark, tables):
    risk_release = Release(spark, "risk_all")
    yield risk_release
    risk_release.unregister()


def publish(release, tables, run_id, *extra_columns):
    for table in tables.values():
        table.stage(
            release.spark.range(0, 1, 1, 1).selectExpr(
                "'A' AS acct", f"{run_id} AS run", *extra_columns
            )
        )
    release.expose(tables)


def test_join_never_mixes_runs_during_concurrent_publishing(spark, release, tables):
    reader_session = spark.newSession()
    stop_event = threading.Event()
    run_pairs = set()

    def poll_release():
        while not stop_event.is_set():
            run_pairs.update(map(tuple, reader_session.sql(RUN_PAIRS_SQL).collect()))

    publish(release, tables, 0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_release)
        try:
            for run_id in range(1, 5):
                publish(release, tables, run_id)
        finally:
            stop_event.set()
    future.result()
    assert run_pairs and run_pairs <= {(run_id, run_id) for run_id in range(5)}
    assert spark.sql(RUN_PAIRS_SQL).collect() == [(4, 4)]


def test_release_reads_are_snapshots_with_pruning_and_predicate_pushdown(
    release, tables, plan_of
):
    publish(release, tables, 1)
    snapshot = release.read()
    publish(release, tables, 2, "1.5D AS `X.``Y' Z`")
    latest_df = release.read()["full"]
    assert [collect_rows(snapshot[kind]) for kind in TABLE_KINDS] == [[("A", 1)]] * 2
    assert (latest_df.columns[-1], collect_rows(latest_df)) == (
        "X.`Y' Z",
        [("A", 2, 1.5)],
    )
    plan = plan_of(latest_df.filter("run > 1").select("run"))
    assert plan.count("FileScan") == 1
    assert "GreaterThan(run,1)" in plan and "ReadSchema: struct<run:int>" in plan


def test_release_stays_consistent_when_job_fails_between_catalog_swaps(
    spark, tmp_path, release, monkeypatch
):
    def select_day_as_run(ledger, alerts):
        return ledger.parts[0].legs.selectExpr("acct", "txn_date AS run")

    def run_job(day):
        folder = write_dataset(
            tmp_path / str(day), transfers=[transfer("A", None, day)]
        )
        inputs = jobs.JobInputs(
            f"{folder}/transfers.parquet", f"{folder}/alerts.parquet"
        )
        jobs.publish_all(spark, inputs, str(tmp_path), name="risk")

    def failing_expose(table, original_expose=CatalogTable.expose):
        if table.name == "risk_full":
            raise OSError("stopped by the test")
        original_expose(table)

    monkeypatch.setattr(jobs, "_TABLES", dict.fromkeys(TABLE_KINDS, select_day_as_run))
    run_job(1)
    monkeypatch.setattr(CatalogTable, "expose", failing_expose)
    with pytest.raises(OSError, match="stopped by the test"):
        run_job(2)
    assert [spark.table(f"risk_{kind}").first().run for kind in TABLE_KINDS] == [2, 1]
    assert spark.sql(RUN_PAIRS_SQL).collect() == [(2, 2)]


def test_version_referenced_by_release_is_not_superseded(spark, release, tables):
    publish(release, tables, 1)
    basic_table = tables["basic"]
    basic_table.replace(spark.sql("SELECT 'A' AS acct, 2 AS run"))
    assert basic_table.superseded() == []
    release.expose(tables)
    assert basic_table.superseded() == [basic_table.location(basic_table.version(1))]


def test_refuses_to_overwrite_another_writers_view(spark, tables):
    spark.sql("CREATE VIEW someone_elses_all AS SELECT 1 AS acct")
    with pytest.raises(FileExistsError, match="another writer"):
        publish(Release(spark, "someone_elses_all"), tables, 1)
    assert_rows_equal(spark.table("someone_elses_all"), [(1,)])
    spark.sql("DROP VIEW someone_elses_all")
