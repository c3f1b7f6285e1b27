"""Profiling and persisting a ledger once produces the same tables with fewer scans and no further shuffle."""

from collections import Counter
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from ledgersift import cli, settings
from ledgersift.operators.legs import explode_account_legs
from ledgersift.operators.validation import validate_ledger
from ledgersift.plans import jobs
from ledgersift.plans.feature_tables import basic_table, daily_table, full_table
from ledgersift.plans.prepared import PreparedLedger
from ledgersift.queries import jobs as job_queries
from ledgersift.scaling.hot_keys import HotKeys, HotKeyLayout
from ledgersift.sources.buckets import read_buckets, read_hot_rows, write_buckets
from ledgersift.sources.dataset import Dataset
from ledgersift.sources.publishing import read_exported
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.ledgers import EXAMPLE_TRANSFERS, ledger, read_rows

TABLE_BUILDERS = [basic_table, daily_table, full_table]
SINGLE_HUB_CONF = {
    settings.HOT_KEY_ROWS: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def scans_of(spark, path):
    """Count Parquet scans of the path per Spark action in the block, omitting actions that do not read it."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_counts = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).collect()
    baseline_id = list_executions().last().executionId()
    with settings.overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield scan_counts
    for execution_id in range(
        baseline_id + 1, list_executions().last().executionId() + 1
    ):
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        scan_counts += filter(
            None,
            [
                sum(
                    " Scan parquet" in node and path in node
                    for node in plan.split("\n\n")
                )
            ],
        )


@pytest.fixture(scope="module")
def ledgers(spark, odd_dir, tmp_path_factory):
    """Return the edge-case ledger with one hub, a copy stored in four buckets, and the alerts."""
    dataset = Dataset(spark, odd_dir)
    with settings.overridden(spark, SINGLE_HUB_CONF):
        raw = PreparedLedger.of(dataset.transfers, dataset.rates)
    return (
        raw,
        raw.store(str(tmp_path_factory.mktemp("it's prepared")), buckets=4),
        dataset.alerts,
    )


def test_profiles_days_currencies_and_hubs_in_single_scan(spark, odd_dir, configure):
    configure(SINGLE_HUB_CONF)
    dataset = Dataset(spark, odd_dir)
    rows = read_rows(odd_dir, "transfers")
    with scans_of(spark, dataset.path("transfers")) as scans:
        profile = validate_ledger(dataset.transfers)
    assert scans == [1]
    assert profile.transfers_by_day == Counter(row[4] for row in rows)
    assert profile.transfer_count(as_of=7) == sum(row[4] <= 7 for row in rows)
    assert profile.currencies == sorted({row[6] for row in rows} - {None})
    assert len(profile.hubs.pieces) == 1
    assert profile.hubs == HotKeys.measure(
        explode_account_legs(dataset.transfers), ["acct"]
    )


@pytest.mark.parametrize("table", TABLE_BUILDERS)
def test_stored_and_raw_ledgers_produce_same_table(ledgers, table):
    raw, stored, alerts_df = ledgers
    assert [part.hubs for part in stored.parts] == [
        HotKeyLayout.BUCKETED,
        HotKeyLayout.SPREAD,
    ]
    assert stored.profile == raw.profile
    actual_df = table(stored, alerts_df)
    expected_df = table(raw, alerts_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("table", TABLE_BUILDERS)
def test_only_alerts_are_shuffled_for_non_hub_accounts(
    ledgers, configure, plan_of, table
):
    configure({**SINGLE_HUB_CONF, "spark.sql.shuffle.partitions": 13})
    _, stored, alerts_df = ledgers
    plan = plan_of(table(PreparedLedger(stored.profile, stored.parts[:1]), alerts_df))
    legs_side, _, alerts_side = plan.partition("Exchange")
    assert "Bucketed: true" in legs_side and "Bucketed: false" not in plan
    assert "event_date" in alerts_side and "is_sent" not in alerts_side


def test_write_buckets_balances_hot_key_and_writes_one_file_per_bucket(
    spark, tmp_path, configure
):
    configure(SINGLE_HUB_CONF)
    skewed_df = spark.range(0, 9000, 1, 5).selectExpr(
        "IF(id % 3 = 0, 'hub', string(id % 700)) AS key", "id"
    )
    write_buckets(
        skewed_df, str(tmp_path), HotKeys.measure(skewed_df, ["key"]), buckets=6
    )
    for is_hot in ("true", "false"):
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"is_hot={is_hot}/part-*")
        ]
        assert len(row_counts) == 6 and max(row_counts) < 1.5 * min(row_counts)
    read_args = (spark, str(tmp_path.parent), [tmp_path.name], skewed_df.schema, "key")
    assert_rows_equal(
        read_buckets(*read_args, 6).union(read_hot_rows(*read_args)),
        collect_rows(skewed_df),
    )
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]


def test_building_all_three_tables_scans_ledger_twice(spark, small_dir):
    with scans_of(spark, f"{small_dir}/transfers.parquet") as scans:
        job_queries.all_feature_tables_run(spark, small_dir).collect()
    assert scans == [1, 1]


def test_job_profiles_ledger_once_and_reports_add_no_scans(spark, small_dir, tmp_path):
    inputs = jobs.JobInputs(
        f"{small_dir}/transfers.parquet", f"{small_dir}/alerts.parquet"
    )
    with scans_of(spark, inputs.transactions) as scans:
        jobs.run_daily(spark, inputs, f"{tmp_path}/daily").report().collect()
    assert scans == [1, 1]
    with scans_of(spark, inputs.transactions) as scans:
        run = jobs.run_full(spark, inputs, f"{tmp_path}/full")
        assert (
            run.report().first().transfer_count
            == run.input_profile().first().transfer_count
        )
    assert len(scans) == 2 and scans[0] == 1


def test_full_table_from_prepared_ledger_matches_direct_build(spark, small_dir):
    expected = collect_rows(job_queries.full_account_features(spark, small_dir))
    assert_rows_equal(
        job_queries.full_features_from_prepared_ledger(spark, small_dir), expected
    )


def test_commands_reuse_prepared_ledger(spark, small_dir, tmp_path):
    dataset = Dataset(spark, small_dir)
    prepared_dir = f"{tmp_path}/ledger"
    output_dir = f"{tmp_path}/basic"
    rates_arg = f"--rates={dataset.path('fx_rates')}"
    cli.main(
        [
            "prepare",
            f"--transactions={dataset.path('transfers')}",
            rates_arg,
            f"--output={prepared_dir}",
        ]
    )
    args = [
        "basic",
        f"--transactions={prepared_dir}",
        f"--alerts={dataset.path('alerts')}",
        f"--output={output_dir}",
    ]
    with scans_of(spark, dataset.path("transfers")) as scans:
        cli.main(args)
    assert scans == []
    assert_matches_sql(
        spark,
        small_dir,
        job_queries.basic_account_features,
        read_exported(spark, output_dir),
    )
    with pytest.raises(ValueError, match="valued already"):
        cli.main([*args, rates_arg])


def test_interrupted_preparation_preserves_previous_ledger(
    spark, tmp_path, stop_before_publishing
):
    def prepare_ledger(num_transfers):
        PreparedLedger.of(ledger(spark, EXAMPLE_TRANSFERS[:num_transfers])).store(
            str(tmp_path)
        )

    def count_stored_legs():
        return (
            PreparedLedger.open(spark.newSession(), str(tmp_path)).parts[0].legs.count()
        )

    with pytest.raises(FileNotFoundError):
        count_stored_legs()
    prepare_ledger(2)
    with stop_before_publishing("00000002"):
        prepare_ledger(3)
    assert count_stored_legs() == 4
    prepare_ledger(0)
    assert count_stored_legs() == 0
