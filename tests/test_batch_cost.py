"""Tests for the rows scanned by a daily batch of over 5,000 accounts as the history grows 10x in days and accounts."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from ledgersift import settings
from ledgersift.operators.legs import get_distinct_accounts
from ledgersift.plans.incremental import AccountTable, DailyTotalsTable
from ledgersift.sources.tables import Table
from ledgersift.streaming import bursts, fan_in, features, lateness
from tests.ledgers import make_alerts_df

DAILY_TRANSFERS = 6_000
# History sizes as (number of days, number of accounts).
SHORT, LONG = (12, 6_000), (120, 60_000)
DAYS_LATE = 4


def transfers(spark, num_accounts, start_day, end_day):
    """Generate synthetic transfer messages for days in [start_day, end_day). One in 1,000 is DAYS_LATE days late."""
    return spark.range(
        start_day * DAILY_TRANSFERS, end_day * DAILY_TRANSFERS, numPartitions=2
    ).selectExpr(
        "id AS msg_id",
        f"int(id DIV {DAILY_TRANSFERS}) AS load_date",
        f"hex(xxhash64(id % {num_accounts})) AS from_acct",
        f"hex(xxhash64(pmod(xxhash64(id), {num_accounts}))) AS to_acct",
        "'N' AS is_self_txn",
        "100D AS txn_amt",
        f"int(id DIV {DAILY_TRANSFERS}) - IF(id % 1000 = 0, {DAYS_LATE}, 0) AS txn_date",
        "'12:00:00' AS txn_time",
        "'TWD' AS currency_type",
        "'1' AS channel_type",
    )


def make_stream_runner(make_job):
    def process_batch(batch_df, path, tag):
        job = make_job(batch_df, path)
        job.store(job.changes, tag)

    return process_batch


def merged(make_table):
    def process_batch(batch_df, path, tag):
        table = make_table(batch_df.sparkSession, path)
        if table.table.exists():
            table.add(batch_df, tag)
        else:
            table.build(batch_df)

    return process_batch


JOBS = {
    "accounts": merged(
        lambda spark, path: AccountTable(spark, path, make_alerts_df(spark, []))
    ),
    "daily_totals": merged(DailyTotalsTable),
    "fast_forwards": make_stream_runner(features.fast_forwards),
    "new_currencies": make_stream_runner(features.new_currency_use),
    "fan_in": make_stream_runner(fan_in.fan_in_windows),
    "bursts": make_stream_runner(bursts.burst_sessions),
    "lateness": make_stream_runner(
        lambda df, path: lateness.late_transfer_audit(df, df.limit(0), path)
    ),
}


def count_scanned_rows(df):
    count_df = df.groupBy().count()
    count_df.collect()
    leaves = count_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.relation()
        .location()
        .rootPaths()
        .mkString()
        .endswith(("-history", "-initial"))
    )


@pytest.fixture(scope="module")
def history_read(spark, tmp_path_factory):
    """Return a function mapping a job and table to the history row counts one batch scans for SHORT and LONG."""
    root = tmp_path_factory.mktemp("histories")
    scan_counts = Counter()
    original_read = Table.read

    def read_and_count(table, *args):
        df = original_read(table, *args)
        if Path(table.folder.path).parent in backfilled_dirs:
            scan_counts[table.folder.path] += count_scanned_rows(df)
        return df

    def run_job(name, history_size):
        (num_days, num_accounts), job_dir = (
            history_size,
            root / f"{name}_{history_size[0]}",
        )
        JOBS[name](transfers(spark, num_accounts, 0, num_days), str(job_dir), "history")
        backfilled_dirs.add(job_dir)
        JOBS[name](
            transfers(spark, num_accounts, num_days, num_days + 1),
            str(job_dir),
            "batch",
        )

    backfilled_dirs = set()
    non_adaptive_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with pytest.MonkeyPatch.context() as patch, settings.overridden(
        spark, non_adaptive_conf
    ), ThreadPoolExecutor(5) as pool:
        patch.setattr(Table, "read", read_and_count)
        list(pool.map(run_job, *zip(*product(JOBS, (LONG, SHORT)))))
    return lambda name, table: [
        scan_counts[f"{root}/{name}_{num_days}/{table}"]
        for num_days, _ in (SHORT, LONG)
    ]


def test_batch_has_over_5000_accounts(spark):
    assert all(
        get_distinct_accounts(
            transfers(spark, num_accounts, num_days, num_days + 1)
        ).count()
        > 5_000
        for num_days, num_accounts in (SHORT, LONG)
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("accounts", "active_days"),
        ("fast_forwards", "seconds"),
        ("fan_in", "sender_days"),
        ("bursts", "table"),
        ("lateness", "days"),
    ],
)
def test_day_partitioned_table_scan_stays_bounded_as_history_grows(
    history_read, name, table
):
    short_scan_count, long_scan_count = history_read(name, table)
    assert 0 < long_scan_count <= 2 * short_scan_count


def test_state_store_jobs_do_not_scan_history(history_read):
    assert history_read("new_currencies", "table") == [0, 0]


def test_merges_scan_one_row_per_account_and_pair_and_skip_earlier_days(history_read):
    assert history_read("accounts", "features") == [SHORT[1], LONG[1]]
    assert history_read("accounts", "partners")[1] <= 2 * DAILY_TRANSFERS * LONG[0]
    for scan_count, (_, num_accounts) in zip(
        history_read("daily_totals", "features"), (SHORT, LONG)
    ):
        assert (
            num_accounts < scan_count <= num_accounts + 2 * DAILY_TRANSFERS * DAYS_LATE
        )
