"""Tests that rows per task stay bounded as the ledger grows, regardless of spark.sql.shuffle.partitions."""

import pytest

from ledgersift import settings
from ledgersift.operators.currency import currency_counts_by_day
from ledgersift.operators.legs import explode_account_legs
from ledgersift.operators.monitoring import peak_sending_velocity
from ledgersift.operators.normalize import prepare
from ledgersift.plans.prepared import PreparedLedger
from ledgersift.scaling.hot_keys import KeyHistogram
from ledgersift.sources.tables import Table
from ledgersift.streaming.fan_in import fan_in_windows
from tests.comparing import assert_rows_equal
from tests.ledgers import ledger, transfer

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({settings.TASK_ROWS: TASK_ROWS, "spark.sql.shuffle.partitions": 2})


@pytest.fixture
def transfers(spark):
    return ledger(spark, [transfer(f"from{i}", f"to{i}") for i in range(6 * TASK_ROWS)])


def max_partition_size(df, partition_expr="spark_partition_id()"):
    return max(
        size
        for _, size in df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )


def test_velocity_window_partitions_scale_with_sent_transfers(transfers):
    assert (
        max_partition_size(peak_sending_velocity(prepare(transfers))) < 1.5 * TASK_ROWS
    )


def test_fan_in_scales_partitions_with_input_and_rewrites_only_affected_windows(
    spark, transfers, tmp_path
):
    for tag, batch_df in {
        "first": transfers,
        "second": ledger(spark, [transfer("other", "to7", day=2)]),
    }.items():
        job = fan_in_windows(batch_df, str(tmp_path), days=2, min_senders=1)
        job.store(job.changes, tag)
    table = Table(spark, f"{tmp_path}/table")
    assert (
        max_partition_size(
            table.read_tagged("first").filter("window_end_day = 1"), "input_file_name()"
        )
        < 1.5 * TASK_ROWS
    )
    assert_rows_equal(
        table.read_tagged("second"), [("to7", 2, 2, 2, 200.0), ("to7", 3, 1, 1, 100.0)]
    )


def test_stored_ledger_buckets_scale_with_leg_count(transfers, tmp_path):
    (part,) = PreparedLedger.of(transfers).store(str(tmp_path)).parts
    assert part.legs.count() == 12 * TASK_ROWS
    assert max_partition_size(part.legs, "input_file_name()") < 1.5 * TASK_ROWS


def test_running_currency_count_partitions_scale_with_leg_count(transfers):
    assert (
        max_partition_size(
            currency_counts_by_day(explode_account_legs(prepare(transfers)))
        )
        < 1.5 * TASK_ROWS
    )


def test_key_exceeding_task_row_limit_is_hot_even_below_average_partition_size(
    spark, configure
):
    configure({settings.TASK_ROWS: 500_000, "spark.sql.shuffle.partitions": 12})
    hot_keys = KeyHistogram(spark).hot_keys(
        ["acct"], {1: 2_000_000, 2: 400_000}, total=100_000_000
    )
    assert list(hot_keys.pieces) == [1]
