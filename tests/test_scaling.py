"""Tests that skew handling preserves results and distributes work across partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from ledgersift import (
    basic_account_features,
    daily_account_features,
    full_account_features,
    settings,
)
from ledgersift.operators.legs import explode_account_legs
from ledgersift.operators.normalize import prepare
from ledgersift.operators.ordering import sort_with_ledger_position, sort_ledger
from ledgersift.operators.timing import bursts
from ledgersift.queries.accounts import account_degrees
from ledgersift.scaling.hot_keys import SALT_COLUMN, HotKeys
from ledgersift.scaling.joins import lookup_join, tiled_join
from ledgersift.scaling.ranking import with_row_number
from ledgersift.scaling.scans import BlockwiseScan, Scan
from ledgersift.sources.dataset import Dataset
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are exact duplicates with key 0."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


def test_only_hot_key_is_salted(configure, skewed):
    assert not HotKeys.measure(skewed, ["key"]).pieces
    configure({settings.HOT_KEY_ROWS: 200})
    hot_keys = HotKeys.measure(skewed, ["key"])
    assert len(hot_keys.pieces) == 1
    assert (
        hot_keys.scatter(skewed)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 340
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_plans, skewed, how):
    lookup_df = spark.range(300).selectExpr("int(id) AS key", "-id AS found")
    assert_rows_equal(
        lookup_join(skewed, lookup_df, ["key"], how, 300),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, configure, skewed, plan_of):
    configure(
        {settings.BROADCAST_ROWS: 300, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    lookup_df = spark.range(300).toDF("key")
    assert "Broadcast" in plan_of(
        lookup_join(skewed, lookup_df, ["key"], lookup_size=300)
    )
    assert "Broadcast" not in plan_of(
        lookup_join(skewed, lookup_df, ["key"], lookup_size=301)
    )


@pytest.mark.parametrize("holder", ["{}", "array({})", "struct(id, array({}))"])
def test_lookup_with_large_strings_is_not_broadcast(
    spark, configure, skewed, plan_of, holder
):
    configure(
        {settings.BROADCAST_ROWS: 300, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    lookup_df = spark.range(300).selectExpr(
        "id AS key", holder.format("repeat('x', 512)") + " AS name"
    )
    assert "Broadcast" not in plan_of(
        lookup_join(skewed, lookup_df, ["key"], lookup_size=300)
    )


def test_tiled_join_matches_plain_join(spark, large_plans):
    left_df = spark.range(60).selectExpr("greatest(id - 40, 0) AS key", "id % 7 AS a")
    right_df = spark.range(50).selectExpr(
        "IF(id < 15, 0, IF(id < 30, 99, id % 25)) AS key", "id % 3 AS b"
    )
    assert_rows_equal(
        tiled_join(left_df, right_df, ["key"]),
        collect_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.parametrize("method", ["before", "through", "overall"])
def test_blockwise_scan_matches_plain_windows(spark, large_plans, method):
    order_expr = "id" if method == "before" else "id div 9"
    value_expr = "IF(id < 50, NULL, id * 7 % 13) AS value"
    df = spark.range(200).selectExpr(
        "id % 2 AS key", "id div 36 AS block", f"{order_expr} AS place", value_expr
    )
    aggregations = {agg_name: (agg_name, "value") for agg_name in ("sum", "min", "max")}
    scans = (scan_cls(["key"], "block", "place") for scan_cls in (Scan, BlockwiseScan))
    plain_df, blockwise_df = (
        getattr(scan, method)(df, **aggregations) for scan in scans
    )
    assert_rows_equal(blockwise_df.select(plain_df.columns), collect_rows(plain_df))


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        spark.range(500).toDF("value"), "number", desc("value")
    )
    assert_rows_equal(numbered_df, [(value, 500 - value) for value in range(500)])


def test_sort_distributes_ties_across_partitions(skewed):
    partition_sizes_df = (
        sort_ledger(skewed, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 700


@pytest.mark.parametrize(
    "table", [basic_account_features, daily_account_features, full_account_features]
)
def test_feature_plans_avoid_python_udfs_and_unscalable_operators(
    spark, small_dir, large_plans, plan_of, table
):
    dataset = Dataset(spark, small_dir)
    plan = plan_of(table(dataset.transfers, dataset.alerts, dataset.rates))
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|Broadcast", plan)


def test_unskewed_accounts_are_shuffled_once(spark, small_dir, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    dataset = Dataset(spark, small_dir)
    assert (
        plan_of(bursts(explode_account_legs(prepare(dataset.transfers)))).count(
            "Exchange"
        )
        == 1
    )
    ledger_and_alerts_plan = plan_of(
        daily_account_features(dataset.transfers, dataset.alerts)
    )
    assert ledger_and_alerts_plan.count("Exchange") == 2


def test_running_currency_count_is_summed_once_in_shared_window(
    spark, small_dir, configure, plan_of
):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    dataset = Dataset(spark, small_dir)
    plan = plan_of(daily_account_features(dataset.transfers, dataset.alerts))
    (window_node,) = [
        line for line in plan.splitlines() if "Window" in line and "sum(daily_" in line
    ]
    assert window_node.count("sum(daily_sent_currency_TWD#") == 1


def test_hot_key_adds_no_ledger_scan_or_shuffle_for_unskewed_accounts(
    spark, small_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, settings.HOT_KEY_ROWS: 300})
    dataset = Dataset(spark, small_dir)
    plan = plan_of(daily_account_features(dataset.transfers, dataset.alerts))
    above_union, below_union = plan.split("Union", 1)
    assert len(re.findall(r"FileScan parquet \[from_acct", plan)) == 1
    assert "Exchange" not in above_union
    assert below_union[: below_union.index("FileScan")].count("Exchange") == 1


def test_full_table_with_hot_key_scans_ledger_four_times(
    spark, small_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, settings.HOT_KEY_ROWS: 300})
    dataset = Dataset(spark, small_dir)
    plan = plan_of(full_account_features(dataset.transfers, dataset.alerts))
    assert (
        "Union" in plan and len(re.findall(r"FileScan parquet \[from_acct", plan)) == 4
    )


def test_sorts_and_ranks_ledger_with_skewed_timestamps_in_one_shuffle(spark, plan_of):
    time_exprs = [
        "IF(id < 4000, 1, id % 3) AS txn_date",
        "IF(id < 4000, 77, id * 37 % 9000) AS txn_time_seconds",
    ]
    sorted_df = sort_with_ledger_position(
        spark.range(8000).selectExpr("id", *time_exprs)
    )
    rows = collect_rows(
        sorted_df.select(
            "txn_date", "txn_time_seconds", "ledger_position", spark_partition_id()
        )
    )
    rank_by_timestamp = {}
    assert rows == sorted(rows) and len(rows) == 8000
    assert all(
        row[2] == rank_by_timestamp.setdefault(row[:2], row_number)
        for row_number, row in enumerate(rows, 1)
    )
    assert all(
        850 < sum(row[3] == partition_id for row in rows) < 1150
        for partition_id in range(8)
    )
    assert len(re.findall(r"\bExchange", plan_of(sorted_df))) == 1


def test_scans_prune_columns_and_push_down_as_of_filter(spark, small_dir, plan_of):
    assert "ReadSchema: struct<from_acct:string,to_acct:string>" in plan_of(
        account_degrees(spark, small_dir)
    )
    dataset = Dataset(spark, small_dir)
    plan = plan_of(full_account_features(dataset.transfers, dataset.alerts, as_of=80))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "from_acct" in line
    ]
    assert scans
    assert all("LessThanOrEqual(txn_date,80)" in scan for scan in scans)
