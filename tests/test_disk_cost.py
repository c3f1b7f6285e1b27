"""Test that writing a day-partitioned ledger and building its tables avoid unnecessary disk usage."""

import pytest

from ledgersift import settings
from ledgersift.plans.feature_tables import daily_table, full_table
from ledgersift.plans.prepared import PreparedLedger
from ledgersift.sources.files import (
    read_transactions,
    write_account_features,
    write_ledger_by_day,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import (
    EXAMPLE_ALERTS,
    EXAMPLE_TRANSFERS,
    make_alerts_df,
    ledger,
    transfer,
)


@pytest.mark.parametrize("table", [daily_table, full_table])
def test_label_join_does_not_reshuffle_wide_rows_with_more_shuffle_partitions(
    spark, tmp_path, configure, plan_of, table
):
    write_ledger_by_day(ledger(spark, EXAMPLE_TRANSFERS), f"{tmp_path}/days")
    prepared = PreparedLedger.of(read_transactions(spark, f"{tmp_path}/days"))
    configure(
        {
            settings.TASK_ROWS: 10,
            "spark.sql.shuffle.partitions": 999,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    legs_side, _ = plan_of(
        table(prepared, make_alerts_df(spark, EXAMPLE_ALERTS))
    ).split("FileScan")
    assert legs_side.count("Exchange") == 1


def test_day_partitions_are_smaller_than_uncompressed_keys(spark, tmp_path):
    transfers_df = ledger(
        spark, [transfer(f"from{i}", f"to{i}", i % 2) for i in range(4000)]
    )
    hashed_df = transfers_df.selectExpr(
        "md5(from_acct) from_acct",
        "md5(to_acct) to_acct",
        "* EXCEPT (from_acct, to_acct)",
    )
    write_ledger_by_day(hashed_df, f"{tmp_path}/days")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("days/*/part-*"))
        < 0.7 * 4000 * 64
    )
    assert_rows_equal(
        read_transactions(spark, f"{tmp_path}/days"), collect_rows(hashed_df)
    )


@pytest.mark.parametrize(
    ("chosen", "splits"), [({}, 2), ({"spark.sql.files.maxPartitionBytes": "128m"}, 1)]
)
def test_table_write_uses_small_input_splits_unless_configured(
    spark, tmp_path, configure, chosen, splits
):
    spark.range(0, 4, 1, 4).write.parquet(f"{tmp_path}/in")
    # The open cost makes each of the four files count as 20 MB.
    configure(
        {
            "spark.sql.files.openCostInBytes": "20m",
            "spark.sql.files.minPartitionNum": 1,
            **chosen,
        }
    )
    df = spark.read.parquet(f"{tmp_path}/in").selectExpr(
        "string(id) AS acct", "spark_partition_id() AS split"
    )
    assert (
        write_account_features(df, f"{tmp_path}/out")
        .read()
        .select("split")
        .distinct()
        .count()
        == splits
    )
