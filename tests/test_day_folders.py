"""Tests for partition pruning on a ledger partitioned by day."""

import json

import pytest

from ledgersift import cli, full_account_features, read_transactions
from ledgersift.sources.files import read_recent_transactions, write_ledger_by_day
from ledgersift.sources.publishing import read_exported
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import (
    EXAMPLE_ALERTS,
    EXAMPLE_TRANSFERS,
    make_alerts_df,
    ledger,
    transfer,
    write_dataset,
)

CURRENCIES = ["JPY", "TWD", "USD", "XXX"]


def corrupt_day_partitions(ledger_dir, *days):
    """Overwrite the files in the given day partitions with invalid bytes so that reading them fails."""
    for day in days:
        for file in (ledger_dir / f"txn_date={day}").glob("part-*"):
            file.write_bytes(b'spoilt "on purpose')


@pytest.fixture(scope="module")
def up_to_day_12(spark):
    transactions = ledger(spark, EXAMPLE_TRANSFERS[:6])
    return collect_rows(
        full_account_features(
            transactions, make_alerts_df(spark, EXAMPLE_ALERTS), currencies=CURRENCIES
        )
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_full_job_prunes_partitions_after_cutoff(
    spark, tmp_path, capsys, up_to_day_12, file_format
):
    ledger_dir = tmp_path / "ledger"
    alerts_path = f"{write_dataset(tmp_path, alerts=EXAMPLE_ALERTS)}/alerts.parquet"
    ledger(spark, EXAMPLE_TRANSFERS).write.save(
        str(ledger_dir), file_format, partitionBy="txn_date", header=True
    )
    corrupt_day_partitions(ledger_dir, 33, 34, 40)
    command = [
        "full",
        f"--transactions={ledger_dir}",
        f"--alerts={alerts_path}",
        f"--output={tmp_path}/out",
        "--as-of=12",
    ]
    cli.main([*command, "--profile", "--currencies", *CURRENCIES])
    assert_rows_equal(read_exported(spark, f"{tmp_path}/out"), up_to_day_12)
    profile = json.loads(capsys.readouterr().out.splitlines()[0])
    assert list(profile.values()) == [6, 4, 3, 1, 12, 11 * 86_400, 4, 3, 1, 40]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        cli.main(command)


def test_full_table_prunes_partitions_of_input_dataframe(spark, tmp_path, up_to_day_12):
    write_ledger_by_day(ledger(spark, EXAMPLE_TRANSFERS), f"{tmp_path}/ledger")
    transactions = spark.read.parquet(f"{tmp_path}/ledger")
    corrupt_day_partitions(tmp_path / "ledger", 33, 34, 40)
    features_df = full_account_features(
        transactions,
        make_alerts_df(spark, EXAMPLE_ALERTS),
        as_of=12,
        currencies=CURRENCIES,
    )
    assert_rows_equal(features_df, up_to_day_12)


def test_recent_transactions_are_read_with_partition_pruning(spark, tmp_path):
    unpartitioned_path = (
        f"{write_dataset(tmp_path, transfers=EXAMPLE_TRANSFERS)}/transfers.parquet"
    )
    partitioned_dir = tmp_path / "ledger"
    cli.main(
        [
            "by-day",
            f"--transactions={unpartitioned_path}",
            f"--output={partitioned_dir}",
        ]
    )
    corrupt_day_partitions(partitioned_dir, 1, 33)
    for path in (unpartitioned_path, str(partitioned_dir)):
        assert_rows_equal(
            read_recent_transactions(spark, path, days=7), EXAMPLE_TRANSFERS[7:]
        )
        assert_rows_equal(
            read_recent_transactions(spark, path, days=3, as_of=12),
            EXAMPLE_TRANSFERS[4:6],
        )
        assert_rows_equal(read_transactions(spark, path, since=13, until=32), [])


def test_null_date_fails_validation_despite_cutoff(spark, tmp_path):
    write_ledger_by_day(
        ledger(spark, [*EXAMPLE_TRANSFERS, transfer("A", "B", day=None)]),
        f"{tmp_path}/ledger",
    )
    transactions = read_transactions(spark, f"{tmp_path}/ledger", until=12)
    with pytest.raises(Exception, match="Unparseable txn_date"):
        full_account_features(
            transactions, make_alerts_df(spark, []), as_of=12, currencies=CURRENCIES
        )
