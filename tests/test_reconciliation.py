"""Tests for reconciling published tables and detecting scatter-gather flows."""

import pytest

from ledgersift import cli
from ledgersift.graph import relays
from ledgersift.operators.normalize import prepare
from ledgersift.plans import jobs
from ledgersift.plans.reconciliation import InconsistentTablesError, run_reconciliation
from ledgersift.sources.publishing import read_exported
from tests.comparing import assert_rows_equal
from tests.ledgers import (
    EXAMPLE_ALERTS,
    EXAMPLE_TRANSFERS,
    make_alerts_df,
    ledger,
    transfer,
    write_dataset,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_dataset(
        tmp_path_factory.mktemp("published"),
        transfers=EXAMPLE_TRANSFERS,
        alerts=EXAMPLE_ALERTS,
    )
    inputs = jobs.JobInputs(f"{folder}/transfers.parquet", f"{folder}/alerts.parquet")
    return jobs.publish_all(spark, inputs, f"{folder}/out", file_format="csv")


def test_writes_each_mismatch_with_values_from_all_three_tables(
    spark, tables, tmp_path, capsys
):
    cli.main(
        [
            "reconcile",
            *(f"--{kind}={table.path}" for kind, table in tables.items()),
            f"--output={tmp_path}",
        ]
    )
    assert capsys.readouterr().out.count('"account_count": 4') == 8
    expected = [
        ("A", "out_degree", 1, 2, 1),
        ("B", "received_count", 5, 4, 5),
        ("B", "in_degree", 3, 4, 3),
        ("B", "out_degree", 3, 5, 3),
        ("B", "pass_through_day_count", 3, 2, 3),
        ("C", "in_degree", 1, 3, 1),
        ("C", "is_alert", 1, 0, 1),
        ("D", "sent_count", 1, 0, 1),
    ]
    assert_rows_equal(
        read_exported(spark, str(tmp_path)),
        [(*row[:2], *map(float, row[2:])) for row in expected],
    )


@pytest.mark.parametrize(
    "kind, change, complaint",
    [
        (
            "basic",
            lambda df: df.union(df.filter("acct = 'C'")),
            "'C', have a repeated .* basic",
        ),
        (
            "daily",
            lambda df: df.union(df.filter("txn_date = 10")),
            "'B', have a repeated .* daily",
        ),
        ("full", lambda df: df.filter("acct <> 'D'"), "'D', are absent from the full"),
    ],
)
def test_rejects_duplicate_keys_and_missing_accounts(
    spark, tables, tmp_path, kind, change, complaint
):
    change(tables[kind].read()).write.parquet(f"{tmp_path}/changed")
    paths = {name: table.path for name, table in tables.items()} | {
        kind: f"{tmp_path}/changed"
    }
    with pytest.raises(InconsistentTablesError, match=complaint):
        run_reconciliation(spark, **paths, output=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_scatter_gather_counts_hub_without_cross_joining_counterparties(spark):
    rows = [transfer(f"payer{n}", "hub", clock="08:00:00") for n in range(20_000)]
    rows += [transfer("hub", f"payee{n}", clock="09:00:00") for n in range(20_000)]
    for n, sent_at in enumerate(["12:00:01", "12:00:00", "11:00:00"]):
        rows += [
            transfer(f"payer{n}", f"mule{n}", day=5),
            transfer(f"mule{n}", f"payee{n}", day=5, clock=sent_at),
        ]
    flows_df = relays.scatter_gather_flows(
        prepare(ledger(spark, rows)), make_alerts_df(spark, [("hub", 9)])
    )
    assert_rows_equal(flows_df, [("payer0", "payee0", 2, 1, 1, 5)])
