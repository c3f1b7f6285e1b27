"""Test that incrementally adding deliveries to a prepared ledger matches a full rebuild."""

import json
from collections import Counter

import pytest

from ledgersift import cli, full_account_features, settings
from ledgersift.plans import jobs
from ledgersift.plans.feature_tables import (
    basic_account_features,
    basic_table,
    daily_table,
    full_table,
)
from ledgersift.plans.prepared import (
    PreparedLedger,
    add_delivery,
    list_superseded_folders,
)
from ledgersift.queries.jobs import full_features_after_deliveries
from ledgersift.sources.dataset import Dataset
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import (
    EXAMPLE_ALERTS,
    EXAMPLE_TRANSFERS,
    make_alerts_df,
    ledger,
    read_rows,
    transfer,
    write_dataset,
)

# `riser` is under the 30-leg hot key threshold in each batch, but its total exceeds it from the second batch on.
BATCHES = [
    [*EXAMPLE_TRANSFERS, *(transfer("riser", f"early {i}", 5) for i in range(20))],
    [transfer(f"late {i}", "riser", 41 + i % 2, currency="EUR") for i in range(20)],
    [],
    [transfer("riser", "A", 50), transfer("two\nlines", None, 50, currency=None)],
]


def count_expected_legs(batches):
    return Counter(
        (account, row[4])
        for batch in batches
        for row in batch
        for account in row[:2]
        if account
    )


def count_stored_legs(prepared):
    return Counter(
        leg
        for part in prepared.parts
        for leg in collect_rows(part.legs.select("acct", "txn_date"))
    )


def corrupt_ledger_folder(ledger_dir, sequence_number):
    """Overwrite the leg files in a numbered ledger folder with invalid bytes so that reading them fails."""
    files = list(ledger_dir.glob(f"{sequence_number:08d}-*/*/part-*"))
    assert files
    for file in files:
        file.write_bytes(b"spoilt on purpose")


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """Store the batches incrementally with different shuffle partition counts and return the ledger path."""
    path = str(tmp_path_factory.mktemp("it's [grown]"))
    with settings.overridden(spark, {settings.HOT_KEY_ROWS: "30"}):
        assert (
            len(
                PreparedLedger.of(ledger(spark, BATCHES[0]))
                .store(path, buckets=3)
                .parts
            )
            == 1
        )
        for batch_number, batch in enumerate(BATCHES[1:], start=2):
            with settings.overridden(
                spark, {"spark.sql.shuffle.partitions": str(batch_number)}
            ):
                add_delivery(ledger(spark, batch), path, f"batch {batch_number}")
    return path


def test_profile_includes_all_deliveries(spark, grown):
    profile = PreparedLedger.open(spark, grown).profile
    rows = [row for batch in BATCHES for row in batch]
    assert profile.transfers_by_day == Counter(row[4] for row in rows)
    assert profile.currencies == ["EUR", "JPY", "TWD", "USD", "XXX"]
    assert profile.keys_break_lines


def test_earlier_legs_are_reassigned_when_account_becomes_hot_key(spark, grown):
    prepared = PreparedLedger.open(spark, grown)
    alerts = make_alerts_df(spark, EXAMPLE_ALERTS)
    assert [part.legs.filter("acct = 'riser'").count() for part in prepared.parts] == [
        0,
        41,
    ]
    all_transfers = ledger(spark, [row for batch in BATCHES for row in batch])
    assert_rows_equal(
        basic_table(prepared, alerts),
        collect_rows(basic_account_features(all_transfers, alerts)),
    )


@pytest.mark.parametrize("until", [0, 12, 41])
def test_open_returns_legs_up_to_cutoff(spark, grown, until):
    filtered_batches = [[row for row in batch if row[4] <= until] for batch in BATCHES]
    prepared = PreparedLedger.open(spark, grown, until)
    assert count_stored_legs(prepared) == count_expected_legs(filtered_batches)
    assert prepared.profile.transfer_count() == sum(map(len, filtered_batches))


@pytest.mark.parametrize("table", [basic_table, daily_table, full_table])
def test_non_hub_accounts_from_multiple_deliveries_are_not_shuffled(
    spark, grown, configure, plan_of, table
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    prepared = PreparedLedger.open(spark, grown)
    plan = plan_of(
        table(
            PreparedLedger(prepared.profile, prepared.parts[:1]),
            make_alerts_df(spark, EXAMPLE_ALERTS),
        )
    )
    legs_side, _, alerts_side = plan.partition("Exchange")
    assert (
        "Bucketed: true" in legs_side
        and "Bucketed: false" not in plan
        and "Union" not in plan
    )
    assert "event_date" in alerts_side and "is_sent" not in alerts_side


def test_add_delivery_is_atomic_and_does_not_read_existing_legs(
    spark, tmp_path, stop_before_publishing
):
    path = str(tmp_path)
    new_transfers = ledger(spark, EXAMPLE_TRANSFERS[6:])
    initial_profile = (
        PreparedLedger.of(ledger(spark, EXAMPLE_TRANSFERS[:6])).store(path).profile
    )
    corrupt_ledger_folder(tmp_path, 1)
    with pytest.raises(Exception, match="Unparseable txn_time"):
        add_delivery(
            ledger(spark, [transfer("A", "B", clock="25:00:00")]), path, "later"
        )
    with stop_before_publishing("00000002"):
        add_delivery(new_transfers, path, "later")
    assert PreparedLedger.open(spark, path).profile == initial_profile
    for _ in range(2):
        add_delivery(new_transfers, path, "later")
    prepared = PreparedLedger.open(spark, path)
    assert (
        prepared.profile.transfer_count(),
        len(prepared.parts[0].legs.inputFiles()),
    ) == (10, 2)


def test_full_job_skips_deliveries_after_cutoff_but_keeps_all_currency_columns(
    spark, tmp_path
):
    path = f"{tmp_path}/ledger"
    alerts_path = f"{write_dataset(tmp_path, alerts=EXAMPLE_ALERTS)}/alerts.parquet"
    PreparedLedger.of(ledger(spark, EXAMPLE_TRANSFERS[:6])).store(path)
    add_delivery(ledger(spark, EXAMPLE_TRANSFERS[6:]), path, "later")
    corrupt_ledger_folder(tmp_path / "ledger", 2)
    features_df = jobs.run_full(
        spark, jobs.JobInputs(path, alerts_path), f"{tmp_path}/out", as_of=12
    ).table.read()
    counts_df = features_df.select(
        "acct", "total_txn_count", "total_currency_XXX_total"
    )
    assert_rows_equal(counts_df, [("A", 2, 0), ("B", 7, 0), ("C", 2, 0), ("D", 1, 0)])


def test_deliver_command_is_idempotent_after_compaction(spark, tmp_path, capsys):
    def run_cli(command, transactions_path):
        cli.main([command, f"--transactions={transactions_path}", f"--output={path}"])
        return capsys.readouterr().out.splitlines()[0]

    path = f"{tmp_path}/ledger"
    batches = {"first": EXAMPLE_TRANSFERS[::2], "late": EXAMPLE_TRANSFERS[1::2]}
    first_dir, late_dir = (
        write_dataset(tmp_path / name, transfers=rows) for name, rows in batches.items()
    )
    with pytest.raises(FileNotFoundError, match="No ledger"):
        run_cli("deliver", f"{late_dir}/transfers.parquet")
    run_cli("prepare", f"{first_dir}/transfers.parquet")
    run_cli("deliver", f"{late_dir}/transfers.parquet")
    assert list_superseded_folders(spark, path) == []
    assert len(json.loads(run_cli("prepare", path))["superseded"]) == 2
    for sequence_number in (1, 2):
        corrupt_ledger_folder(tmp_path / "ledger", sequence_number)
    run_cli("deliver", f"{late_dir}/transfers.parquet")
    assert count_stored_legs(PreparedLedger.open(spark, path)) == count_expected_legs(
        [EXAMPLE_TRANSFERS]
    )


def test_full_table_after_feed_deliveries_matches_rebuild(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    delivered_rows = [
        message[2:] for message in set(read_rows(odd_dir, "transfer_feed"))
    ]
    all_transfers = ledger(spark, read_rows(odd_dir, "transfers") + delivered_rows)
    expected = collect_rows(
        full_account_features(all_transfers, data.alerts, data.rates)
    )
    assert_rows_equal(full_features_after_deliveries(spark, odd_dir), expected)
