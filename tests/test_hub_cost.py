"""Hub account legs are extracted from the ledger once and reused across aggregations."""

from ledgersift import full_account_features, settings
from ledgersift.plans import jobs
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import EXAMPLE_ALERTS, EXAMPLE_TRANSFERS, make_alerts_df, ledger


def test_hub_aggregations_do_not_rescan_parsed_csv_ledger(
    spark, tmp_path, configure, plan_of
):
    transfers_df = ledger(spark, EXAMPLE_TRANSFERS)
    alerts_df = make_alerts_df(spark, EXAMPLE_ALERTS)
    expected = collect_rows(full_account_features(transfers_df, alerts_df, as_of=34))
    transfers_df.write.csv(f"{tmp_path}/csv", header=True)
    configure({settings.HOT_KEY_ROWS: 5})
    parsed_ledger = jobs.load_ledger(spark, f"{tmp_path}/csv")
    features_df = jobs.full_table(parsed_ledger, alerts_df, 34, save_hubs=True)
    assert parsed_ledger.profile.hubs.pieces
    assert plan_of(features_df).count("FileScan parquet [from_acct") == 1
    assert_rows_equal(features_df, expected)
