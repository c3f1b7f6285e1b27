"""Test that the full feature table scans the legs of non-hub accounts once, regardless of input layout."""

import pytest

from ledgersift import schemas
from ledgersift.operators.normalize import prepare
from ledgersift.plans import jobs
from ledgersift.plans.prepared import PreparedLedger, add_delivery
from ledgersift.sources.files import write_ledger_by_day
from tests.ledgers import EXAMPLE_ALERTS, EXAMPLE_TRANSFERS, make_alerts_df, ledger


@pytest.fixture
def full_plan(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return lambda path: plan_of(
        jobs.full_table(
            jobs.load_ledger(spark, path), make_alerts_df(spark, EXAMPLE_ALERTS), 34
        )
    )


def test_all_deliveries_are_read_in_single_scan(spark, tmp_path, full_plan):
    PreparedLedger.of(ledger(spark, EXAMPLE_TRANSFERS[:5])).store(
        str(tmp_path), buckets=2
    )
    add_delivery(ledger(spark, EXAMPLE_TRANSFERS[5:]), str(tmp_path), "the rest")
    assert full_plan(str(tmp_path)).count("FileScan") == 1


def test_parsed_csv_ledger_is_scanned_once(spark, tmp_path, full_plan):
    ledger(spark, EXAMPLE_TRANSFERS).select(*reversed(schemas.TRANSFERS)).write.csv(
        f"{tmp_path}/csv", header=True
    )
    assert full_plan(f"{tmp_path}/csv").count("FileScan") == 1


def test_day_partitions_up_to_cutoff_are_shuffled_once(spark, tmp_path, full_plan):
    write_ledger_by_day(ledger(spark, EXAMPLE_TRANSFERS), f"{tmp_path}/days")
    legs_side, alerts_side = full_plan(f"{tmp_path}/days").split("FileScan")
    assert legs_side.count("Exchange") == 1 and "is_sent" not in alerts_side
