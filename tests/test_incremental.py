"""Incremental merges match a full rebuild regardless of batching, replays or interruptions."""

import pytest

from ledgersift.plans.incremental import AccountTable, DailyTotalsTable
from ledgersift.queries import jobs
from ledgersift.sources.dataset import Dataset
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.ledgers import make_alerts_df


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.mark.parametrize("stopped_at", ["/active_days/", "/features/"])
def test_account_table_merge_is_atomic_and_idempotent(
    spark, data, tmp_path, stop_before_publishing, stopped_at
):
    feed_df = data.read("transfer_feed")
    table = AccountTable(spark, str(tmp_path), data.alerts, data.rates)
    table.build(data.transfers)
    initial_rows = collect_rows(table.read())
    with stop_before_publishing(stopped_at):
        table.merge(feed_df.filter("msg_id < 200"))
    assert_rows_equal(table.read(), initial_rows)

    table.merge(feed_df.filter("msg_id > 100"))
    history_before_replay = table.table.history()
    table.merge(feed_df)
    assert table.table.history() == history_before_replay
    assert_matches_sql(spark, data.folder, jobs.account_features_upsert, table.read())

    reopened = AccountTable(
        spark, str(tmp_path), make_alerts_df(spark, [("unvalued", 99)]), data.rates
    )
    assert_rows_equal(
        reopened.read().filter("is_alert = 1").select("merge_action"), [("unchanged",)]
    )


def test_daily_totals_merge_matches_full_rebuild(
    spark, data, tmp_path, stop_before_publishing
):
    feed_df = data.read("transfer_feed")
    table = DailyTotalsTable(spark, str(tmp_path / "merged"), data.rates)
    table.build(data.transfers)
    with stop_before_publishing("/features/"):
        table.merge(feed_df.filter("txn_date >= 95"))
    table.merge(feed_df.filter("txn_date <= 95"))
    table.merge(feed_df)
    assert_matches_sql(
        spark, data.folder, jobs.daily_features_restatement, table.changes()
    )

    rebuilt = DailyTotalsTable(spark, str(tmp_path / "rebuilt"), data.rates)
    rebuilt.build(
        data.transfers.union(feed_df.distinct().select(data.transfers.columns))
    )
    assert_rows_equal(
        table.read().drop("merge_action"),
        collect_rows(rebuilt.read().drop("merge_action")),
    )
