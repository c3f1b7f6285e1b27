"""Tests that only hub accounts are materialized to scratch tables; others are processed within their partitions."""

import pytest

from ledgersift import settings
from ledgersift.graph import relays
from ledgersift.plans import other_grains
from ledgersift.queries.graphs import scatter_gather_flows
from ledgersift.queries.jobs import point_in_time_transfer_features
from ledgersift.sources.scratch import save
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.ledgers import transfer, write_dataset


@pytest.fixture
def rows_saved_by(monkeypatch):
    row_counts = []

    def save_spy(df):
        saved = save(df)
        row_counts.append(saved.count)
        return saved

    def patch_save(module):
        monkeypatch.setattr(module, "save", save_spy)
        return row_counts

    return patch_save


def test_non_relay_edges_are_not_materialized(
    spark, tmp_path, configure, rows_saved_by
):
    configure({settings.HOT_KEY_ROWS: 20})
    rows = [transfer(f"from{i}", f"to{i}") for i in range(300)]
    for intermediary, day in [("mule", 1), *[("hub", 3)] * 30]:
        rows += [
            transfer("source", intermediary, day, "10:00:00"),
            transfer(intermediary, "target", day, "11:00:00"),
        ]
    row_counts = rows_saved_by(relays)
    flows_df = scatter_gather_flows(
        spark, write_dataset(tmp_path, transfers=rows, alerts=[("mule", 1)])
    )
    assert_rows_equal(flows_df, [("source", "target", 2, 1, 1, 3)])
    assert sum(row_counts) < 20


def test_only_hub_histories_are_materialized(spark, odd_dir, configure, rows_saved_by):
    configure({settings.HOT_KEY_ROWS: 200})
    row_counts = rows_saved_by(other_grains)
    query = point_in_time_transfer_features
    assert_matches_sql(spark, odd_dir, query, query(spark, odd_dir))
    assert sum(row_counts) < 300
