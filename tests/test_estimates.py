"""Test that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ledgersift.operators.sketches import estimate_degrees
from ledgersift.plans.exports import update_degree_sketches
from ledgersift.queries import estimates, with_ledger_views
from ledgersift.sources.dataset import Dataset
from tests.comparing import assert_rows_equal, index_by_key, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_sql(dataset_dir, sql):
    return run_sql(dataset_dir, with_ledger_views(sql))


def assert_quantile(value, sorted_values, quantile, slack):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = slack * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def assert_degrees(actual_df, dataset_dir):
    rows = index_by_key(actual_df)
    exact = run_exact_sql(
        dataset_dir, "SELECT acct, in_degree, out_degree FROM accounts"
    )
    assert len(rows) == len(exact)
    for acct, *degrees in exact:
        assert list(rows[acct][1:]) == pytest.approx(degrees, rel=0.05)


def test_degrees(spark, folder):
    assert_degrees(estimates.approx_account_degrees(spark, folder), folder)


def test_overlapping_days_merge_into_stored_sketches(spark, odd_dir, tmp_path):
    transfers = Dataset(spark, odd_dir).transfers
    update_degree_sketches(
        transfers.filter("txn_date <= 8"), str(tmp_path), tag="early"
    )
    sketch_table = update_degree_sketches(
        transfers.filter("txn_date >= 3"), str(tmp_path), tag="late"
    )
    assert_degrees(estimate_degrees(sketch_table.read()), odd_dir)


def test_active_accounts(spark, folder):
    rows = index_by_key(estimates.approx_active_accounts(spark, folder), "txn_date")
    active_sql = "(SELECT count(DISTINCT acct) FROM legs WHERE d.txn_date - txn_date BETWEEN 0 AND {})"
    days_sql = "(SELECT txn_date, count(*) FROM transfers GROUP BY ALL) d"
    exact = run_exact_sql(
        folder,
        f"SELECT *, {', '.join(map(active_sql.format, (0, 6, 29)))} FROM {days_sql}",
    )
    assert len(rows) == len(exact)
    for day, transfer_count, *account_counts in exact:
        assert rows[day].transfer_count == transfer_count
        assert list(rows[day][2:]) == pytest.approx(account_counts, rel=0.03)


def test_amount_quantiles(spark, folder):
    rows = index_by_key(
        estimates.approx_amount_quantiles(spark, folder), "channel_code"
    )
    exact = run_exact_sql(
        folder,
        "SELECT channel, list(amt ORDER BY amt) FROM tx WHERE amt IS NOT NULL GROUP BY 1",
    )
    assert {code: row.amount_count for code, row in rows.items()} == {
        code: len(values) for code, values in exact
    }
    for channel, amounts in exact:
        for value, quantile in zip(
            rows[channel][2:], (0.5, 0.9, 0.99, 0.999), strict=True
        ):
            assert_quantile(value, amounts, quantile, slack=0.0005)


def test_gap_quantiles(spark, folder):
    rows = index_by_key(estimates.approx_gap_quantiles(spark, folder))
    gaps_sql = "(SELECT acct, ts - lag(ts) OVER (PARTITION BY acct ORDER BY ts) AS gap FROM legs)"
    exact = run_exact_sql(
        folder,
        f"SELECT acct, list(gap ORDER BY gap) FROM {gaps_sql} WHERE gap >= 0 GROUP BY ALL",
    )
    assert {acct: row.gap_count for acct, row in rows.items()} == {
        acct: len(gaps) for acct, gaps in exact
    }
    for acct, gaps in exact:
        assert_quantile(rows[acct].p10_gap, gaps, 0.1, slack=0)
        assert_quantile(rows[acct].median_gap, gaps, 0.5, slack=0)


def test_hubs_are_found_with_exact_counts(spark, folder):
    exact_sql = """SELECT if(sent, 'sent', 'received'), acct, count(*) AS n,
        sum(n) OVER (PARTITION BY sent) AS total
        FROM legs GROUP BY sent, acct QUALIFY 500 * n >= total"""
    assert_rows_equal(
        estimates.approx_hub_accounts(spark, folder), run_exact_sql(folder, exact_sql)
    )
