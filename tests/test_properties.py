"""Property-based tests for invariants that hold for any ledger."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift import daily_account_features, full_account_features
from tests.comparing import assert_rows_equal, index_by_key, collect_rows
from tests.ledgers import make_alerts_df, clock_at, ledger, timestamp_of, transfer

CURRENCY_CODES = ["TWD", "USD", "XXX"]
ACCOUNTS = st.sampled_from(["A", "B", "C", "a", None])
LEDGERS = st.lists(
    st.builds(
        transfer,
        ACCOUNTS,
        ACCOUNTS,
        day=st.sampled_from([1, 2, 3, 9, 40]),
        clock=st.integers(0, 86_399).map(clock_at),
        amount=st.none() | st.integers(0, 5000).map(float),
        currency=st.sampled_from([*CURRENCY_CODES, None]),
    ),
    min_size=8,
    max_size=40,
)
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


@few_examples
@given(LEDGERS)
def test_account_features_are_consistent(spark, rows):
    inputs = ledger(spark, rows), make_alerts_df(spark, [])
    accounts = index_by_key(full_account_features(*inputs, currencies=CURRENCY_CODES))
    latest_daily = {
        row.acct: row
        for row in sorted(
            daily_account_features(*inputs, currencies=CURRENCY_CODES).collect()
        )
    }
    assert sum(row.sent_count for row in accounts.values()) == sum(
        row[0] is not None for row in rows
    )
    assert sum(row.in_degree for row in accounts.values()) == sum(
        row.out_degree for row in accounts.values()
    )
    for acct, row in accounts.items():
        same_day_pairs = [
            (recv, sent)
            for recv in rows
            for sent in rows
            if recv[1] == acct == sent[0] and recv[4] == sent[4]
        ]
        assert row.fast_forward_count == sum(
            timestamp_of(recv) < timestamp_of(sent) for recv, sent in same_day_pairs
        )
        assert all(math.isfinite(value) for value in row[1:])
        assert 0 <= row.recipient_concentration_gini < 1
        assert -1e-9 <= row.hour_entropy_avg <= math.log2(24)
        assert latest_daily[acct].total_sent_so_far == pytest.approx(row.total_sent_twd)


@few_examples
@given(LEDGERS)
def test_daily_features_ignore_row_order_future_days_and_unrelated_accounts(
    spark, rows
):
    empty_alerts_df = make_alerts_df(spark, [])
    extended_rows = [
        *reversed(rows),
        transfer("A", "B", day=41),
        transfer("0 stranger", "Z stranger", day=2),
    ]
    extended_df = daily_account_features(
        ledger(spark, extended_rows).repartition(3),
        empty_alerts_df,
        currencies=CURRENCY_CODES,
    )
    baseline_df = daily_account_features(
        ledger(spark, rows), empty_alerts_df, currencies=CURRENCY_CODES
    )
    assert_rows_equal(
        extended_df.filter("txn_date <= 40 AND acct NOT LIKE '%stranger'"),
        collect_rows(baseline_df),
    )
