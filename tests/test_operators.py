"""Test individual operators for edge cases and consistency with the fused feature tables."""

import pytest

from ledgersift import daily_account_features, full_account_features
from ledgersift.functions.currency_columns import build_currency_labels
from ledgersift.functions.formulas import smoothed_ratio
from ledgersift.operators import (
    currency,
    forwarding,
    indicators,
    network,
    normalize,
    timing,
    volume,
)
from ledgersift.operators.assembly import join_features, zero_fill_features
from ledgersift.operators.bounds import LedgerBounds
from ledgersift.operators.legs import explode_account_legs, get_distinct_accounts
from ledgersift.operators.monitoring import find_amount_outliers
from tests.comparing import assert_rows_equal, index_by_key
from tests.ledgers import EXAMPLE_TRANSFERS, make_alerts_df, clock_at, ledger, transfer

BOUNDS = LedgerBounds(first_day=1, cutoff_day=40)
CURRENCY_CODES = ["JPY", "TWD", "USD", "XXX"]

ACCOUNT_OPERATORS = {
    "txn_counts": volume.txn_counts,
    "flow_totals": volume.flow_totals,
    "amount_stats": volume.amount_stats,
    "night_activity": volume.night_activity,
    "weekend_activity": volume.weekend_activity,
    "recency_7d": lambda legs: volume.recency_7d(legs, BOUNDS),
    "recency_30d": lambda legs: volume.recency_30d(legs, BOUNDS),
    "degrees": lambda legs: network.degrees(network.aggregate_account_edges(legs)),
    "currency_counts": lambda legs: currency.currency_counts(legs, CURRENCY_CODES),
    "currency_mix": currency.currency_mix,
    "currency_recent": lambda legs: currency.currency_recent(
        legs, BOUNDS, CURRENCY_CODES
    ),
    "pass_through_count": forwarding.pass_through_count,
    "timeline_gaps": lambda legs: timing.timeline_gaps(legs, BOUNDS),
    "bursts": timing.bursts,
}


def make_legs_df(spark, rows):
    return explode_account_legs(normalize.prepare(ledger(spark, rows)))


def assert_matches_projection(df, expected_rows):
    assert_rows_equal(
        df, [tuple(row[name] for name in df.columns) for row in expected_rows]
    )


@pytest.fixture(scope="module")
def legs(spark):
    return make_legs_df(spark, EXAMPLE_TRANSFERS)


@pytest.fixture(scope="module")
def full_rows(spark):
    return full_account_features(
        ledger(spark, EXAMPLE_TRANSFERS), make_alerts_df(spark, [])
    ).collect()


@pytest.mark.parametrize("name", ACCOUNT_OPERATORS)
def test_account_operator_matches_full_table_columns(legs, full_rows, name):
    assert_matches_projection(
        zero_fill_features(ACCOUNT_OPERATORS[name](legs)), full_rows
    )


def test_chained_indicators_on_joined_features_match_full_table(spark, legs, full_rows):
    operator_dfs = [operator(legs) for operator in ACCOUNT_OPERATORS.values()]
    features_df = (
        join_features(
            get_distinct_accounts(ledger(spark, EXAMPLE_TRANSFERS)), *operator_dfs
        )
        .transform(indicators.activity_intensity)
        .transform(indicators.activity_spike, BOUNDS)
        .transform(indicators.currency_shift, BOUNDS)
        .transform(indicators.flow_asymmetry)
        .transform(indicators.recent_asymmetry)
        .transform(indicators.pass_through_share)
        .transform(indicators.momentum)
        .transform(indicators.per_sender_ratios)
    )
    assert_matches_projection(zero_fill_features(features_df), full_rows)


def test_total_is_null_for_missing_direction_and_zero_for_unconverted_amounts(legs):
    totals = index_by_key(volume.flow_totals(legs))
    assert (totals["C"].total_sent_twd, totals["D"].total_sent_twd) == (None, 0)
    assert index_by_key(volume.average_amount(legs))["C"].avg_txn_amount == 962.5


def test_round_amount_flag_uses_unrounded_converted_amount(spark):
    rows = [
        transfer("hkd", None, amount=100_000.0, currency="HKD"),
        transfer("zero", None, amount=0.0),
    ]
    flags = index_by_key(
        make_legs_df(spark, [*rows, transfer("none", None, amount=None, flag="?")])
    )
    assert [flags[acct].is_round_amount for acct in ("hkd", "zero", "none")] == [
        False,
        True,
        False,
    ]
    assert flags["none"].is_self_txn_enc is None


@pytest.mark.parametrize(
    "fault",
    [
        {"clock": "01:02"},
        {"clock": "25:00:00"},
        {"clock": None},
        {"channel": "web"},
        {"day": None},
    ],
    ids=str,
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_field_fails(spark, configure, fault, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="Unparseable"):
        normalize.prepare(ledger(spark, [transfer("A", "B", **fault)])).collect()


def test_large_rate_table_join_matches_inlined_rates(spark, large_plans, monkeypatch):
    transfers_df = ledger(spark, EXAMPLE_TRANSFERS)
    rates_df = spark.createDataFrame(
        [("TWD", 1.0), ("USD", 30.0)], "currency_type string, rate double"
    )
    inlined_rows = normalize.convert_currency(transfers_df, rates_df).collect()
    monkeypatch.setattr(normalize, "MAX_INLINE_RATES", 1)
    assert_matches_projection(
        normalize.convert_currency(transfers_df, rates_df), inlined_rows
    )


def test_conflicting_exchange_rates_fail(spark):
    rates_df = spark.createDataFrame(
        [("USD", 30.0), ("USD", 31.0)], "currency_type string, rate double"
    )
    with pytest.raises(ValueError, match="several rates"):
        normalize.convert_currency(ledger(spark, EXAMPLE_TRANSFERS), rates_df)


def test_currency_column_names_do_not_collide(spark):
    codes = ["USD", "usd", "a.b`c", "type", None]
    encoded_df = currency.one_hot_currency(
        ledger(spark, [transfer("A", "B", currency=code) for code in codes])
    )
    assert encoded_df.columns[8:] == [
        "currency_USD",
        "currency_a.b`c",
        "currency_type_2",
        "currency_usd_2",
    ]
    flags = {row.currency_type: row[8:] for row in encoded_df.collect()}
    assert (flags["usd"], flags[None]) == ((0, 0, 0, 1), (0, 0, 0, 0))
    assert build_currency_labels(["INR", "İNR", "ınr"]) == {
        1: "INR",
        2: "İNR_2",
        3: "ınr_3",
    }


def test_zero_fill_replaces_null_and_non_finite_smoothed_ratios(spark):
    values_df = spark.sql(
        "VALUES (1D, 0D), (NULL, 2D), (double('inf'), 1D), (double('nan'), 1D), (1D, -1e-6)"
    )
    ratios_df = zero_fill_features(
        values_df.select(smoothed_ratio("col1", "col2").alias("ratio"))
    )
    assert_rows_equal(ratios_df, [(1e6,), (0.0,), (0.0,), (0.0,), (0.0,)])


def test_counts_hundred_million_forward_pairs_without_materializing_them(spark):
    incoming = [
        transfer("payer", "mule", clock=clock_at(second)) for second in range(10_000)
    ]
    outgoing = [
        transfer("mule", "payee", clock=clock_at(36_000 + second))
        for second in range(10_000)
    ]
    mule_stats = index_by_key(
        forwarding.fast_forward_stats(make_legs_df(spark, incoming + outgoing))
    )["mule"]
    assert (mule_stats.fast_forward_count, mule_stats.avg_time_to_forward_hours) == (
        100_000_000,
        pytest.approx(10),
    )


def test_forward_pairs_respect_max_hours(legs):
    pairs_df = forwarding.find_fast_forward_pairs(legs, max_hours=1.5)
    assert_rows_equal(
        pairs_df.select("acct", "sender", "recipient", "time_to_forward"),
        [("B", "A", "C", 1.0)],
    )


def test_history_stddev_is_numerically_stable_for_large_amounts(spark):
    rows = [transfer("A", "B", day, amount=1e12 + day % 2) for day in range(10)]
    rows += [transfer("flat", "B", day, amount=0.1) for day in range(10)]
    rows += [
        transfer("A", "B", 11, amount=1e12 + 5),
        transfer("flat", "B", 11, amount=9.0),
    ]
    (outlier,) = find_amount_outliers(normalize.prepare(ledger(spark, rows))).collect()
    assert (outlier.from_acct, outlier.history_std) == (
        "A",
        pytest.approx((2.5 / 9) ** 0.5, rel=1e-12),
    )
