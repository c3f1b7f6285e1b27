"""Build the three labelled feature tables: basic and full (per account) and daily (per account and active day)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgersift.functions.currency_columns import with_exact_name_metadata
from ledgersift.functions.formulas import (
    SqlExpressions,
    extend,
    named,
    value_if,
    aggregate_by_account,
)
from ledgersift.operators import (
    currency,
    daily,
    forwarding,
    indicators,
    network,
    timing,
    volume,
)
from ledgersift.operators.account_lists import compute_array_features
from ledgersift.operators.assembly import (
    join_features,
    zero_fill_features,
    select_features,
    union_all,
)
from ledgersift.operators.bounds import (
    LedgerBounds,
    filter_as_of,
    filter_as_of_or_undated,
)
from ledgersift.operators.labels import (
    label_accounts,
    with_same_day_label,
    select_label_alerts,
)
from ledgersift.operators.legs import explode_account_legs
from ledgersift.operators.normalize import Rates, prepare
from ledgersift.plans.prepared import LedgerPartition, PreparedLedger
from ledgersift.scaling.hot_keys import (
    HotKeys,
    HotKeyLayout,
    Transform,
    transform_by_key,
    unchanged,
)
from ledgersift.sources.scratch import save

BASIC_FEATURES = (
    "pass_through_day_count",
    "avg_txn_amount",
    "total_sent_twd",
    "total_received_twd",
    "in_out_ratio",
    "in_degree",
    "out_degree",
    "sent_count",
    "received_count",
)
# The basic features that need no exchange rates.
COUNT_FEATURES = (
    "sent_count",
    "received_count",
    "in_degree",
    "out_degree",
    "pass_through_day_count",
)
# The leg columns required to build the full table.
_FULL_TABLE_INPUTS = (
    "acct",
    "counterparty",
    "is_sent",
    "txn_date",
    "txn_timestamp",
    "txn_hour",
    "txn_amt_twd",
    "currency_type",
    "is_self_txn_enc",
    "is_night_txn",
    "is_round_amount",
    "is_weekend",
)


def build_basic_features(legs: DataFrame) -> DataFrame:
    """Compute the nine basic features for each account, without a label."""
    features = join_features(
        aggregate_by_account(
            legs, volume.TXN_COUNTS | volume.FLOW_TOTALS | volume.AVERAGE_AMOUNT
        ),
        network.degrees(network.aggregate_account_edges(legs)),
        forwarding.pass_through_count(legs),
    )
    return zero_fill_features(select_features(features, ["acct", *BASIC_FEATURES]))


def build_count_features(transactions: DataFrame) -> DataFrame:
    """Compute the five per-account count features used by the diagnostics and baselines."""
    return build_basic_features(explode_account_legs(prepare(transactions))).select(
        "acct", *COUNT_FEATURES
    )


def basic_account_features(
    transactions: DataFrame, alerts: DataFrame, rates: Rates = None
) -> DataFrame:
    """Return nine features per account, labelled by whether the account has an alert on any day."""
    return label_accounts(
        build_basic_features(explode_account_legs(prepare(transactions, rates))), alerts
    )


def basic_table(ledger: PreparedLedger, alerts: DataFrame) -> DataFrame:
    """Compute `basic_account_features` from a prepared ledger."""
    return union_all(
        label_accounts(build_basic_features(partition.legs), partition.beside(alerts))
        for partition in ledger.parts
    )


def daily_feature_names() -> list[str]:
    """Return the names of the 24 daily features that exist regardless of the ledger's currencies."""
    return [
        *daily.RUNNING_TOTALS,
        *daily.RUNNING_PASS_THROUGH,
        *daily.RUNNING_RATIOS,
        *daily.RUNNING_PARTNERS,
        *daily.running_mix_formulas(()),
        *daily.LAGS,
        *daily.ROLLING_MEANS,
    ]


def build_daily_features(
    legs: DataFrame,
    alerts: DataFrame,
    currencies: Sequence[str],
    hot_keys: HotKeys | HotKeyLayout | None = None,
) -> DataFrame:
    """Build the labelled daily panel with all running, lagged and rolling features."""
    window_exprs = {
        **daily.RUNNING_TOTALS,
        **daily.RUNNING_PASS_THROUGH,
        **daily.RUNNING_PARTNERS,
        **daily.LAGS,
        **daily.ROLLING_MEANS,
    }

    def add_features_and_label(panel: DataFrame) -> DataFrame:
        running_df = daily.running_ratios(
            daily.running_currency_counts(extend(panel, window_exprs), currencies)
        )
        return with_same_day_label(
            daily.running_currency_mix(running_df, currencies), alerts
        )

    return daily.daily_activity(legs, currencies, add_features_and_label, hot_keys)


def daily_table(
    ledger: PreparedLedger, alerts: DataFrame, currencies: Sequence[str] | None = None
) -> DataFrame:
    """Compute `daily_account_features` from a prepared ledger."""
    currency_codes = ledger.profile.currencies if currencies is None else currencies
    columns = [
        "acct",
        "txn_date",
        *daily_feature_names(),
        "is_alert",
        *daily.running_currency_names(currency_codes),
    ]
    partition_dfs = (
        build_daily_features(
            partition.legs,
            partition.beside_tasks(alerts),
            currency_codes,
            partition.hubs,
        )
        for partition in ledger.parts
    )
    return with_exact_name_metadata(
        select_features(union_all(partition_dfs), columns),
        currency_codes,
        daily.RUNNING_CURRENCY_COLUMNS,
    )


def daily_account_features(
    transactions: DataFrame,
    alerts: DataFrame,
    rates: Rates = None,
    currencies: Sequence[str] | None = None,
) -> DataFrame:
    """Return 24 features, plus three per currency, for each account and active day.

    Pass `currencies` to get the same schema for every ledger. Defaults to the currencies observed in the ledger.
    """
    return daily_table(
        PreparedLedger.of(transactions, rates, currencies is None), alerts, currencies
    )


def _currency_and_hour_features(
    legs: DataFrame,
    bounds: LedgerBounds,
    currencies: Sequence[str],
    currency_exprs: SqlExpressions,
) -> DataFrame:
    """Compute currency and hour features in one pass. Each grouped row counts a currency or an hour; the other is null."""
    hour_count_exprs = {
        name: value_if("grouping(txn_hour) = 0", count_sql)
        for name, count_sql in timing.HOUR_COUNTS.items()
    }
    grouped = legs.groupingSets(
        [["acct", "currency_type"], ["acct", "txn_hour"]],
        "acct",
        "currency_type",
        "txn_hour",
    )
    counts_df = grouped.agg(
        *named(currency.currency_usage_formulas(bounds) | hour_count_exprs)
    ).repartition("acct")
    indexed_df = currency.with_currency_index(
        extend(counts_df, timing.HOUR_SHARES), currencies
    )
    return aggregate_by_account(indexed_df, {**currency_exprs, **timing.HOUR_ENTROPY})


def build_full_features(
    legs: DataFrame,
    bounds: LedgerBounds,
    currencies: Sequence[str] = (),
    hot_keys: HotKeys | HotKeyLayout | None = None,
    post_transform: Transform = unchanged,
    save_hubs: bool = False,
) -> DataFrame:
    """Compute 78 features, plus four per currency, for each account, without a label.

    Legs of regular accounts are shuffled and aggregated once. `feature_groups` lists the groups in column order,
    each with the source it is computed from for hot-key accounts. Groups with the same source share an aggregation.

    `post_transform` applies further per-account steps while the regular accounts are still partitioned, so a
    join in it does not shuffle the wide rows. With `save_hubs`, hot-key legs are first materialized to scratch storage.
    """
    feature_groups = [
        ("legs", volume.TXN_COUNTS | volume.FLOW_TOTALS | volume.AMOUNT_STATS),
        ("edges", network.DEGREES),
        ("legs", volume.SELF_TRANSFERS | volume.NIGHT_ACTIVITY),
        (
            "timeline",
            timing.direction_gap_formulas(bounds) | forwarding.PASS_THROUGH_DAYS,
        ),
        ("legs", volume.ROUND_AMOUNTS | volume.recent_flow_formulas(bounds, 7)),
        ("edges", network.recent_partner_formulas(bounds, 7)),
        ("legs", volume.recent_share_formulas(bounds, 7)),
        (
            "legs",
            volume.recent_flow_formulas(bounds, 30)
            | volume.recent_share_formulas(bounds, 30),
        ),
        (
            "currencies",
            currency.currency_count_formulas(currencies, currency.LIFETIME_COLUMNS),
        ),
        ("currencies", currency.CURRENCY_MIX),
        (
            "currencies",
            currency.currency_count_formulas(currencies, currency.RECENT_COLUMNS),
        ),
        ("currencies", currency.RECENT_DIVERSITY),
        ("features", indicators.TXN_PER_DAY | indicators.TXN_PER_PARTNER),
        (
            "features",
            indicators.spike_formulas(bounds)
            | indicators.currency_shift_formulas(bounds),
        ),
        ("timeline", timing.timeline_gap_formulas(bounds) | timing.BURSTS),
        ("features", indicators.FLOW_ASYMMETRY | indicators.RECENT_ASYMMETRY),
        ("features", indicators.PASS_THROUGH_SHARE),
        ("timeline", forwarding.FAST_FORWARDS),
        ("edges", network.CONCENTRATION),
        ("legs", volume.WEEKEND_ACTIVITY),
        ("hours", timing.HOUR_ENTROPY),
        ("features", indicators.MOMENTUM),
        (
            "features",
            indicators.PASS_THROUGH_PER_SENDER | indicators.RECEIVED_PER_SENDER,
        ),
    ]

    def get_exprs(source_name: str) -> dict[str, str]:
        return {
            name: sql
            for source, group in feature_groups
            if source == source_name
            for name, sql in group.items()
        }

    def finalize_features(features: DataFrame) -> DataFrame:
        columns = ["acct", *(name for _, group in feature_groups for name in group)]
        return post_transform(
            zero_fill_features(
                select_features(extend(features, get_exprs("features")), columns)
            )
        )

    def build_regular_features(regular_legs: DataFrame) -> DataFrame:
        return finalize_features(
            compute_array_features(regular_legs, bounds, currencies, get_exprs("legs"))
        )

    def build_hot_key_features(hot_legs: DataFrame) -> DataFrame:
        if save_hubs and hot_keys is not HotKeyLayout.SPREAD:
            # Each of the four aggregations would otherwise scan and parse the whole ledger to find these legs.
            hot_legs = save(hot_legs.select(*_FULL_TABLE_INPUTS)).rows
        features = join_features(
            aggregate_by_account(hot_legs, get_exprs("legs")),
            aggregate_by_account(
                timing.build_account_timeline(hot_legs, HotKeyLayout.SPREAD),
                get_exprs("timeline"),
            ),
            network.partner_features(hot_legs, bounds, HotKeyLayout.SPREAD),
            _currency_and_hour_features(
                hot_legs, bounds, currencies, get_exprs("currencies")
            ),
        )
        return finalize_features(features)

    table = transform_by_key(
        legs, ["acct"], build_regular_features, build_hot_key_features, hot_keys
    )
    return with_exact_name_metadata(
        table, currencies, currency.LIFETIME_COLUMNS | currency.RECENT_COLUMNS
    )


def full_table(
    ledger: PreparedLedger,
    alerts: DataFrame,
    as_of: int | None = None,
    currencies: Sequence[str] | None = None,
    save_hubs: bool = False,
) -> DataFrame:
    """Compute `full_account_features` from a prepared ledger."""
    bounds = ledger.profile.bounds(as_of)
    currency_codes = ledger.profile.currencies if currencies is None else currencies
    label_alerts = select_label_alerts(alerts, bounds)

    def build_labelled_partition(partition: LedgerPartition) -> DataFrame:
        add_label = partial(label_accounts, alerts=partition.beside_tasks(label_alerts))
        return build_full_features(
            filter_as_of(partition.legs, as_of),
            bounds,
            currency_codes,
            partition.hubs,
            add_label,
            save_hubs,
        )

    return union_all(map(build_labelled_partition, ledger.parts))


def full_account_features(
    transactions: DataFrame,
    alerts: DataFrame,
    rates: Rates = None,
    as_of: int | None = None,
    currencies: Sequence[str] | None = None,
) -> DataFrame:
    """Return the full feature table as of a cutoff day, which defaults to the ledger's last day.

    If any alert falls after the cutoff, labels come only from alerts in the next 31 days; otherwise from all
    alerts. Currency columns are derived from the whole ledger, so tables for different cutoffs share a schema.
    If `currencies` is passed instead, no data after the cutoff is read or validated.
    """
    if currencies is not None:
        transactions = filter_as_of_or_undated(transactions, as_of)
    return full_table(
        PreparedLedger.of(transactions, rates, currencies is None),
        alerts,
        as_of,
        currencies,
    )
