"""Currency usage features based on transfer counts, including currencies with no exchange rate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.currency_columns import (
    currency_index,
    build_currency_labels,
    with_exact_name_metadata,
)
from ledgersift.functions.formulas import (
    RECEIVED,
    SENT,
    SqlExpressions,
    aggregate,
    extend,
    value_if,
    aggregate_by_account,
    ratio,
    sum_where,
)
from ledgersift.operators.bounds import LedgerBounds
from ledgersift.operators.legs import FLOWS
from ledgersift.scaling.hot_keys import transform_by_key

_HAS_CURRENCY = "currency_type IS NOT NULL"

CURRENCY_MIX = {
    "currency_diversity": "count(currency_type)",
    "dominant_currency_ratio": ratio(
        f"max({value_if(_HAS_CURRENCY, 'both_total')})",
        sum_where(_HAS_CURRENCY, "both_total"),
    ),
}
RECENT_DIVERSITY = {
    "currency_diversity_last_7d": f"count_if({_HAS_CURRENCY} AND both_last_7d > 0)"
}


def get_distinct_currencies(transactions: DataFrame) -> list[str]:
    """Return the distinct currency codes, sorted by code point. These determine the wide tables' columns."""
    return sorted(
        code
        for (code,) in transactions.select("currency_type")
        .dropna()
        .distinct()
        .collect()
    )


def with_currency_index(df: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Add `code_number`, the currency index that the per-currency expressions filter on."""
    return extend(df, {"code_number": currency_index(currencies)})


def one_hot_currency(
    transactions: DataFrame, currencies: Sequence[str] | None = None
) -> DataFrame:
    """Append a 0/1 column `currency_X` per currency. Rows with a null currency get all zeros."""
    if currencies is None:
        currencies = get_distinct_currencies(transactions)
    one_hot_exprs = {
        f"currency_{label}": f"int(code_number <=> {index})"
        for index, label in build_currency_labels(currencies).items()
    }
    encoded_df = extend(
        with_currency_index(transactions, currencies), one_hot_exprs
    ).drop("code_number")
    return with_exact_name_metadata(encoded_df, currencies, ["currency_{}"])


def currency_usage_formulas(bounds: LedgerBounds | None = None) -> dict[str, str]:
    """Return expressions for sent, received and total leg counts, plus a 7-day count if `bounds` is given."""
    count_exprs = {
        "sent_total": f"count_if({SENT})",
        "received_total": f"count_if({RECEIVED})",
        "both_total": "count(*)",
    }
    return count_exprs | (
        {"both_last_7d": f"count_if({bounds.within(7)})"} if bounds else {}
    )


def aggregate_account_currencies(
    legs: DataFrame, bounds: LedgerBounds | None = None
) -> DataFrame:
    """Aggregate `currency_usage_formulas` by account and currency.

    Legs with a null currency form their own group, so every account is retained. Wide tables are
    pivoted from this result to avoid building a sparse wide row for each transfer.
    """
    return aggregate(legs, ["acct", "currency_type"], currency_usage_formulas(bounds))


# Maps each per-currency column name template to its source column in `aggregate_account_currencies`.
LIFETIME_COLUMNS = {
    "sent_currency_{}_total": "sent_total",
    "received_currency_{}_total": "received_total",
    "total_currency_{}_total": "both_total",
}
RECENT_COLUMNS = {"total_currency_{}_last_7d": "both_last_7d"}


def currency_count_formulas(
    currencies: Sequence[str], column_templates: Mapping[str, str]
) -> dict[str, str]:
    """Return a count expression for each currency and column template, ordered by currency."""
    return {
        template.format(label): sum_where(f"code_number = {index}", count_col)
        for index, label in build_currency_labels(currencies).items()
        for template, count_col in column_templates.items()
    }


def pivot_currencies(
    usage_df: DataFrame, currencies: Sequence[str], formulas: SqlExpressions
) -> DataFrame:
    """Pivot the output of `aggregate_account_currencies` to one row per account.

    Repartitioning first means the shuffle moves narrow rows rather than wide ones.
    """
    return aggregate_by_account(
        with_currency_index(usage_df.repartition("acct"), currencies), formulas
    )


def currency_counts(legs: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Return each account's lifetime sent, received and total transfer counts per currency."""
    formulas = currency_count_formulas(currencies, LIFETIME_COLUMNS)
    return pivot_currencies(aggregate_account_currencies(legs), currencies, formulas)


def currency_mix(legs: DataFrame) -> DataFrame:
    """Return each account's distinct currency count and the share of its most frequent currency."""
    return aggregate_by_account(aggregate_account_currencies(legs), CURRENCY_MIX)


def currency_recent(
    legs: DataFrame, bounds: LedgerBounds, currencies: Sequence[str]
) -> DataFrame:
    """Return each account's transfer count per currency and distinct currency count for the last 7 days."""
    formulas = currency_count_formulas(currencies, RECENT_COLUMNS) | RECENT_DIVERSITY
    return pivot_currencies(
        aggregate_account_currencies(legs, bounds), currencies, formulas
    )


def _aggregate_currency_days(legs: DataFrame) -> DataFrame:
    """Aggregate flows by account, day and currency, numbering each account's active days from 1."""
    daily_df = aggregate(legs, ["acct", "txn_date", "currency_type"], FLOWS)
    return extend(
        daily_df,
        {"day_number": "dense_rank() OVER (PARTITION BY acct ORDER BY txn_date)"},
    )


def currency_counts_by_day(legs: DataFrame) -> DataFrame:
    """Return cumulative counts per account, active day and currency used to date, in long format.

    Each count is forward-filled over the account's active days until the currency is next used, which
    avoids a cross join of days and currencies.
    """

    def compute_cumulative_counts(df: DataFrame) -> DataFrame:
        currency_window = "OVER (PARTITION BY acct, currency_type ORDER BY day_number)"
        last_day_expr = "max(day_number) OVER (PARTITION BY acct)"
        cumulative_exprs = {
            "sent_so_far": f"sum(sent_count) {currency_window}",
            "received_so_far": f"sum(received_count) {currency_window}",
            "valid_until": f"coalesce(lead(day_number) {currency_window} - 1, last_day_number)",
        }
        usage_df = extend(
            extend(_aggregate_currency_days(df), {"last_day_number": last_day_expr}),
            cumulative_exprs,
        )
        filled_df = extend(
            usage_df, {"shown_on": "explode(sequence(day_number, valid_until))"}
        )
        daily_df = filled_df.selectExpr(
            "acct",
            "max(txn_date) OVER (PARTITION BY acct, shown_on) AS txn_date",
            "currency_type",
            "sent_so_far",
            "received_so_far",
            "sent_so_far + received_so_far AS total_so_far",
        )
        return daily_df.filter(_HAS_CURRENCY)

    return transform_by_key(legs, ["acct"], compute_cumulative_counts)


def rank_currency_usage(legs: DataFrame) -> DataFrame:
    """Rank currencies by the sum of their cumulative counts over all account-days.

    This is the column total of `total_currency_X_so_far` in the daily table, not a transfer count: each
    transfer is weighted by its account's remaining active days. The unpartitioned ranking window only
    processes one row per currency.
    """

    def compute_weighted_usage(df: DataFrame) -> DataFrame:
        remaining_days = "max(day_number) OVER (PARTITION BY acct) - day_number + 1"
        return extend(
            _aggregate_currency_days(df),
            {"usage": f"(sent_count + received_count) * ({remaining_days})"},
        )

    weighted_df = transform_by_key(legs, ["acct"], compute_weighted_usage).filter(
        _HAS_CURRENCY
    )
    totals_df = aggregate(weighted_df, ["currency_type"], {"usage_total": "sum(usage)"})
    ranked_df = extend(
        totals_df, {"usage_rank": "rank() OVER (ORDER BY usage_total DESC)"}
    )
    return ranked_df.orderBy("usage_rank", "currency_type")
