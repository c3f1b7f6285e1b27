"""Reconcile the published basic, daily and full feature tables.

Value mismatches are reported rather than raised because the tables differ by design: daily counts exclude
transfers with a null amount, daily counterparties are deduplicated only within a day, and each table has
its own labelling rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.formulas import aggregate, or_zero, aggregate_by_account
from ledgersift.sources.files import read_features
from ledgersift.sources.publishing import ExportedTable
from ledgersift.sources.scratch import advance, save

TABLES = ("basic", "daily", "full")

# Maps each account-level column to the cumulative daily column whose latest value should match it.
_CUMULATIVE_COLUMNS = {
    "sent_count": "sent_count_so_far",
    "received_count": "received_count_so_far",
    "total_sent_twd": "total_sent_so_far",
    "total_received_twd": "total_received_so_far",
    "in_degree": "unique_senders_so_far",
    "out_degree": "unique_recipients_so_far",
    "pass_through_day_count": "pass_through_days_so_far",
}
MEASURES = (*_CUMULATIVE_COLUMNS, "is_alert")


class InconsistentTablesError(ValueError):
    """Raised when missing accounts or duplicate or null keys prevent a per-account comparison."""


def _mismatch_condition(value: str, basic: str) -> str:
    """Return a null-safe SQL inequality predicate that tolerates floating-point error from summation order."""
    tolerance = f"1e-6D + 1e-9D * greatest(abs({value}), abs({basic}))"
    return f"coalesce(abs({value} - {basic}) > {tolerance}, NOT {value} <=> {basic})"


def join_feature_tables(
    basic: DataFrame, daily: DataFrame, full: DataFrame
) -> DataFrame:
    """Full outer join the tables into one row per account, with a struct of measures per table.

    A struct is null if its table lacks the account. Its `has_bad_key` field flags duplicate keys or null
    key columns.
    """

    def summarize(
        df: DataFrame, name: str, measure_exprs: dict[str, str], key_count_expr: str
    ) -> DataFrame:
        fields = ", ".join(
            f"double({sql}) AS {measure}" for measure, sql in measure_exprs.items()
        )
        return aggregate_by_account(
            df,
            {
                name: f"struct({fields}, count(*) > least({key_count_expr}, count(acct)) AS has_bad_key)"
            },
        )

    max_exprs = {measure: f"max({measure})" for measure in MEASURES}
    latest_exprs = {
        measure: f"max_by({cumulative_col}, txn_date)"
        for measure, cumulative_col in _CUMULATIVE_COLUMNS.items()
    }
    daily_summary = summarize(
        daily, "daily", max_exprs | latest_exprs, "size(collect_set(txn_date))"
    )
    joined = summarize(basic, "basic", max_exprs, "1").join(
        daily_summary, "acct", "full"
    )
    return joined.join(summarize(full, "full", max_exprs, "1"), "acct", "full")


def check_keys(accounts: DataFrame) -> None:
    """Raise unless all tables in the `join_feature_tables` output have the same accounts and unique, non-null keys."""
    checks = {}
    for table in TABLES:
        checks[f"have a repeated or missing key in the {table} table"] = (
            f"{table}.has_bad_key"
        )
        checks[f"are absent from the {table} table"] = f"{table} IS NULL"
    agg_exprs = (
        f"struct(count_if({condition}), min(IF({condition}, acct, NULL)))"
        for condition in checks.values()
    )
    results = zip(checks, accounts.selectExpr(*agg_exprs).first())
    errors = [
        f"{count} accounts, such as {example!r}, {message}."
        for message, (count, example) in results
        if count
    ]
    if errors:
        raise InconsistentTablesError(" ".join(errors))


def find_mismatches(accounts: DataFrame) -> DataFrame:
    """Return each account and measure whose daily or full value differs from the basic value, with all three values."""
    stack_args = ", ".join(
        f"'{name}', {', '.join(f'{table}.{name}' for table in TABLES)}"
        for name in MEASURES
    )
    value_cols = ", ".join(f"{table}_value" for table in TABLES)
    unpivoted = accounts.selectExpr(
        "acct", f"stack({len(MEASURES)}, {stack_args}) AS (measure, {value_cols})"
    )
    return unpivoted.filter(
        f"{_mismatch_condition('daily_value', 'basic_value')} OR {_mismatch_condition('full_value', 'basic_value')}"
    )


def totals(accounts: DataFrame) -> DataFrame:
    """Return one row per measure, with each table's total and the number of accounts that differ from the basic table."""

    def build_summary_expr(name: str) -> str:
        sums = (
            f"{or_zero(f'sum({table}.{name})')} AS {table}_total" for table in TABLES
        )
        counts = (
            f"count_if({_mismatch_condition(f'{t}.{name}', f'basic.{name}')}) AS {t}_mismatches"
            for t in TABLES[1:]
        )
        return f"struct('{name}' AS measure, count(*) AS account_count, {', '.join([*sums, *counts])})"

    return aggregate(
        accounts, [], {"rows": f"array({', '.join(map(build_summary_expr, MEASURES))})"}
    ).selectExpr("inline(rows)")


def run_reconciliation(
    spark: SparkSession, basic: str, daily: str, full: str, output: str
) -> DataFrame:
    """Reconcile the tables at the given paths, publish the mismatches to `output`, and return the `totals`.

    Each table is read once, and only one row per account is shuffled.
    """
    account_columns = {"acct": "string"} | dict.fromkeys(MEASURES, "double")
    daily_columns = {"acct": "string", "txn_date": "int"} | dict.fromkeys(
        [*_CUMULATIVE_COLUMNS.values(), "is_alert"], "double"
    )
    sources = (
        (basic, account_columns),
        (daily, daily_columns),
        (full, account_columns),
    )
    accounts = save(
        join_feature_tables(*(read_features(spark, *source) for source in sources))
    )
    check_keys(accounts.rows)
    ExportedTable(spark, output).replace(find_mismatches(accounts.rows))
    return advance(accounts, totals(accounts.rows)).rows
