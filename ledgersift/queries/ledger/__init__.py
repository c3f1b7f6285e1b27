"""Ledger queries: loading, preparing, validating and exporting transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.formulas import aggregate_by_account, quoted
from ledgersift.operators import extracts, legs, network, reports
from ledgersift.operators.bounds import filter_recent
from ledgersift.operators.normalize import convert_currency
from ledgersift.plans import exports, ingest
from ledgersift.queries.inputs import QueryInputs
from ledgersift.sources.files import read_recent_transactions

_TRANSFER_KEY_COLUMNS = (
    "from_acct",
    "to_acct",
    "txn_date",
    "txn_time",
    "currency_type",
)


def normalize_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers with encoded fields, base-currency amount, parsed time, and night, round and weekend flags."""
    transfers_df = QueryInputs(spark, data_dir).valued_tx()
    return transfers_df.select(
        "from_acct",
        "to_acct",
        "txn_date",
        "currency_type",
        "is_self_txn_enc",
        "txn_amt_twd",
        "txn_time_seconds",
        "txn_hour",
        "txn_timestamp",
        "channel_type",
        "is_night_txn",
        "is_round_amount",
        "day_of_week",
        "is_weekend",
    )


def convert_at_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert transfer amounts at the built-in exchange rates, which apply when no rate table is provided."""
    converted_df = convert_currency(QueryInputs(spark, data_dir).transfers)
    return converted_df.select(*_TRANSFER_KEY_COLUMNS, "txn_amt", "txn_amt_twd")


def currency_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger with one-hot encoded currency columns and return them as a single array column."""
    data = QueryInputs(spark, data_dir)
    transfers_df = data.transfers
    encoded_df = exports.export_currency_indicators(transfers_df, data.output()).read()
    flag_columns_sql = ", ".join(
        map(quoted, encoded_df.columns[len(transfers_df.columns) :])
    )
    return encoded_df.selectExpr(
        *_TRANSFER_KEY_COLUMNS,
        f"CAST(array({flag_columns_sql}) AS ARRAY<INT>) AS currency_flags",
    )


def recent_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers from the ledger's last 30 days, flagging those in the last 7."""
    data = QueryInputs(spark, data_dir)
    bounds = data.bounds()
    recent_df = filter_recent(data.transfers, bounds, 30)
    return recent_df.selectExpr("*", f"{bounds.within(7)} AS in_last_7d")


def last_week_from_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the ledger by day and return each account's flows for the last week, reading only those partitions."""
    data = QueryInputs(spark, data_dir)
    last_week_df = read_recent_transactions(spark, data.ledger_by_day(), days=7)
    return aggregate_by_account(
        legs.explode_account_legs(convert_currency(last_week_df, data.rates)),
        legs.FLOWS,
    )


def account_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sending and receiving accounts, which are the keys of the per-account tables."""
    return legs.get_distinct_accounts(QueryInputs(spark, data_dir).transfers)


def account_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two legs per transfer, one for the sender and one for the receiver."""
    legs_df = QueryInputs(spark, data_dir).valued_legs()
    return legs_df.select(
        "acct",
        "direction",
        "counterparty",
        "txn_timestamp",
        "currency_type",
        "txn_amt_twd",
    )


def counterparty_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, first and last day, and reverse flow for each sender-recipient pair."""
    return network.aggregate_counterparty_edges(
        QueryInputs(spark, data_dir).valued_tx()
    )


def ledger_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the ledger and the alert list, with the cutoff day and time span."""
    data = QueryInputs(spark, data_dir)
    return reports.input_profile(data.transfers, data.alerts)


def ledger_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing accounts and amounts, currencies without a rate, invalid flags and duplicate rows per day."""
    data = QueryInputs(spark, data_dir)
    return reports.report_data_quality(data.transfers, data.rates)


def channel_currency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and alerted transfers by channel and currency, with all subtotals."""
    data = QueryInputs(spark, data_dir)
    return reports.channel_currency_rollup(data.valued_tx(), data.alerts)


def chronological_ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger in chronological order, including late-arriving rows, and return it with row numbers."""
    data = QueryInputs(spark, data_dir)
    return exports.export_chronologically(data.transfers, data.output()).read()


def load_transfer_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV extracts using each file's header and return the typed ledger rows."""
    data = QueryInputs(spark, data_dir)
    return ingest.load_transfer_extracts(
        data.read("transfer_lines"), data.output()
    ).accepted.read()


def quarantine_transfer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV extracts and return the quarantined lines with their rejection reasons."""
    data = QueryInputs(spark, data_dir)
    store = ingest.load_transfer_extracts(data.read("transfer_lines"), data.output())
    return store.quarantine.read()


def merge_alert_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw CSV alert lists into a copy of the alert table, without duplicates."""
    data = QueryInputs(spark, data_dir)
    return ingest.merge_alert_extracts(
        data.read("alert_lines"), data.alerts, data.output()
    ).read()


def resent_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate extract files, whose transfers would otherwise be double-counted."""
    return extracts.find_duplicate_files(
        QueryInputs(spark, data_dir).read("transfer_lines")
    )
