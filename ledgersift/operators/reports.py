"""Summary and data quality reports for the inputs and output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgersift import schemas
from ledgersift.functions.fields import UNKNOWN
from ledgersift.functions.formulas import aggregate, named, or_zero, sum_where
from ledgersift.operators.labels import alerted_accounts, flag_alerted
from ledgersift.operators.legs import get_distinct_accounts
from ledgersift.operators.normalize import Rates, encode_self_flag, with_rate
from ledgersift.operators.validation import LedgerProfile, validate_ledger

_NON_FEATURE_COLUMNS = ("acct", "txn_date", "is_alert")


def get_feature_columns(df: DataFrame) -> Sequence[str]:
    """Return all column names except the keys and the label."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def summarize_labels(labelled: DataFrame, alerts: DataFrame | None = None) -> DataFrame:
    """Return a one-row summary of a table's shape and class balance.

    If `alerts` is given, add `flagged_accounts`, the number of alerted accounts, including any not in the table.
    """
    summary_aggs = {
        "row_count": "count(*)",
        "feature_count": f"{len(get_feature_columns(labelled))}L",
        "positives": "count_if(is_alert = 1)",
        "positive_rate": "avg(is_alert)",
    }
    summary = aggregate(labelled, [], summary_aggs)
    if alerts is None:
        return summary
    return summary.withColumn(
        "flagged_accounts", alerted_accounts(alerts).groupBy().count().scalar()
    )


def describe_inputs(
    profile: LedgerProfile,
    accounts: DataFrame,
    alerts: DataFrame,
    as_of: int | None = None,
) -> DataFrame:
    """Build the `input_profile` report from an existing profile. `accounts` must have one row per account."""
    bounds = profile.bounds(as_of)
    alert_aggs = {
        "alert_count": "count(*)",
        "alerted_account_count": "count(DISTINCT acct)",
        "first_alert_day": "min(event_date)",
        "last_alert_day": "max(event_date)",
    }
    return aggregate(alerts, [], alert_aggs).select(
        lit(profile.transfer_count(as_of)).cast("bigint").alias("transfer_count"),
        accounts.groupBy().count().scalar().alias("account_count"),
        lit(len(profile.currencies)).cast("bigint").alias("currency_count"),
        lit(bounds.first_day).cast("int").alias("first_txn_day"),
        lit(bounds.cutoff_day).cast("int").alias("cutoff_day"),
        lit(bounds.span_seconds).cast("bigint").alias("span_seconds"),
        *alert_aggs,
    )


def input_profile(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return a one-row summary of the size and date range of both inputs."""
    return describe_inputs(
        validate_ledger(transactions), get_distinct_accounts(transactions), alerts
    )


def report_data_quality(transactions: DataFrame, rates: Rates = None) -> DataFrame:
    """Return daily counts of the data quality issues that distort features without failing a job."""
    issue_conditions = {
        "null_account_rows": "from_acct IS NULL OR to_acct IS NULL",
        "null_amount_rows": "txn_amt IS NULL",
        "unrated_rows": "rate IS NULL",
        "odd_flag_rows": "is_self_txn_enc IS NULL",
        "unknown_channel_rows": f"channel_type = '{UNKNOWN}'",
        "self_loop_rows": "from_acct = to_acct",
    }
    count_aggs = {
        "row_count": "sum(copies)",
        **{
            name: sum_where(condition, "copies")
            for name, condition in issue_conditions.items()
        },
        "repeated_rows": "sum(copies) - count(*)",
    }
    deduplicated = aggregate(
        transactions, list(schemas.TRANSFERS), {"copies": "count(*)"}
    )
    return aggregate(
        encode_self_flag(with_rate(deduplicated, rates)), ["txn_date"], count_aggs
    )


def channel_currency_rollup(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Aggregate volume, distinct senders and alerted transfers by channel and currency, with all subtotals."""
    projected = transactions.selectExpr(
        "from_acct",
        "to_acct",
        "channel_type AS channel_code",
        "currency_type",
        "txn_amt_twd",
    )
    flagged = flag_alerted(
        projected, alerts, from_alerted="from_acct", to_alerted="to_acct"
    )
    volume_aggs = {
        "transfers": "count(*)",
        "amount": "sum(txn_amt_twd)",
        "alerted": "count_if(from_alerted OR to_alerted)",
    }
    # Pre-aggregate by sender so the cube does not expand every transfer into four rows.
    sender_totals = aggregate(
        flagged, ["channel_code", "currency_type", "from_acct"], volume_aggs
    )
    total_aggs = {
        "transfer_count": "sum(transfers)",
        "sender_count": "count(DISTINCT from_acct)",
        "total_twd": or_zero("sum(amount)"),
        "alerted_transfer_count": "sum(alerted)",
    }
    grouping_level = {
        "grouped_by": "array('channel_currency', 'channel', 'currency', 'all')[grouping_id()]"
    }
    cube = sender_totals.cube("channel_code", "currency_type").agg(
        *named(grouping_level | total_aggs)
    )
    return cube.select("grouped_by", "channel_code", "currency_type", *total_aggs)
