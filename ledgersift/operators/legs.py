"""Split transfers into per-account sent and received legs, and aggregate them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import RECEIVED, SENT, aggregate, extend, sum_where

# Row counts and total amounts per direction over any group of legs. These are additive across groups.
FLOWS = {
    "sent_count": f"count_if({SENT})",
    "received_count": f"count_if({RECEIVED})",
    "sent_twd": sum_where(SENT, "txn_amt_twd"),
    "received_twd": sum_where(RECEIVED, "txn_amt_twd"),
}
SUMMED_FLOWS = {name: f"sum({name})" for name in FLOWS}
# Number of legs per direction with a non-null amount.
NON_NULL_AMOUNT_COUNTS = {
    "sent_valued": f"count_if({SENT} AND txn_amt_twd IS NOT NULL)",
    "received_valued": f"count_if({RECEIVED} AND txn_amt_twd IS NOT NULL)",
}
HAS_BOTH_DIRECTIONS = "sent_count > 0 AND received_count > 0"
DIRECTION = {"direction": "IF(is_sent, 'sent', 'received')"}


def explode_account_legs(transactions: DataFrame) -> DataFrame:
    """Explode each transfer into one row per non-null sender and recipient, in a single scan.

    `from_acct` and `to_acct` are replaced by `acct`, `counterparty`, `direction` and its boolean
    equivalent `is_sent`. A self-transfer produces both legs for the same account.
    """
    exploded_df = extend(transactions, {"is_sent": "explode(array(true, false))"})
    leg_exprs = {
        "acct": "IF(is_sent, from_acct, to_acct)",
        "counterparty": "IF(is_sent, to_acct, from_acct)",
        **DIRECTION,
    }
    return (
        extend(exploded_df, leg_exprs)
        .drop("from_acct", "to_acct")
        .filter("acct IS NOT NULL")
    )


def get_distinct_accounts(transactions: DataFrame) -> DataFrame:
    """Return the distinct accounts that sent or received a transfer."""
    return explode_account_legs(transactions).select("acct").distinct()


def filter_inter_account_transfers(transactions: DataFrame) -> DataFrame:
    """Return the transfers whose sender and recipient are non-null and different."""
    return transactions.filter("from_acct <> to_acct")


def aggregate_account_days(legs: DataFrame) -> DataFrame:
    """Aggregate flows by account and active day, reducing even high-volume accounts to one row per day."""
    return aggregate(legs, ["acct", "txn_date"], FLOWS | NON_NULL_AMOUNT_COUNTS)


def aggregate_account_seconds(legs: DataFrame) -> DataFrame:
    """Aggregate flows by account and active second, capping each account at 86,400 rows per day."""
    return aggregate(legs, ["acct", "txn_date", "txn_timestamp"], FLOWS)
