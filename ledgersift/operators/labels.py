"""Derive labels from alerts. Alerts are deduplicated, so joins never add or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit

from ledgersift.functions.formulas import (
    aggregate,
    extend,
    value_if,
    aggregate_by_account,
)
from ledgersift.operators.bounds import LedgerBounds
from ledgersift.scaling.joins import lookup_join

# Number of days after a cutoff in which an alert counts as a positive label.
LABEL_HORIZON = 31

PREDICTION = "prediction"
TRAINING = "training"


def alerted_accounts(alerts: DataFrame) -> DataFrame:
    """Return the distinct non-null accounts that have an alert."""
    return alerts.select("acct").dropna().distinct()


def collect_alert_days(alerts: DataFrame) -> DataFrame:
    """Return one row per alerted account with `alert_days`, a sorted array of its distinct alert days.

    This allows joining on the account alone, which reuses the partitioning of the per-account windows.
    """
    alert_days_exprs = {"alert_days": "array_sort(collect_set(event_date))"}
    return aggregate_by_account(alerts.dropna(subset=["acct"]), alert_days_exprs)


def label_mode(alerts: DataFrame, bounds: LedgerBounds) -> str:
    """Return 'prediction' if any alert is later than the cutoff, otherwise 'training'."""
    return (
        TRAINING
        if alerts.filter(f"event_date > {bounds.cutoff}").isEmpty()
        else PREDICTION
    )


def get_upcoming_alerts(
    alerts: DataFrame, bounds: LedgerBounds, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Return the alerts in the `horizon` days after the cutoff."""
    return alerts.filter(
        f"event_date BETWEEN {bounds.cutoff} + 1 AND {bounds.cutoff} + {horizon}"
    )


def select_label_alerts(
    alerts: DataFrame, bounds: LedgerBounds, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Select the alerts used to label a feature table built at the cutoff.

    Prediction mode uses only the upcoming alerts, even if there are none. Training mode uses all
    alerts, so the features then include activity from after an account was alerted (target leakage).
    """
    is_prediction = label_mode(alerts, bounds) == PREDICTION
    return get_upcoming_alerts(alerts, bounds, horizon) if is_prediction else alerts


def label_accounts(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add a 0/1 `is_alert` label to a table with one or a few rows per account."""
    labels_df = alerted_accounts(alerts).withColumn("is_alert", lit(1))
    return features.join(labels_df, "acct", "left").fillna(0, ["is_alert"])


def with_alert_days(df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the account's `alert_days`, empty if it has none. Expects at most one row per account and day."""
    joined_df = df.join(collect_alert_days(alerts), "acct", "left")
    return joined_df.withColumn("alert_days", coalesce("alert_days", array()))


_SAME_DAY_LABEL = {"is_alert": "int(array_contains(alert_days, txn_date))"}


def with_same_day_label(panel_df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add `is_alert`, set to 1 on the day of an alert. Alerts on inactive days match no row."""
    return extend(with_alert_days(panel_df, alerts), _SAME_DAY_LABEL).drop("alert_days")


def with_forward_labels(
    panel_df: DataFrame, alerts: DataFrame, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Add forward-looking labels to each account-day, so that alerts on inactive days are captured too."""
    days_to_next_alert = (
        "array_min(filter(alert_days, day -> day > txn_date)) - txn_date"
    )
    label_exprs = {
        **_SAME_DAY_LABEL,
        "days_to_next_alert": days_to_next_alert,
        f"alert_within_{horizon}d": f"IF({days_to_next_alert} <= {horizon}, 1, 0)",
        "prior_alert_days": "bigint(size(filter(alert_days, day -> day < txn_date)))",
    }
    return extend(with_alert_days(panel_df, alerts), label_exprs).drop("alert_days")


def flag_alerted(df: DataFrame, alerts: DataFrame, **flags: str) -> DataFrame:
    """Add a boolean alert flag for each `flag=account_column` argument. The account columns may be skewed."""
    flagged_df, alert_count = df, alerts.count()
    for flag, account_col in flags.items():
        alerted_df = alerted_accounts(alerts).selectExpr(
            f"acct AS {account_col}", f"true AS {flag}"
        )
        flagged_df = lookup_join(
            flagged_df, alerted_df, [account_col], "left", alert_count, measure_on=df
        )
    return flagged_df.fillna(False, list(flags))


def filter_alerted_legs(legs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the legs of accounts that have an alert on any day."""
    return lookup_join(
        legs, alerted_accounts(alerts), ["acct"], "left_semi", alerts.count()
    )


def alert_coverage(
    legs: DataFrame, alerts: DataFrame, bounds: LedgerBounds
) -> DataFrame:
    """Report whether each distinct alert matches an account-day row and, if not, why it is unmatched."""
    alert_keys = ["acct", "event_date"]
    distinct_alerts_df = aggregate(
        alerts.dropna(subset=["acct"]), alert_keys, {"alert_rows": "count(*)"}
    )
    active_days_df = filter_alerted_legs(
        legs.select("acct", "txn_date"), alerts
    ).distinct()
    nearest_day_exprs = {
        "last_active_day": f"max({value_if('txn_date <= event_date', 'txn_date')})",
        "next_active_day": f"min({value_if('txn_date > event_date', 'txn_date')})",
    }
    nearest_days_df = aggregate(
        distinct_alerts_df.join(active_days_df, "acct", "left"),
        [*alert_keys, "alert_rows"],
        nearest_day_exprs,
    )
    coverage_expr = f"""CASE
        WHEN last_active_day IS NULL AND next_active_day IS NULL THEN 'unknown_account'
        WHEN event_date > {bounds.cutoff} THEN 'after_ledger'
        WHEN last_active_day = event_date THEN 'labelled'
        ELSE 'idle_day' END"""
    return nearest_days_df.selectExpr(
        *alert_keys, "alert_rows", f"{coverage_expr} AS coverage", *nearest_day_exprs
    )
