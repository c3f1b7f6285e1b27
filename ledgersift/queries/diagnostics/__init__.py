"""Feature and label quality checks to run before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ledgersift.operators.assembly import zero_fill_features
from ledgersift.operators.bounds import filter_recent
from ledgersift.operators.forwarding import pass_through_count
from ledgersift.operators.labels import alert_coverage, label_accounts
from ledgersift.operators.validation import validate_ledger
from ledgersift.plans import feature_audits
from ledgersift.plans.feature_tables import (
    COUNT_FEATURES,
    build_count_features,
    build_full_features,
)
from ledgersift.queries.inputs import QueryInputs


def alert_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alerts label a row of the daily table, and why the rest are unmatched."""
    inputs = QueryInputs(spark, data_dir)
    return alert_coverage(inputs.legs(), inputs.alerts, inputs.bounds())


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in each basic feature's class separation when activity after an account's first alert is excluded."""
    inputs = QueryInputs(spark, data_dir)
    return feature_audits.audit_leakage(inputs.valued_legs(), inputs.alerts)


def full_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each full-table feature's coverage, range, exact quantiles and moments to find empty features and extreme values."""
    inputs = QueryInputs(spark, data_dir)
    profile = validate_ledger(inputs.transfers)
    features = build_full_features(
        inputs.valued_legs(), profile.bounds(), profile.currencies, profile.hubs
    )
    return feature_audits.profile_features(features)
