"""Account-risk features, monitors and models over a ledger of bank transfers, built on Spark."""

from ledgersift.plans.feature_tables import (
    basic_account_features,
    daily_account_features,
    full_account_features,
)
from ledgersift.session import build_session
from ledgersift.sources.files import read_alerts, read_rates, read_transactions

__all__ = [
    "basic_account_features",
    "build_session",
    "daily_account_features",
    "full_account_features",
    "read_alerts",
    "read_rates",
    "read_transactions",
]
