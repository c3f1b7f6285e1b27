"""SQL expressions for exchange rate lookups and conversion to integer cents."""

from __future__ import annotations

from collections.abc import Mapping

from ledgersift.functions.formulas import real_number, string_array_literal

# New Taiwan dollars per unit of each currency, used when no rate sheet is provided.
DEFAULT_RATES = {
    "TWD": 1.0,
    "USD": 32.42,
    "JPY": 0.20,
    "AUD": 21.55,
    "CNY": 4.46,
    "EUR": 34.71,
    "SEK": 2.91,
    "GBP": 41.23,
    "HKD": 4.15,
    "THB": 0.94,
    "CAD": 23.51,
    "NZD": 20.15,
    "CHF": 35.60,
    "SGD": 24.08,
    "ZAR": 1.78,
    "MXN": 1.85,
}


def exchange_rate(currency: str, rates: Mapping[str, float]) -> str:
    """Look up the exchange rate for a currency code, returning null if it has none."""
    rate_array = (
        f"CAST(array({', '.join(map(real_number, rates.values()))}) AS ARRAY<DOUBLE>)"
    )
    return f"try_element_at(map_from_arrays({string_array_literal(rates)}, {rate_array}), {currency})"


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents, rounding halves toward +infinity, so that balances sum exactly."""
    return f"floor({amount} * 100 + 0.5D)"
