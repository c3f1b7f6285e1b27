"""Row-level normalization of the ledger. These transformations do not shuffle or drop transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from ledgersift.functions import fields
from ledgersift.functions.fields import SECONDS_PER_DAY, SECONDS_PER_HOUR
from ledgersift.functions.formulas import aggregate, extend, replace_columns
from ledgersift.functions.money import DEFAULT_RATES, exchange_rate
from ledgersift.scaling.joins import lookup_join

Rates = DataFrame | Mapping[str, float] | None

# Rate tables with up to this many rows are inlined as a literal in the query plan to avoid a join.
MAX_INLINE_RATES = 256


def encode_self_flag(transactions: DataFrame) -> DataFrame:
    """Add `is_self_txn_enc`: 1 for Y, 0 for N, -1 for UNK and null for anything else."""
    return extend(
        transactions, {"is_self_txn_enc": fields.self_flag_code("is_self_txn")}
    )


def _deduplicate_rates(rates: DataFrame) -> DataFrame:
    """One row per currency, with those that are given several rates first."""
    rate_aggs = {"rate": "min(rate)", "is_contradictory": "min(rate) <> max(rate)"}
    unique_rates = aggregate(
        rates.select("currency_type", "rate").dropna(), ["currency_type"], rate_aggs
    )
    return unique_rates.orderBy("is_contradictory", ascending=False)


def with_rate(transactions: DataFrame, rates: Rates = None) -> DataFrame:
    """Add the `rate` for each row's currency from a rate table, a mapping or the default rates.

    Rate tables of any size are deduplicated. Conflicting rates for a currency raise a ValueError.
    """
    if isinstance(rates, DataFrame):
        unique_rates = _deduplicate_rates(rates)
        rate_rows = unique_rates.take(MAX_INLINE_RATES + 1)
        if rate_rows and rate_rows[0].is_contradictory:
            raise ValueError("The rate sheet gives several rates for one currency.")
        if len(rate_rows) > MAX_INLINE_RATES:
            lookup = unique_rates.drop("is_contradictory")
            joined = lookup_join(
                transactions, lookup, ["currency_type"], "left", lookup.count()
            )
            return joined.select(transactions["*"], "rate")
        rates = {row.currency_type: row.rate for row in rate_rows}
    rate_expr = exchange_rate(
        "currency_type", DEFAULT_RATES if rates is None else rates
    )
    return extend(transactions, {"rate": rate_expr})


def convert_currency(transactions: DataFrame, rates: Rates = None) -> DataFrame:
    """Add `txn_amt_twd`, the unrounded base-currency amount; null if the amount or rate is missing."""
    return extend(
        with_rate(transactions, rates), {"txn_amt_twd": "txn_amt * rate"}
    ).drop("rate")


def parse_time_of_day(transactions: DataFrame) -> DataFrame:
    """Add `txn_time_seconds` (seconds since midnight) and `txn_hour`. An invalid time fails the job."""
    parsed = extend(
        transactions, {"txn_time_seconds": fields.parse_time_to_seconds("txn_time")}
    )
    return extend(parsed, {"txn_hour": f"int(txn_time_seconds div {SECONDS_PER_HOUR})"})


def encode_channel(transactions: DataFrame) -> DataFrame:
    """Cast `channel_type` to an integer, mapping UNK to -1. Any other non-numeric value fails the job."""
    return replace_columns(
        transactions, {"channel_type": fields.channel_code("channel_type")}
    )


def with_event_timestamp(transactions: DataFrame) -> DataFrame:
    """Add `txn_timestamp`, the timezone-naive seconds since day 0. A null `txn_date` fails the job."""
    if transactions.schema["txn_date"].dataType != IntegerType():
        transactions = replace_columns(
            transactions, {"txn_date": fields.day_number("txn_date")}
        )
    day_start = f"{fields.require_non_null('txn_date')} * {SECONDS_PER_DAY}L"
    return extend(transactions, {"txn_timestamp": f"{day_start} + txn_time_seconds"})


def flag_night(
    transactions: DataFrame, first_hour: int = 1, last_hour: int = 5
) -> DataFrame:
    """Add `is_night_txn`, which by default is true from 01:00:00 to 05:59:59."""
    return extend(
        transactions, {"is_night_txn": f"txn_hour BETWEEN {first_hour} AND {last_hour}"}
    )


def flag_round_amount(transactions: DataFrame, unit: int = 1000) -> DataFrame:
    """Add `is_round_amount`, true if the converted amount is an exact multiple of `unit`, including zero."""
    return extend(
        transactions, {"is_round_amount": f"coalesce(txn_amt_twd % {unit} = 0, false)"}
    )


def flag_weekend(transactions: DataFrame) -> DataFrame:
    """Add `day_of_week` (the day number modulo 7) and `is_weekend` (1 if `day_of_week` is 5 or 6)."""
    day_of_week = "pmod(txn_date, 7)"
    return extend(
        transactions,
        {"day_of_week": day_of_week, "is_weekend": f"int({day_of_week} >= 5)"},
    )


def with_flags(transactions: DataFrame) -> DataFrame:
    """Add the night, round-amount and weekend flags. Requires parsed times and converted amounts."""
    return flag_weekend(flag_round_amount(flag_night(transactions)))


def prepare(transactions: DataFrame, rates: Rates = None) -> DataFrame:
    """Apply all normalization steps. Spark prunes any columns that are not used downstream."""
    timestamped = with_event_timestamp(parse_time_of_day(transactions))
    return with_flags(
        encode_channel(encode_self_flag(convert_currency(timestamped, rates)))
    )
