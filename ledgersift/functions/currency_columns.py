"""Naming and indexing for tables that have a column per currency."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgersift.functions.formulas import quoted, string_array_literal

# `currency_<label>` must not shadow the columns `currency_type` and `currency_flags`.
_RESERVED_LABELS = ("type", "flags")
_EXACT_NAME_METADATA_KEY = "ledgersift.spelling"


def _fold_case(label: str) -> str:
    """Normalize case so that names the JVM considers case-insensitively equal match, including dotted/dotless i."""
    return label.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def build_currency_labels(currencies: Sequence[str]) -> dict[int, str]:
    """Map each currency's 1-based index to the label used in its column names.

    The label defaults to the currency code. Spark column names are case-insensitive, so `usd` after `USD`
    is labelled `usd_2` within a plan; `with_exact_name_metadata` records the exact name for output.
    """
    used_labels = set(_RESERVED_LABELS)
    labels = {}
    for index, code in enumerate(currencies, start=1):
        candidates = chain([code], (f"{code}_{suffix}" for suffix in count(2)))
        labels[index] = next(
            label for label in candidates if _fold_case(label) not in used_labels
        )
        used_labels.add(_fold_case(labels[index]))
    return labels


def with_exact_name_metadata(
    df: DataFrame, currencies: Sequence[str], patterns: Iterable[str]
) -> DataFrame:
    """Record the exact name as metadata on columns matching `patterns` whose currency label differs from its code."""
    relabelled = [
        pair
        for pair in zip(build_currency_labels(currencies).values(), currencies)
        if pair[0] != pair[1]
    ]
    if not relabelled:
        return df
    name_map = {
        pattern.format(label): pattern.format(code)
        for pattern in patterns
        for label, code in relabelled
    }
    other_cols = set(df.columns) - set(name_map)
    metadata = {
        name: {_EXACT_NAME_METADATA_KEY: exact}
        for name, exact in name_map.items()
        if exact not in other_cols
    }
    return df.select(
        [
            expr(quoted(name)).alias(name, metadata=metadata.get(name))
            for name in df.columns
        ]
    )


def exact_names(schema: StructType) -> list[str]:
    """Return the column names with their original currency codes restored. Names may differ only in case."""
    return [
        field.metadata.get(_EXACT_NAME_METADATA_KEY, field.name) for field in schema
    ]


def currency_index(currencies: Sequence[str]) -> str:
    """Return the 1-based index of each row's currency, or null if the currency is null.

    An unlisted code fails the job, since it would otherwise be silently omitted from every per-currency count.
    """
    position = f"array_position({string_array_literal(currencies)}, currency_type)"
    unlisted_error = (
        "raise_error('Currency missing from the given list: ' || currency_type)"
    )
    return f"int(IF({position} = 0, {unlisted_error}, {position}))"
