"""Helpers for declaring features as formulas: mappings from column name to Spark SQL expression.

Formulas over the same input can be merged with `|` into a single aggregation, so a table of many
features needs only one pass over its input while each feature keeps a single definition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

SqlExpressions = Mapping[str, str]

# Added to the denominator of nearly every ratio.
EPSILON = 1e-6

SENT = "is_sent"
RECEIVED = "NOT is_sent"
DIRECTIONS = {"sent": SENT, "received": RECEIVED}


def quoted(name: str) -> str:
    """Quote a column name for safe use in SQL, whatever characters it contains.

    Spark substitutes `${...}` anywhere in SQL text, so names containing a dollar sign are Unicode-escaped.
    """
    identifier = "`" + name.replace("`", "``") + "`"
    if "$" not in name:
        return identifier
    return (
        "IDENTIFIER('"
        + "".join(f"\\U{ord(character):08X}" for character in identifier)
        + "')"
    )


def bigint_literal(value: int | None) -> str:
    """Return a BIGINT literal, or a typed null for None."""
    return f"CAST({'NULL' if value is None else int(value)} AS BIGINT)"


def real_number(value: float) -> str:
    """Return a full-precision DOUBLE literal. Infinite values are supported."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return a STRING literal, hex-encoding any text that might need escaping."""
    return (
        f"'{value}'" if value.isidentifier() else f"string(X'{value.encode().hex()}')"
    )


def ddl_string_literal(value: str) -> str:
    """Return a STRING literal for table locations and options, where expressions are not allowed."""
    return (
        "'"
        + "".join(
            c if c.isalnum() or c in "/:=._-" else f"\\U{ord(c):08X}" for c in value
        )
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> str:
    """Return an ARRAY<STRING> literal, which may be empty."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def _alias_expressions(formulas: SqlExpressions) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in formulas.items()]


def named(formulas: SqlExpressions) -> list[Column]:
    """Convert the formulas to aliased columns."""
    return [expr(sql) for sql in _alias_expressions(formulas)]


def aggregate(
    rows: DataFrame, keys: Sequence[str], formulas: SqlExpressions
) -> DataFrame:
    """Group by `keys` and compute one column per aggregate formula."""
    return (
        rows.groupBy(*keys).agg(*named(formulas))
        if formulas
        else rows.select(*keys).distinct()
    )


def aggregate_by_account(rows: DataFrame, formulas: SqlExpressions) -> DataFrame:
    """Group by account and compute one column per aggregate formula."""
    return aggregate(rows, ["acct"], formulas)


def extend(rows: DataFrame, formulas: SqlExpressions) -> DataFrame:
    """Append a column per row-wise or window formula."""
    return rows.selectExpr("*", *_alias_expressions(formulas))


def replace_columns(rows: DataFrame, formulas: SqlExpressions) -> DataFrame:
    """Replace the values of existing columns, preserving column order."""
    return rows.withColumns({name: expr(sql) for name, sql in formulas.items()})


def or_zero(value: str) -> str:
    """Coalesce a null value to 0."""
    return f"coalesce({value}, 0)"


def ratio(numerator: str, denominator: str, eps: float = EPSILON) -> str:
    """Return numerator / (denominator + eps), or null if either operand is null."""
    return f"try_divide({numerator}, ({denominator}) + {eps!r}D)"


def smoothed_ratio(numerator: str, denominator: str, eps: float = EPSILON) -> Column:
    """Return `ratio` as a Column, for use with the DataFrame API."""
    return expr(ratio(numerator, denominator, eps))


def value_if(condition: str, value: str) -> str:
    """Return the value if the condition is true and null otherwise, so aggregates skip non-matching rows."""
    return f"IF({condition}, {value}, NULL)"


def count_where(condition: str) -> str:
    """Count matching rows, returning null rather than 0 if there are none."""
    return f"nullif(count_if({condition}), 0)"


def sum_amount_where(condition: str) -> str:
    """Sum the base-currency amount of matching rows: null if none match, 0 if all their amounts are null."""
    return f"sum({value_if(condition, or_zero('txn_amt_twd'))})"


def sum_where(condition: str, value: str) -> str:
    """Sum a value over matching rows, returning 0 if there are none."""
    return or_zero(f"sum({value_if(condition, value)})")


def row_sum(values: Sequence[str]) -> str:
    """Sum any number of values within a row, using a balanced expression tree to limit its depth."""
    if len(values) < 2:
        return values[0] if values else "0L"
    mid = len(values) // 2
    return f"({row_sum(values[:mid])} + {row_sum(values[mid:])})"


def row_max(values: Sequence[str]) -> str:
    """Return the maximum of any number of counts within a row."""
    return f"greatest(0L, {', '.join(values)})" if values else "0L"
