"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

TRANSFERS = {
    "from_acct": "string",
    "to_acct": "string",
    "is_self_txn": "string",
    "txn_amt": "double",
    "txn_date": "int",
    "txn_time": "string",
    "currency_type": "string",
    "channel_type": "string",
}
ALERTS = {"acct": "string", "event_date": "int"}
RATES = {"currency_type": "string", "rate": "double"}
FEED = {"msg_id": "bigint", "load_date": "int", **TRANSFERS}
EXTRACT_LINES = {"file_id": "bigint", "line_no": "int", "raw_line": "string"}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
