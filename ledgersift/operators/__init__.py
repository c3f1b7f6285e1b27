"""DataFrame transformations used to build the feature tables, monitors and reports.

Parameter names indicate the expected schema and grain of the input:

- `transactions`: the eight raw ledger columns.
- `tx`: transactions after `normalize.prepare`.
- `legs`: two rows per transfer, one for the sender and one for the receiver (`legs.explode_account_legs`).
- `edges`: leg counts per counterparty (`network.aggregate_account_edges`).
- `panel`: one row per account and active day (`daily.daily_activity`).
- `features`: one row per account.

In `features`, a count or sum over no rows is null rather than 0, so ratios derived from it are also null.
`assembly.zero_fill_features` replaces nulls with zeros after all ratios have been computed.
"""
