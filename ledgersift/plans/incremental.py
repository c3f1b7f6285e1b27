"""Feature tables that are updated incrementally with new and late-arriving transfers.

Only the accounts affected by a delivery are written. Every write carries the delivery's tag, so the
next merge resumes an interrupted one without applying anything twice.

State that grows with time is partitioned by day, and a merge reads only the relevant days. State that grows
with the number of accounts is scanned in full, since any realistic delivery has accounts in every file.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from ledgersift.functions.formulas import (
    aggregate,
    extend,
    named,
    value_if,
    or_zero,
    aggregate_by_account,
    ratio,
)
from ledgersift.operators.assembly import join_features
from ledgersift.operators.labels import label_accounts
from ledgersift.operators.legs import (
    HAS_BOTH_DIRECTIONS,
    FLOWS,
    NON_NULL_AMOUNT_COUNTS,
    aggregate_account_days,
    explode_account_legs,
)
from ledgersift.operators.normalize import Rates, convert_currency
from ledgersift.plans.feature_tables import BASIC_FEATURES
from ledgersift.sources.scratch import save
from ledgersift.sources.tables import Table, Commit

_INITIAL = "initial"
_UNCHANGED = "unchanged"


class IncrementalTable(ABC):
    """A table built once from a ledger and then updated incrementally from a message feed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        rates: Rates,
        day: str | None = None,
    ):
        self.table = Table(spark, f"{path}/features", key, day)
        self._messages = Table(spark, f"{path}/messages", day="load_date")
        self._rates = rates

    def _legs(self, transactions: DataFrame) -> DataFrame:
        return explode_account_legs(convert_currency(transactions, self._rates))

    @abstractmethod
    def _build(self, legs: DataFrame) -> None: ...

    @abstractmethod
    def _add(self, legs: DataFrame, tag: str) -> None: ...

    def build(self, transactions: DataFrame) -> None:
        """Create the table from a ledger if it does not already exist."""
        if not self.table.exists():
            self._build(self._legs(transactions))

    def add(self, transactions: DataFrame, tag: str) -> None:
        """Add transfers that are known to be new. Idempotent for a given tag."""
        if not self.table.has(tag):
            self._add(self._legs(transactions), tag)

    def merge(self, feed: DataFrame) -> None:
        """Add the transfers from messages whose `msg_id` has not already been merged.

        New messages go to a write-ahead log before they are applied, so only the latest entry can be incomplete.
        A redelivered message keeps its `load_date`, so deduplication reads only those days of the log.
        """
        self._apply_latest_entry()
        entry_count = len(self._entries())
        new_messages = feed.distinct()
        if entry_count:
            logged_messages = self._messages.read_matching(
                feed.select("msg_id", "load_date")
            )
            new_messages = new_messages.join(
                logged_messages.select("msg_id"), "msg_id", "left_anti"
            )
            if new_messages.isEmpty():
                return
        self._messages.append(new_messages, tag=f"delivery-{entry_count + 1}")
        self._apply_latest_entry()

    def _entries(self) -> list[Commit]:
        return [
            commit for commit in self._messages.history() if commit.mode == "append"
        ]

    def _apply_latest_entry(self) -> None:
        for entry in self._entries()[-1:]:
            self.add(self._messages.read_writes([entry]), entry.tag)


_PARTNER_KEY = ["acct", "is_sent", "counterparty"]
_ACTIVE_DAY_KEY = ["acct", "is_sent", "txn_date"]
_COUNTER_COLUMNS = [
    *FLOWS,
    *NON_NULL_AMOUNT_COUNTS,
    "in_degree",
    "out_degree",
    "pass_through_day_count",
]


class AccountTable(IncrementalTable):
    """The basic account table, maintained incrementally.

    Features are stored as additive counters. Degrees and pass-through days are distinct counts and not
    additive on their own, so they are backed by the sets of counterparties and active days seen so far.
    """

    def __init__(
        self, spark: SparkSession, path: str, alerts: DataFrame, rates: Rates = None
    ):
        super().__init__(spark, path, ["acct"], rates)
        self._partners = Table(spark, f"{path}/partners")
        self._active_days = Table(spark, f"{path}/active_days", day="txn_date")
        self._alerts = alerts

    def read(self, accounts: DataFrame | None = None) -> DataFrame:
        """Return the table, optionally filtered to `accounts`, with each row's change type in `merge_action`.

        Labels are joined at read time rather than stored, since an account can be alerted without a new transfer.
        """
        features_df = (
            self.table.read()
            if accounts is None
            else self.table.read_matching(accounts)
        )
        return label_accounts(features_df, self._alerts).select(
            "acct", *BASIC_FEATURES, "is_alert", "merge_action"
        )

    def _build(self, legs: DataFrame) -> None:
        self._partners.append(_distinct(legs, _PARTNER_KEY), _INITIAL)
        self._active_days.append(_distinct(legs, _ACTIVE_DAY_KEY), _INITIAL)
        counters = _compute_counter_deltas(
            legs, self._partners.read(), self._active_days.read()
        )
        self.table.replace(
            _with_derived_features(
                counters.withColumn("merge_action", lit(_UNCHANGED))
            ),
            _INITIAL,
        )

    def _add(self, legs: DataFrame, tag: str) -> None:
        new_partners = _insert_missing_members(
            self._partners, _distinct(legs, _PARTNER_KEY), tag
        )
        new_days = _insert_missing_members(
            self._active_days, _distinct(legs, _ACTIVE_DAY_KEY), tag
        )
        affected_days = self._active_days.read_matching(
            new_days.select("acct", "txn_date")
        )
        deltas_df = _compute_counter_deltas(legs, new_partners, affected_days)
        existing_df = self.table.read_matching(legs.select("acct"))
        was_in_ledger = "bool_or(merge_action <> 'inserted')"
        merge_exprs = {
            **{name: f"sum({name})" for name in _COUNTER_COLUMNS},
            "merge_action": f"IF({was_in_ledger}, 'updated', 'inserted')",
        }
        counters = aggregate_by_account(
            existing_df.unionByName(deltas_df, allowMissingColumns=True), merge_exprs
        )
        self.table.upsert(_with_derived_features(counters), tag)


def _with_derived_features(counters: DataFrame) -> DataFrame:
    """Add the basic features that are derived from the counters."""
    mean_exprs = (
        or_zero(f"try_divide({direction}_twd, {direction}_valued)")
        for direction in ("sent", "received")
    )
    derived_exprs = {
        "total_sent_twd": "sent_twd",
        "total_received_twd": "received_twd",
        "avg_txn_amount": f"({' + '.join(mean_exprs)}) / 2",
        "in_out_ratio": or_zero(
            value_if(HAS_BOTH_DIRECTIONS, ratio("sent_twd", "received_twd"))
        ),
    }
    return extend(counters, derived_exprs)


def _distinct(legs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return legs.select(*columns).dropna().distinct()


def _insert_missing_members(table: Table, members: DataFrame, tag: str) -> DataFrame:
    """Append the members missing from the table and return them, even if a previous attempt appended them."""
    table.append(
        members.join(table.read_matching(members), members.columns, "left_anti"), tag
    )
    return table.read_tagged(tag)


def _compute_counter_deltas(
    legs: DataFrame, new_partners: DataFrame, affected_days: DataFrame
) -> DataFrame:
    """Compute the increments that `legs` contribute to each account's counters.

    `affected_days` has one row per direction for each day that gained a direction, so two rows mean that
    the day has just become a pass-through day.
    """
    degree_exprs = {
        "in_degree": "count_if(NOT is_sent)",
        "out_degree": "count_if(is_sent)",
    }
    direction_counts = aggregate(
        affected_days, ["acct", "txn_date"], {"directions": "count(*)"}
    )
    return join_features(
        aggregate_by_account(legs, FLOWS | NON_NULL_AMOUNT_COUNTS),
        aggregate_by_account(new_partners, degree_exprs),
        aggregate_by_account(
            direction_counts, {"pass_through_day_count": "count_if(directions = 2)"}
        ),
    ).fillna(0)


# Maps each running total to the `aggregate_account_days` column that it accumulates.
_RUNNING_TOTALS = {
    "total_sent_so_far": "sent_twd",
    "total_received_so_far": "received_twd",
    "sent_count_so_far": "sent_valued",
    "received_count_so_far": "received_valued",
}
_LAG_COLUMN = "daily_sent_sum_lag1"
_ACCOUNT_DAY_KEY = ["acct", "txn_date"]
# Every account has an empty sentinel row on this day, which carries its totals forward to future days.
_MAX_DAY = 2**31 - 1


def _with_running_totals(days: DataFrame) -> DataFrame:
    """Add running totals and the lag to each account's days, starting from its earliest non-null `opening`.

    Each day's new `opening` holds the totals before that day and its lag, so a later merge can resume from it.
    """
    window_spec = "PARTITION BY acct ORDER BY txn_date"
    start_expr = {
        "start": f"min_by(opening, {value_if('opening IS NOT NULL', 'txn_date')}) OVER (PARTITION BY acct)"
    }

    def build_total_exprs(frame_end: str) -> dict[str, str]:
        over_clause = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )
        return {
            name: f"{or_zero(f'start.{name}')} + {or_zero(f'sum({daily_column}) {over_clause}')}"
            for name, daily_column in _RUNNING_TOTALS.items()
        }

    lag_expr = {
        _LAG_COLUMN: f"coalesce(lag(sent_twd) OVER ({window_spec}), start.{_LAG_COLUMN}, 0)"
    }
    opening = struct(*named(build_total_exprs("1 PRECEDING") | lag_expr))
    return (
        extend(extend(days, start_expr), build_total_exprs("CURRENT ROW") | lag_expr)
        .withColumn("opening", opening)
        .drop("start")
    )


class DailyTotalsTable(IncrementalTable):
    """Running totals per account and active day.

    A late-arriving transfer makes all later days of its accounts stale. Those days are restated from the daily
    sums stored alongside the totals, without reading the ledger or any day before the delivery's earliest day.
    """

    def __init__(self, spark: SparkSession, path: str, rates: Rates = None):
        super().__init__(spark, path, _ACCOUNT_DAY_KEY, rates, day="txn_date")

    def read(self) -> DataFrame:
        """Return the table, with each row's change type in `merge_action`."""
        return (
            self.table.read()
            .filter(f"txn_date < {_MAX_DAY}")
            .select(*_ACCOUNT_DAY_KEY, *_RUNNING_TOTALS, _LAG_COLUMN, "merge_action")
        )

    def changes(self) -> DataFrame:
        """Return the rows that merges have inserted or restated."""
        return self.read().filter(col("merge_action") != _UNCHANGED)

    def _days(self, legs: DataFrame) -> DataFrame:
        with_sentinel_sql = f"inline(array(struct(txn_date, txn_amt_twd), struct({_MAX_DAY} AS txn_date, NULL AS txn_amt_twd)))"
        days = aggregate_account_days(
            legs.selectExpr("acct", "is_sent", with_sentinel_sql)
        )
        null_opening = when(
            lit(False), struct(*named(_RUNNING_TOTALS | {_LAG_COLUMN: "sent_twd"}))
        )
        return days.select(
            *_ACCOUNT_DAY_KEY, *_RUNNING_TOTALS.values(), null_opening.alias("opening")
        )

    def _build(self, legs: DataFrame) -> None:
        self.table.replace(
            _with_running_totals(self._days(legs)).withColumn(
                "merge_action", lit(_UNCHANGED)
            ),
            _INITIAL,
        )

    def _add(self, legs: DataFrame, tag: str) -> None:
        deltas = save(self._days(legs))
        (first_day,) = deltas.rows.selectExpr(
            f"coalesce(min(txn_date), {_MAX_DAY})"
        ).first()
        affected_accounts = deltas.rows.filter(f"txn_date = {_MAX_DAY}").select("acct")
        date_filter = col("txn_date") >= first_day
        existing_df = self.table.read(
            lambda df: df.filter(date_filter).join(
                affected_accounts, "acct", "left_semi"
            )
        )
        merge_exprs = {
            **{name: f"sum({name})" for name in _RUNNING_TOTALS.values()},
            "opening": "any_value(opening, true)",
            "has_news": "bool_or(merge_action IS NULL)",
            "was_in_ledger": "bool_or(merge_action <> 'inserted')",
        }
        combined_df = existing_df.unionByName(
            deltas.rows, allowMissingColumns=True
        ).repartition("acct")
        status_exprs = {
            "merge_action": "IF(was_in_ledger, 'restated', 'inserted')",
            "is_stale": "bool_or(has_news) OVER (PARTITION BY acct ORDER BY txn_date)",
        }
        updates_df = extend(
            _with_running_totals(aggregate(combined_df, _ACCOUNT_DAY_KEY, merge_exprs)),
            status_exprs,
        ).filter("is_stale")
        self.table.upsert(updates_df.drop("has_news", "was_in_ledger", "is_stale"), tag)
        deltas.discard()
