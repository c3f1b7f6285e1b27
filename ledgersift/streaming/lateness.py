"""Audit published account-days made stale by late-arriving feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgersift.functions.formulas import aggregate, extend, named
from ledgersift.operators.legs import explode_account_legs
from ledgersift.sources.scratch import advance, save
from ledgersift.sources.tables import Table
from ledgersift.streaming.feed import first_deliveries
from ledgersift.streaming.runtime import StreamJob

_ACCOUNT_DAY_KEY = ["acct", "txn_date"]


def _audit_stale_days(days: DataFrame, late_counts_df: DataFrame) -> DataFrame:
    """Return one audit row per load date and previously published account-day that it makes stale.

    `late_counts_df` must cover all late messages for the accounts and load dates being audited.
    In `days`, rows from the ledger have a null `load_date`.
    """
    publication_aggs = {
        "in_ledger": "bool_or(load_date IS NULL)",
        "published_on": "min(load_date)",
    }
    published_df = aggregate(days, _ACCOUNT_DAY_KEY, publication_aggs)
    daily_counts_df = aggregate(
        late_counts_df, [*_ACCOUNT_DAY_KEY, "load_date"], {"messages": "sum(messages)"}
    )
    late_by_load_df = aggregate(
        daily_counts_df,
        ["acct", "load_date"],
        {"late": "collect_list(struct(txn_date AS day, messages))"},
    )
    candidates_df = late_by_load_df.join(published_df, "acct").filter(
        "in_ledger OR published_on < load_date"
    )

    def build_message_count_expr(condition: str) -> str:
        return f"aggregate(late, 0L, (total, entry) -> total + IF({condition}, entry.messages, 0))"

    audit_exprs = {
        "late_messages": build_message_count_expr("entry.day <= txn_date"),
        "same_day_messages": build_message_count_expr("entry.day = txn_date"),
        "earliest_late_day": "array_min(late.day)",
    }
    return candidates_df.select(
        "load_date", *_ACCOUNT_DAY_KEY, *named(audit_exprs)
    ).filter("earliest_late_day <= txn_date")


def late_transfer_audit(
    feed: DataFrame, transactions: DataFrame, output_path: str
) -> StreamJob:
    """Build a streaming job that reports, per load date, the published account-days affected by late messages.

    A message is late if its transaction date is before its load date. Daily features are cumulative, so a
    late message makes that date and all later dates stale for both the sender and the receiver. Messages
    are stored as counts per account, transaction date and load date, so even a high-volume account's state
    is bounded by the number of date pairs.

    A micro-batch only affects the audit for its own accounts, from its load dates onward, and its changes
    are always additive. It reads the late messages for those load dates, and the published account-days
    from the earliest transaction date among those messages onward.
    """
    spark = feed.sparkSession
    days_table = Table(spark, f"{output_path}/days", day="txn_date")
    late_table = Table(spark, f"{output_path}/late", day="load_date")
    days_table.append(
        extend(
            explode_account_legs(transactions).select(_ACCOUNT_DAY_KEY).distinct(),
            {"load_date": "int(NULL)"},
        ),
        "ledger",
    )
    audit_table = Table(spark, f"{output_path}/table", ["load_date", *_ACCOUNT_DAY_KEY])

    def read_affected_rows(table: Table, changes_df: DataFrame) -> DataFrame:
        """Read `table` for the accounts in `changes_df`, from the earliest `table.day` value in `changes_df` onward."""
        date_filter = col(table.day) >= lit(changes_df.agg(F.min(table.day)).first()[0])
        return table.read(
            lambda df: df.filter(date_filter).join(
                changes_df.select("acct").distinct(), "acct", "left_semi"
            )
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        legs_df = explode_account_legs(batch_df).filter(
            "is_sent OR NOT acct <=> counterparty"
        )
        batch_counts = save(
            aggregate(
                legs_df, [*_ACCOUNT_DAY_KEY, "load_date"], {"messages": "count(*)"}
            )
        )
        days_table.append(batch_counts.rows.drop("messages"), tag)
        late_table.append(batch_counts.rows.filter("txn_date < load_date"), tag)
        affected_late_counts = advance(
            batch_counts, read_affected_rows(late_table, batch_counts.rows)
        )
        audit_table.upsert(
            _audit_stale_days(
                read_affected_rows(days_table, affected_late_counts.rows),
                affected_late_counts.rows,
            ),
            tag,
        )
        affected_late_counts.discard()

    deduplicated_df = first_deliveries(
        feed.select("msg_id", "load_date", "from_acct", "to_acct", "txn_date")
    )
    return StreamJob(deduplicated_df, output_path, process_batch, audit_table.read)
