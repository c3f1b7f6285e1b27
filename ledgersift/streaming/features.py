"""Streaming account features and monitors. Every row in the transfer stream is counted."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import aggregate, extend, aggregate_by_account
from ledgersift.operators import forwarding
from ledgersift.operators.legs import FLOWS, SUMMED_FLOWS, explode_account_legs
from ledgersift.operators.normalize import Rates, prepare
from ledgersift.sources.tables import Table
from ledgersift.streaming.runtime import (
    StreamJob,
    create_table_sink_job,
    deduplicate_within_batches,
)


def account_totals(transfers: DataFrame, output: str, rates: Rates = None) -> StreamJob:
    """Build a job that maintains lifetime totals and exact in- and out-degrees per account.

    Degrees are counted from a deduplicated stream of counterparties, so the state for a hot key is
    distributed across all tasks and never collected into a single set.
    """
    legs_df = explode_account_legs(prepare(transfers, rates))
    counterparties_df = deduplicate_within_batches(
        legs_df.select("acct", "is_sent", "counterparty").dropna()
    ).dropDuplicates()
    events_df = legs_df.select(
        "acct", "is_sent", "txn_date", "txn_amt_twd"
    ).unionByName(
        counterparties_df.selectExpr("acct", "is_sent AS is_new_recipient"),
        allowMissingColumns=True,
    )
    account_aggs = {
        "sent_count": FLOWS["sent_count"],
        "received_count": FLOWS["received_count"],
        "total_sent_twd": FLOWS["sent_twd"],
        "total_received_twd": FLOWS["received_twd"],
        "in_degree": "count_if(NOT is_new_recipient)",
        "out_degree": "count_if(is_new_recipient)",
        "first_day": "min(txn_date)",
        "last_day": "max(txn_date)",
    }
    return create_table_sink_job(
        aggregate_by_account(events_df, account_aggs), output, key=["acct"]
    )


def pass_through_days(
    transfers: DataFrame, output: str, rates: Rates = None
) -> StreamJob:
    """Build a job that tracks account-days with both a receipt and a send. A late row updates its day."""
    account_days_df = forwarding.pass_through_days(
        explode_account_legs(prepare(transfers, rates))
    )
    return create_table_sink_job(account_days_df, output, key=["acct", "txn_date"])


def fast_forwards(transfers: DataFrame, output: str) -> StreamJob:
    """Build a job that tracks same-day forwarding per account-day, even if a receipt arrives after its send.

    The job does not use the state store. Each micro-batch appends its per-second counts to a table,
    and the affected account-days are recomputed from the stored counts.
    """
    day_key = ["acct", "txn_date"]
    timestamp_key = [*day_key, "txn_timestamp"]
    count_cols = ("sent_count", "received_count")
    per_second_table = Table(
        transfers.sparkSession, f"{output}/seconds", day="txn_date"
    )
    table = Table(transfers.sparkSession, f"{output}/table", day_key)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        per_second_table.append(
            aggregate(
                batch_df, timestamp_key, {name: FLOWS[name] for name in count_cols}
            ),
            tag,
        )
        affected_df = per_second_table.read_matching(
            per_second_table.read_tagged(tag).select(day_key)
        )
        counts_df = aggregate(
            affected_df,
            timestamp_key,
            {name: SUMMED_FLOWS[name] for name in count_cols},
        )
        table.upsert(forwarding.fast_forwards_by_day(counts_df), tag)

    return StreamJob(
        explode_account_legs(prepare(transfers)).select(*timestamp_key, "is_sent"),
        output,
        process_batch,
        table.read,
    )


def new_currency_use(transfers: DataFrame, output: str) -> StreamJob:
    """Build a job that tracks the first use of each currency by accounts that previously used another.

    The state store holds the first use of every currency, and each micro-batch upserts those that change.
    Ranking happens at read time, so a late row can retract a result without looking up the other rows.
    """
    legs_df = explode_account_legs(prepare(transfers)).dropna(subset=["currency_type"])
    currency_key = ["acct", "currency_type"]
    job = create_table_sink_job(
        aggregate(legs_df, currency_key, {"first_time": "min(txn_timestamp)"}),
        output,
        currency_key,
    )
    rank_exprs = {
        "prior_currency_count": "rank() OVER (PARTITION BY acct ORDER BY first_time) - 1L"
    }
    return replace(
        job,
        result=lambda: extend(job.result(), rank_exprs).filter(
            "prior_currency_count > 0"
        ),
    )
