"""Streaming burst detection: sessionize each account's transfers into runs with gaps under an hour.

Spark's session windows would require a watermark and would sort all rows of a hot key in one task.
Instead, each micro-batch is pre-aggregated by hour and merged with the stored runs. Single-transfer
runs are stored too, since a later transfer can extend them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.fields import SECONDS_PER_DAY
from ledgersift.functions.formulas import extend, named, value_if
from ledgersift.operators.legs import FLOWS, explode_account_legs
from ledgersift.operators.normalize import Rates, prepare
from ledgersift.operators.timing import (
    BURST_SECONDS,
    merge_adjacent_runs,
    aggregate_hourly_runs,
)
from ledgersift.sources.scratch import save
from ledgersift.sources.tables import Table
from ledgersift.streaming.runtime import StreamJob

# Runs are partitioned by start day. The few that last over a day share a sentinel partition instead.
_LONG_RUN_PARTITION = 2**31 - 1
_START_DAY = f"int(floor(start_time / {SECONDS_PER_DAY}))"
_PARTITION_EXPR = f"IF(end_time + {BURST_SECONDS} - start_time > {SECONDS_PER_DAY}, {_LONG_RUN_PARTITION}, {_START_DAY})"


def _read_adjacent_runs(table: Table, new_runs_df: DataFrame) -> DataFrame:
    """Read the stored runs of the batch's accounts that are long or start within a day of a new run."""
    partitions_expr = f"explode(array_append(sequence({_START_DAY} - 1, {_START_DAY} + 1), {_LONG_RUN_PARTITION})) AS folder"
    return (
        table.read_matching(new_runs_df.selectExpr("acct", partitions_expr))
        .dropna(subset=list(FLOWS))
        .drop("folder")
    )


def _build_run_upserts(runs_df: DataFrame) -> DataFrame:
    """Return the merged runs that contain new data, plus a tombstone (null flows) for each stored run they absorb."""
    lineage_aggs = {
        "is_new": "bool_or(is_new)",
        "old_starts": f"collect_list({value_if('NOT is_new', 'start_time')})",
    }
    changed_df = merge_adjacent_runs(runs_df, lineage_aggs).filter("is_new")
    keyed_df = extend(
        changed_df, {"key_time": "explode(array_union(array(start_time), old_starts))"}
    )
    flow_exprs = {name: value_if("key_time = start_time", name) for name in FLOWS}
    return keyed_df.select(
        "acct", *named({"start_time": "key_time"}), "end_time", *named(flow_exprs)
    )


def burst_sessions(transfers: DataFrame, output: str, rates: Rates = None) -> StreamJob:
    """Build a job that tracks runs of two or more transfers. A late row can merge two runs."""
    table = Table(
        transfers.sparkSession, f"{output}/table", ["acct", "start_time"], day="folder"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_runs = save(aggregate_hourly_runs(batch_df))
        runs_df = extend(new_runs.rows, {"is_new": "true"})
        if table.exists():
            runs_df = runs_df.unionByName(
                extend(_read_adjacent_runs(table, new_runs.rows), {"is_new": "false"})
            )
        table.upsert(
            extend(_build_run_upserts(runs_df), {"folder": _PARTITION_EXPR}), tag
        )
        new_runs.discard()

    legs_df = explode_account_legs(prepare(transfers, rates)).select(
        "acct", "is_sent", "txn_timestamp", "txn_amt_twd"
    )
    return StreamJob(
        legs_df,
        output,
        process_batch,
        lambda: table.read().filter("sent_count + received_count >= 2").drop("folder"),
    )
