"""Exactly-once writes from a streaming DataFrame to an output table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgersift import settings
from ledgersift.sources.tables import Table

# A streaming query captures these settings at startup.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of `changes` and the function that writes each micro-batch under a tag.

    Progress and state are checkpointed under `output`, so a job recreated with the same folder
    resumes where it stopped. A replayed batch has the same tag and is written only once.
    """

    changes: DataFrame
    output: str
    store: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query. By default, each micro-batch starts as soon as the previous one finishes."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
        )
        with settings.with_default_conf(self.changes.sparkSession, _STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def create_table_sink_job(
    changes_df: DataFrame, output: str, key: Sequence[str] = ()
) -> StreamJob:
    """Build a job that upserts the changes into `<output>/table`, or appends them if there is no key."""
    table = Table(changes_df.sparkSession, f"{output}/table", key)
    return StreamJob(
        changes_df,
        output,
        lambda batch_df, tag: write_batch_idempotently(table, batch_df, tag),
        table.read,
    )


def write_batch_idempotently(table: Table, batch_df: DataFrame, tag: str) -> None:
    """Write a micro-batch of a stateful stream, unless a previous attempt already committed it."""
    if table.has(tag):
        # A replayed batch must still be executed, because Spark saves the state as its rows are produced.
        batch_df.write.format("noop").mode("append").save()
    elif table.key:
        table.upsert(batch_df, tag)
    else:
        table.append(batch_df, tag)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, as a map-side step before `dropDuplicates`.

    Streaming `dropDuplicates` shuffles without partial aggregation, so a heavily duplicated row would skew one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
