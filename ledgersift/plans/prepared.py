"""Validate a ledger, convert its currencies and explode it into legs once, for reuse across feature tables.

Stored legs are bucketed by account. Every aggregation, window and join in the basic, daily and full tables
is keyed by account, so a regular account is processed in a single task with no shuffle. Hubs (hot keys)
would skew their buckets, so their legs are stored separately and use plans that partition by account and day.

New transfers are appended as a new segment folder with the same bucketing, so each transfer is shuffled only
once, however often the tables are rebuilt.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift import settings
from ledgersift.functions.formulas import extend
from ledgersift.operators.assembly import union_all
from ledgersift.operators.bounds import filter_as_of
from ledgersift.operators.legs import DIRECTION, explode_account_legs
from ledgersift.operators.normalize import (
    Rates,
    with_event_timestamp,
    prepare,
    with_flags,
)
from ledgersift.operators.validation import LedgerProfile, validate_ledger
from ledgersift.scaling.hot_keys import KeyHistogram, HotKeys, HotKeyLayout
from ledgersift.sources.buckets import (
    MAX_BUCKETS,
    read_buckets,
    read_hot_rows,
    write_buckets,
)
from ledgersift.sources.folders import Folder
from ledgersift.sources.scratch import ScratchFolder

_METADATA_FILE = "_ledger.json"
_MIN_LEGS_PER_BUCKET = 20_000
# The remaining leg columns are cheap to derive from these on read.
_STORED_COLUMNS = (
    "acct",
    "counterparty",
    "is_sent",
    "txn_date",
    "txn_time_seconds",
    "txn_hour",
    "txn_amt_twd",
    "currency_type",
    "is_self_txn_enc",
    "channel_type",
)


@dataclass(frozen=True)
class LedgerPartition:
    """All `legs` for a subset of accounts, with their hot-key statistics or layout in `hubs`."""

    legs: DataFrame
    hubs: HotKeys | HotKeyLayout
    buckets: int | None = None

    def beside(self, alerts: DataFrame) -> DataFrame:
        """Co-partition the alerts with bucketed legs, so that joining them does not shuffle the features."""
        if not self.buckets:
            return alerts
        return (
            alerts.select("acct", "event_date")
            .distinct()
            .repartition(self.buckets, "acct")
        )

    def beside_tasks(self, alerts: DataFrame) -> DataFrame:
        """Like `beside`, for features from `transform_by_key`, which repartitions unbucketed legs based on row count."""
        num_tasks = (
            1
            if isinstance(self.hubs, HotKeyLayout)
            else settings.task_count(alerts.sparkSession, self.hubs.total)
        )
        return (replace(self, buckets=num_tasks) if num_tasks > 1 else self).beside(
            alerts
        )


class _Segment(NamedTuple):
    """A folder of legs, with its earliest day and the number of hubs known at write time."""

    name: str
    first_day: int
    hub_count: int


@dataclass(frozen=True)
class _LedgerMetadata:
    """Metadata needed to read or append to a stored ledger. Each commit writes a snapshot covering the whole ledger."""

    profile: LedgerProfile
    buckets: int
    schema: StructType
    segments: Sequence[_Segment]
    deliveries: Sequence[str]

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> _LedgerMetadata:
        committed = _list_committed_folders(spark, path)
        if not committed:
            raise FileNotFoundError(f"No ledger has been prepared at {path}")
        payload = json.loads(
            Folder(spark, f"{path}/{committed[-1]}").read_text(_METADATA_FILE)
        )
        profile = LedgerProfile.from_json(payload["profile"])
        schema = StructType.fromJson(payload["schema"])
        segments = [_Segment(*fields) for fields in payload["segments"]]
        return cls(profile, payload["buckets"], schema, segments, payload["deliveries"])

    def write_with(self, legs: DataFrame, first_day: int | None, path: str) -> None:
        """Write `legs` as a new segment, then commit it by writing the metadata. The profile must already include them."""
        spark = legs.sparkSession
        hubs = self.profile.hubs
        segments = list(self.segments)
        version = 1 + max(
            (int(name[:8]) for name in _list_committed_folders(spark, path)), default=0
        )
        name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        folder = Folder(spark, f"{path}/{name}")
        if first_day is not None:
            write_buckets(legs.to(self.schema), folder.path, hubs, self.buckets)
            segments.append(_Segment(name, first_day, len(hubs.pieces)))
        serialized = {
            "profile": self.profile.to_json(),
            "schema": self.schema.jsonValue(),
            "segments": segments,
        }
        folder.write_text(
            f"{_METADATA_FILE}.draft", json.dumps(vars(self) | serialized)
        )
        folder.move(f"{_METADATA_FILE}.draft", folder, _METADATA_FILE)


@dataclass(frozen=True)
class PreparedLedger:
    """A ledger's `profile`, its legs partitioned by account into `parts`, and the IDs of appended batches (`deliveries`).

    When the ledger is opened without a cutoff day, `folders` lists its segment folder names.
    """

    profile: LedgerProfile
    parts: Sequence[LedgerPartition]
    deliveries: Sequence[str] = ()
    folders: Sequence[str] = ()

    @classmethod
    def of(
        cls, transactions: DataFrame, rates: Rates = None, with_currencies: bool = True
    ) -> PreparedLedger:
        """Validate and profile the transfers in one pass. Each table built from the result rescans the source."""
        profile = validate_ledger(transactions, with_currencies)
        return cls(
            profile,
            [
                LedgerPartition(
                    explode_account_legs(prepare(transactions, rates)), profile.hubs
                )
            ],
        )

    def store(self, path: str, buckets: int | None = None) -> PreparedLedger:
        """Write the legs under `path` in one additional scan and return a ledger backed by the written files.

        The new version is visible to `open` only once committed. Earlier versions remain in their folders.
        The default is one bucket per shuffle partition, with fewer for a small ledger and more if a bucket
        would be too large to sort in memory. Storing a ledger again compacts its segments into one folder
        and rebuckets it for its current size.
        """
        legs = union_all(part.legs.select(*_STORED_COLUMNS) for part in self.parts)
        spark = legs.sparkSession
        leg_count = 2 * self.profile.transfer_count()
        target_buckets = min(
            1 + leg_count // _MIN_LEGS_PER_BUCKET, settings.shuffle_partitions(spark)
        )
        buckets = buckets or min(
            max(target_buckets, settings.task_count(spark, leg_count)), MAX_BUCKETS
        )
        metadata = _LedgerMetadata(
            self.profile, buckets, legs.schema.toNullable(), (), self.deliveries
        )
        metadata.write_with(legs, self.profile.bounds().first_day, path)
        return self.open(spark, path)

    @contextmanager
    def stored_in_scratch(self) -> Iterator[PreparedLedger]:
        """Yield a copy stored in a scratch folder that is deleted on exit, or this ledger if it is already stored."""
        if self.parts[0].buckets:
            yield self
            return
        folder = ScratchFolder(self.parts[0].legs.sparkSession)
        try:
            yield self.store(folder.path)
        finally:
            folder.discard()

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, until: int | None = None
    ) -> PreparedLedger:
        """Open the latest ledger committed under `path` by any application. Legs are read lazily.

        `until` sets an inclusive cutoff day. Segments that start after it are pruned without being listed or opened.
        """
        metadata = _LedgerMetadata.newest(spark, path)
        hubs = metadata.profile.hubs
        segments = [
            segment
            for segment in metadata.segments
            if until is None or segment.first_day <= until
        ]

        def get_read_args(selected_segments: Sequence[_Segment]) -> tuple:
            return (
                spark,
                path,
                [segment.name for segment in selected_segments],
                metadata.schema,
                "acct",
            )

        def filter_and_enrich(legs: DataFrame) -> DataFrame:
            return with_flags(
                with_event_timestamp(extend(filter_as_of(legs, until), DIRECTION))
            )

        regular_legs = read_buckets(*get_read_args(segments), metadata.buckets)
        hot_legs = read_hot_rows(*get_read_args(segments))
        # Legs written before an account became a hub are still in its bucket.
        if stale_segments := [
            segment for segment in segments if segment.hub_count < len(hubs.pieces)
        ]:
            bucketed_hot_legs = read_buckets(
                *get_read_args(stale_segments), metadata.buckets
            ).filter(hubs.is_hot)
            regular_legs = regular_legs.filter(~hubs.is_hot)
            hot_legs = (
                bucketed_hot_legs
                if hot_legs is None
                else hot_legs.unionByName(bucketed_hot_legs)
            )
        parts = [
            LedgerPartition(
                filter_and_enrich(regular_legs), HotKeyLayout.BUCKETED, metadata.buckets
            )
        ]
        if hot_legs is not None:
            parts.append(
                LedgerPartition(filter_and_enrich(hot_legs), HotKeyLayout.SPREAD)
            )
        if until is None:
            return cls(
                metadata.profile,
                parts,
                metadata.deliveries,
                [segment.name for segment in segments],
            )
        return cls(metadata.profile.up_to(until), parts)


def add_delivery(
    transactions: DataFrame, path: str, delivery_id: str, rates: Rates = None
) -> None:
    """Append a batch of transfers, from any dates, to the ledger under `path`. Idempotent per `delivery_id`.

    The batch is scanned twice, to validate and to write it. Existing legs are not read, so they keep their
    original exchange rates. A failed or interrupted append leaves the ledger unchanged and is safe to retry.
    Only one writer at a time is supported, and readers keep the snapshot they opened.
    """
    metadata = _LedgerMetadata.newest(transactions.sparkSession, path)
    if delivery_id in metadata.deliveries:
        return
    histogram = KeyHistogram(
        transactions.sparkSession, metadata.profile.hubs.bucket_count
    )
    batch_profile = validate_ledger(transactions, census=histogram)
    updated_metadata = replace(
        metadata,
        profile=metadata.profile.merged(batch_profile, histogram),
        deliveries=[*metadata.deliveries, delivery_id],
    )
    updated_metadata.write_with(
        explode_account_legs(prepare(transactions, rates)),
        batch_profile.bounds().first_day,
        path,
    )


def read_folder_legs(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the stored leg columns from one of a ledger's `folders`. Folder names are never reused for other data."""
    metadata = _LedgerMetadata.newest(spark, path)
    read_args = (spark, path, [name], metadata.schema, "acct")
    leg_dfs = (read_buckets(*read_args, metadata.buckets), read_hot_rows(*read_args))
    return union_all(legs for legs in leg_dfs if legs is not None)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders under `path` that the latest ledger no longer references, for a retention job to expire."""
    referenced = {
        segment.name for segment in _LedgerMetadata.newest(spark, path).segments
    }
    return [
        f"{path}/{name}"
        for name in _list_committed_folders(spark, path)[:-1]
        if name not in referenced
    ]


def _list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    return Folder(spark, path).subfolders_with(_METADATA_FILE, "????????-????????")


def is_prepared(spark: SparkSession, path: str) -> bool:
    """Return whether a prepared ledger has been committed under `path`."""
    return bool(_list_committed_folders(spark, path))
