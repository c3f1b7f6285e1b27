"""Hot key detection and skew mitigation for keys that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from ledgersift import settings
from ledgersift.functions.formulas import quoted

SALT_COLUMN = "_salt"

_BUCKETS_PER_SHARE = 64
_SPLITS_PER_SHARE = 4
# A bucket this many times the mean size indicates a hot key rather than many small keys.
_SKEW_FACTOR = 4

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def _bucket_expr(keys: Sequence[str], bucket_count: int) -> str:
    return f"int(pmod(xxhash64({', '.join(map(quoted, keys))}), {bucket_count}))"


class HotKeyLayout(Enum):
    """Partition layout of stored rows that have already been split into non-hot and hot keys."""

    BUCKETED = "ordinary keys only, each within one partition"
    SPREAD = "hot keys only, over any number of partitions"


class KeyHistogram:
    """Hash buckets used to measure key skew. At most `shares` buckets can be hot.

    The bucket count is derived from the session's shuffle partitions. Pass `bucket_count` when the
    counts must be merged with earlier ones.
    """

    def __init__(self, spark: SparkSession, bucket_count: int | None = None):
        self._spark = spark
        self.bucket_count = (
            bucket_count or 2 * settings.shuffle_partitions(spark) * _BUCKETS_PER_SHARE
        )
        self.shares = self.bucket_count // _BUCKETS_PER_SHARE

    def bucket(self, keys: Sequence[str]) -> str:
        return _bucket_expr(keys, self.bucket_count)

    def hot_keys(
        self, keys: Sequence[str], top_bucket_sizes: Mapping[int, int], total: int
    ) -> HotKeys:
        """Identify hot buckets from the row counts of the largest buckets and the total row count."""
        skew_threshold = max(
            settings.task_rows(self._spark), _SKEW_FACTOR * total // self.bucket_count
        )
        hot_threshold = settings.hot_key_rows(
            self._spark, min(total // self.shares, skew_threshold)
        )
        salt_counts = {
            bucket: min(math.ceil(size / hot_threshold), self.shares)
            * _SPLITS_PER_SHARE
            for bucket, size in top_bucket_sizes.items()
            if size > hot_threshold
        }
        return HotKeys(keys, self.bucket_count, salt_counts, total=total)


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets of a key that hold more than half the rows one task should process.

    Counting buckets instead of keys needs almost no shuffle. The bucket count depends on the shuffle
    partitions rather than the data, so the counts are safe to collect at any data size. The few
    non-hot keys that share a hot key's bucket are also treated as hot, which is harmless.
    `pieces` maps each hot bucket to its number of salt values.
    `total` is the row count across all keys, or 0 if it was not measured.
    """

    keys: Sequence[str]
    bucket_count: int
    pieces: Mapping[int, int]
    total: int = field(default=0, compare=False)

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting `rows` per bucket in one pass over the key columns."""
        histogram = KeyHistogram(rows.sparkSession)
        bucket_sizes_df = (
            rows.selectExpr(f"{histogram.bucket(keys)} AS bucket")
            .rollup("bucket")
            .count()
        )
        top_bucket_sizes = dict(
            bucket_sizes_df.orderBy(desc("count"), "bucket").take(histogram.shares + 1)
        )
        total = top_bucket_sizes.pop(None, 0)
        return histogram.hot_keys(keys, top_bucket_sizes, total)

    @classmethod
    def assumed(cls, keys: Sequence[str], salt_count: int) -> HotKeys:
        """Treat every key as hot, for inputs whose skew cannot be measured in advance."""
        return cls(keys, 1, {0: salt_count})

    @property
    def is_hot(self) -> Column:
        if not self.pieces:
            return lit(False)
        return expr(_bucket_expr(self.keys, self.bucket_count)).isin(list(self.pieces))

    @property
    def join_keys(self) -> list[str]:
        """Columns for joining salted rows to a replicated lookup table."""
        return [*self.keys, SALT_COLUMN] if self.pieces else list(self.keys)

    def _piece_count(self) -> str:
        map_entries = ", ".join(
            f"{bucket}, {salt_count}" for bucket, salt_count in self.pieces.items()
        )
        return f"coalesce(try_element_at(map({map_entries}), {_bucket_expr(self.keys, self.bucket_count)}), 1)"

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt values."""
        if not self.pieces:
            return rows
        return rows.withColumn(
            SALT_COLUMN,
            expr(f"int(pmod({row_hash_expr(rows)}, {self._piece_count()}))"),
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        if not self.pieces:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, expr(f"explode(sequence(0, {self._piece_count()} - 1))")
        )


def row_hash_expr(rows: DataFrame) -> str:
    """Return a SQL hash expression that distributes rows evenly, including duplicates from different partitions.

    Unlike a random number, it does not depend on row order, so it is deterministic across task retries.
    """
    return f"xxhash64(spark_partition_id(), {', '.join(map(quoted, rows.columns))})"


def transform_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
    hot: HotKeys | HotKeyLayout | None = None,
) -> DataFrame:
    """Apply a chain of aggregations and windows that all include `keys`, with minimal shuffling.

    Non-hot keys are repartitioned once on `keys`, so the chain needs no further exchange. Hot keys
    skip that shuffle and rely on the chain's finer groupings, each partially aggregated before its
    exchange, so `transform` must start with groups of bounded size. If it does not, pass an
    equivalent that does as `hot_transform`. Pass `hot` if the hot keys or layout are already known;
    rows that are bucketed by `keys` are not shuffled at all.

    All sorts in the chain buffer a task's rows at the same time, so the task count is based on the
    row count rather than the session's shuffle partitions or the compressed shuffle size.
    """
    hot_transform = hot_transform or transform
    if isinstance(hot, HotKeyLayout):
        return transform(rows) if hot is HotKeyLayout.BUCKETED else hot_transform(rows)
    hot = hot or HotKeys.measure(rows, keys)
    non_hot_df = rows.filter(~hot.is_hot)
    num_partitions = settings.task_count(rows.sparkSession, hot.total)
    non_hot_result_df = transform(
        non_hot_df.repartition(num_partitions, *keys)
        if num_partitions > 1
        else non_hot_df.repartition(*keys)
    )
    if not hot.pieces:
        return non_hot_result_df
    return non_hot_result_df.unionByName(hot_transform(rows.filter(hot.is_hot)))
