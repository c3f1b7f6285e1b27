"""Single-pass validation of every transfer, which also collects the statistics needed to plan the feature tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from ledgersift.functions import fields
from ledgersift.functions.formulas import aggregate, extend, value_if
from ledgersift.operators.bounds import LedgerBounds
from ledgersift.operators.normalize import (
    encode_channel,
    with_event_timestamp,
    parse_time_of_day,
)
from ledgersift.scaling.hot_keys import KeyHistogram, HotKeys

# Kinds of statistics row: transfers per day, transfers per currency, and legs per account hash bucket.
_DAY, _CURRENCY, _BUCKET = range(3)
_ACCOUNT_COLUMNS = ("from_acct", "to_acct")
_KEY_HAS_LINE_BREAK = " OR ".join(
    rf"contains({col}, '\n') OR contains({col}, '\r')" for col in _ACCOUNT_COLUMNS
)


@dataclass(frozen=True)
class LedgerProfile:
    """Ledger statistics: transfer counts per day, sorted currency codes (if requested) and hub accounts.

    `keys_break_lines` is true if any account key contains a line break, in which case the ledger's CSV
    tables are not splittable. `busiest` holds the leg counts of the largest account hash buckets, which
    are used to detect hubs as the ledger grows.
    """

    transfers_by_day: Mapping[int, int]
    currencies: list[str] | None
    hubs: HotKeys
    keys_break_lines: bool
    busiest: Mapping[int, int]

    def bounds(self, as_of: int | None = None) -> LedgerBounds:
        days = self.transfers_by_day
        return LedgerBounds(
            min(days, default=None), max(days, default=None) if as_of is None else as_of
        )

    def transfer_count(self, as_of: int | None = None) -> int:
        return sum(
            count
            for day, count in self.transfers_by_day.items()
            if as_of is None or day <= as_of
        )

    def up_to(self, last_day: int) -> LedgerProfile:
        """Return a copy without the days after `last_day`. Currencies and hubs still cover the whole ledger."""
        return replace(
            self,
            transfers_by_day={
                day: n for day, n in self.transfers_by_day.items() if day <= last_day
            },
        )

    def merged(self, other: LedgerProfile, census: KeyHistogram) -> LedgerProfile:
        """Merge with another profile computed with the same `census`. Existing hubs are retained.

        A bucket is omitted from a ledger's `busiest` only if it holds under 1 / `census.shares` of its legs.
        A hub is therefore detected by the time it holds twice that fraction of all legs, however slowly it grew.
        """
        day_counts = dict(
            Counter(self.transfers_by_day) + Counter(other.transfers_by_day)
        )
        top_buckets = dict(Counter(self.busiest) + Counter(other.busiest))
        codes = (
            None
            if None in (self.currencies, other.currencies)
            else sorted({*self.currencies, *other.currencies})
        )
        detected = census.hot_keys(
            self.hubs.keys, top_buckets, total=2 * sum(day_counts.values())
        )
        hot_keys = replace(detected, pieces={**self.hubs.pieces, **detected.pieces})
        return LedgerProfile(
            day_counts,
            codes,
            hot_keys,
            self.keys_break_lines or other.keys_break_lines,
            top_buckets,
        )

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: Mapping) -> LedgerProfile:
        def parse_int_keys(counts: Mapping[str, int]) -> dict[int, int]:
            return {int(key): count for key, count in counts.items()}

        raw_hubs = data["hubs"]
        hubs = HotKeys(
            raw_hubs["keys"],
            raw_hubs["bucket_count"],
            parse_int_keys(raw_hubs["pieces"]),
            raw_hubs.get("total", 0),
        )
        counts = {
            name: parse_int_keys(data[name]) for name in ("transfers_by_day", "busiest")
        }
        return cls(**{**data, **counts, "hubs": hubs})


def validate_ledger(
    transactions: DataFrame,
    with_currencies: bool = True,
    census: KeyHistogram | None = None,
) -> LedgerProfile:
    """Profile the ledger in a single scan, failing on any unparseable date, time or channel.

    Otherwise, invalid values would go undetected in tables that do not use those columns. The data shuffled
    and collected is bounded by the number of days, currencies and shuffle partitions, not of transfers.
    """
    census = census or KeyHistogram(transactions.sparkSession)
    parsed = encode_channel(with_event_timestamp(parse_time_of_day(transactions)))
    entries = [
        f"{_DAY}, txn_date, string(NULL), txn_timestamp + channel_type, {_KEY_HAS_LINE_BREAK}"
    ]
    for column in _ACCOUNT_COLUMNS:
        entries.append(
            f"{_BUCKET}, {value_if(f'{column} IS NOT NULL', census.bucket([column]))}, NULL, NULL, NULL"
        )
    if with_currencies:
        entries.append(f"{_CURRENCY}, NULL, string(currency_type), NULL, NULL")
    stacked = parsed.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (kind, number, code, fields, breaks)"
    )
    profile_aggs = {
        "size": "count(*)",
        "parsed_fields": "max(fields)",
        "breaks": "bool_or(breaks)",
    }
    counts = aggregate(stacked, ["kind", "number", "code"], profile_aggs)
    rank_expr = {"rank": "row_number() OVER (PARTITION BY kind ORDER BY size DESC)"}
    ranked = extend(counts.filter("number IS NOT NULL OR code IS NOT NULL"), rank_expr)
    rows = ranked.filter(f"kind <> {_BUCKET} OR rank <= {census.shares}").collect()
    day_counts, top_buckets = (
        {row.number: row.size for row in rows if row.kind == kind}
        for kind in (_DAY, _BUCKET)
    )
    codes = (
        sorted(row.code for row in rows if row.kind == _CURRENCY)
        if with_currencies
        else None
    )
    hot_keys = census.hot_keys(
        ["acct"], top_buckets, total=2 * sum(day_counts.values())
    )
    return LedgerProfile(
        day_counts, codes, hot_keys, any(row.breaks for row in rows), top_buckets
    )


def validate_alerts(alerts: DataFrame) -> None:
    """Fail if any alert's `event_date` is missing or unparseable."""
    alerts.selectExpr(fields.require_non_null("event_date")).write.format("noop").mode(
        "append"
    ).save()
