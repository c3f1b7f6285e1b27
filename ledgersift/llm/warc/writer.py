"""Write pages as WARC archives."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.warc.framing import build_chunked_response, format_record
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.folders import Folder
from ledgersift.sources.scratch import save

PLACEHOLDER_URL = "about:invalid"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URL_CHARS = re.compile(r"[\s\x00-\x1f\x7f<>]")
_PAGE_BATCH_SIZE = 256


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _gzip_compress(data: bytes) -> bytes:
    compressor = zlib.compressobj(level=1, wbits=31)
    return compressor.compress(data) + compressor.flush()


@dataclass(frozen=True)
class _RecordSerializer:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def records(self, page: dict) -> Iterator[bytes]:
        """Yield a page's WARC records: either a revisit, or a response followed by any continuations."""
        page_key, original_key = (
            tuple(page[name].values()) for name in ("identity", "original")
        )
        record_id = _record_id(self.date, page["digest"], page_key)
        url = (
            PLACEHOLDER_URL
            if page["url"] is None
            else page["url"].decode(errors="replace")
        )
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": _INVALID_URL_CHARS.sub(lambda m: quote(m[0]), url),
        }
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **common_fields,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Page-ID": page["identity"]["page_id"],
        }
        if page_key != original_key:
            original_id = _record_id(self.date, page["digest"], original_key)
            revisit_fields = {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original_id,
            }
            yield format_record(fields | revisit_fields, b"")
            return
        block = build_chunked_response(page["payload"], self.chunk_bytes)
        offsets = range(0, len(block), self.segment_bytes)
        fields["Content-Type"] = "application/http; msgtype=response"
        for segment_number, offset in enumerate(offsets, 1):
            if segment_number > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _record_id(record_id, segment_number),
                    **common_fields,
                }
                fields["WARC-Segment-Origin-ID"] = record_id
                fields["WARC-Segment-Total-Length"] = (
                    len(block) if segment_number == len(offsets) else None
                )
            fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
            yield format_record(fields, block[offset : offset + self.segment_bytes])

    def line(self, page: dict) -> bytes:
        """Serialize a page's records as one gzip member each, omitting the final zero byte.

        Spark's text sink provides the commit protocol on any file system, but appends a separator to
        each row. Using a zero byte as the separator restores the omitted byte. A gzip member ends in a
        zero byte unless it holds 16 MiB or more, in which case an empty member is appended.
        """
        members = b"".join(map(_gzip_compress, self.records(page)))
        return (members + _gzip_compress(b"") if members[-1] else members)[:-1]


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 100,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    captured_at: datetime | None = None,
) -> None:
    """Write each row of (`page_id`, `url`, `html`) to `.warc.gz` files in the new directory `path`.

    The payload is the UTF-8 HTML (empty if null), transfer-encoded in chunks of `chunk_bytes`. Blocks longer
    than `segment_bytes` are split into continuation records. Identical payloads of at least `revisit_bytes`
    are deduplicated: the page with the smallest ID is written as a response and the rest as revisits of it.
    Null IDs sort last, ties are broken by URL hash, and duplicate rows produce duplicate records. Whitespace
    in URLs is percent-encoded. Each task writes one file, and task retries leave no duplicate files.
    Other columns are ignored regardless of name, and empty input produces a directory without records.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("Segments and chunks must hold at least one byte.")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    serializer = _RecordSerializer(date, segment_bytes, chunk_bytes)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                page_batch = batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()
                yield pa.record_batch(
                    {"line": [serializer.line(page) for page in page_batch]}
                )

    hashed_pages = pages.selectExpr(
        "struct(page_id IS NULL AS is_last, bigint(page_id) AS page_id, xxhash64(url) AS place) AS identity",
        "binary(string(url)) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr("*", "sha2(payload, 256) AS digest")
    dedup_candidates = hashed_pages.filter(f"length(payload) >= {revisit_bytes}")
    digest_groups = aggregate(
        dedup_candidates, ["digest"], {"first": "min(identity)", "copies": "count(*)"}
    )
    originals = save(digest_groups.filter("copies > 1").drop("copies"))
    with_originals = lookup_join(
        hashed_pages, originals.rows, ["digest"], "left", originals.count
    ).selectExpr(
        "identity", "url", "payload", "digest", "coalesce(first, identity) AS original"
    )
    serialized = with_originals.mapInArrow(
        serialize_partition, "line binary"
    ).selectExpr("string(line)")
    serialized.write.text(path, compression="none", lineSep="\0")
    originals.discard()
    Folder(pages.sparkSession, path).change_suffix(".txt", ".warc.gz")
