"""WARC reader. Corrupt records never fail the job or get dropped; they are flagged in the `problem` column."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from ledgersift.functions.formulas import aggregate, extend
from ledgersift.llm.warc.framing import extract_http_payload, parse_records
from ledgersift.llm.warc.streams import read_file_chunks, open_files
from ledgersift.llm.warc.writer import PLACEHOLDER_URL
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save

_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "stated_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_STRING_COLUMNS = ["archive", *_HEADER_FIELDS, "problem"]
_BATCH_BYTES = 1 << 22
_FIELD_BYTES = 512

_SEGMENT_ERROR_SQL = """CASE
    WHEN problem IS NOT NULL THEN problem
    WHEN record_type IS NULL THEN 'missing first segment'
    WHEN conflicting THEN 'conflicting segments'
    WHEN segment <> 1 OR rest IS NULL OR stated_length IS NULL
        OR NOT rest.segment <=> sequence(2L, size(rest) + 1L) THEN 'missing segment'
    WHEN stated_length <> length(block) + length(tail) THEN 'wrong total length'
END"""
_PAYLOAD_ERROR_SQL = """CASE
    WHEN problem IS NOT NULL THEN problem
    WHEN payload IS NULL THEN if(record_type = 'revisit', 'missing original', 'broken transfer framing')
    WHEN stated_digest RLIKE '(?i)^sha-?256:[0-9a-f]{64}$'
        AND lower(right(stated_digest, 64)) <> payload_digest THEN 'wrong digest'
END"""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives at `path` into one row per record, with its main headers and `block`.

    Files ending in `.warc` or `.gz` are streamed, so task memory scales with record size rather than
    archive size. Any other file is loaded into memory in full.
    """
    schema = pa.schema(
        [*((name, pa.string()) for name in _STRING_COLUMNS), ("block", pa.binary())]
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive, stream in open_files(batches):
            for fields, block, error in parse_records(stream):
                row = {
                    column: fields.get(name) for column, name in _HEADER_FIELDS.items()
                }
                rows.append(
                    row | {"archive": archive, "problem": error, "block": block}
                )
                buffered_bytes += len(block or b"") + _FIELD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = ", ".join([*(f"{name} string" for name in _STRING_COLUMNS), "block binary"])
    cast_exprs = {
        name: f"try_cast({name} AS long)"
        for name in ("page_id", "segment", "total_length")
    }
    cleanup_exprs = {
        "record_type": "lower(record_type)",
        "url": f"nullif(btrim(url, '<>'), '{PLACEHOLDER_URL}')",
    }
    parsed = read_file_chunks(spark, path, (".warc", ".gz")).mapInArrow(
        parse_partition, ddl
    )
    return parsed.withColumns(
        {name: expr(sql) for name, sql in (cast_exprs | cleanup_exprs).items()}
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Append continuation records to their first segment, even when stored in different files.

    Continuations are grouped by origin ID and ordered by segment number. Duplicates are merged before
    the shuffle, so a group is never larger than the reassembled record. If a segment is missing,
    duplicates conflict, or the blocks do not add up to the declared total length, `problem` is set and
    `block` is null. Orphaned continuations produce one such row. Unsegmented records pass through
    without a shuffle. `records` is evaluated three times.
    """
    is_continuation = (
        "record_type <=> 'continuation' AND problem IS NULL AND origin_id IS NOT NULL"
    )
    is_first = "record_type <> 'continuation' AND segment IS NOT NULL"
    unsegmented = records.filter(
        f"NOT ({is_continuation}) AND ({is_first}) IS NOT TRUE"
    ).withColumn(
        "problem",
        expr(
            "coalesce(problem, if(record_type = 'continuation', 'missing first segment', NULL))"
        ),
    )
    dedup_aggs = {
        "block": "min(block)",
        "total_length": "max(total_length)",
        "conflicting": "min(xxhash64(block, total_length)) <> max(xxhash64(block, total_length))",
    }
    concat_aggs = {
        "rest": "sort_array(collect_list(struct(segment)))",
        "tail": "listagg(block) WITHIN GROUP (ORDER BY segment)",
        "stated_length": "max_by(total_length, segment)",
        "conflicting": "bool_or(conflicting)",
    }
    segments = aggregate(
        records.filter(is_continuation), ["origin_id", "segment"], dedup_aggs
    )
    continuations = aggregate(segments, ["origin_id"], concat_aggs).withColumnRenamed(
        "origin_id", "record_id"
    )
    first_segments = records.filter(is_first).groupBy(*records.columns).count()
    validated = first_segments.join(continuations, "record_id", "full").withColumn(
        "problem", expr(_SEGMENT_ERROR_SQL)
    )
    reassembled = validated.withColumn(
        "block", expr("if(problem IS NULL, concat(block, tail), NULL)")
    )
    with_duplicates = reassembled.selectExpr(
        "*", "explode(sequence(1, coalesce(count, 1)))"
    )
    return unsegmented.union(with_duplicates.select(*records.columns)).drop(
        "origin_id", "segment", "total_length"
    )


def _with_payload(responses: DataFrame) -> DataFrame:
    @arrow_udf("binary")
    def decode_transfer(blocks: pa.Array) -> pa.Array:
        return pa.array(
            (extract_http_payload(b.as_py()) if b.is_valid else None for b in blocks),
            pa.binary(),
        )

    decoded = responses.withColumn("payload", decode_transfer("block")).drop("block")
    return extend(decoded, {"payload_digest": "sha2(payload, 256)"})


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per response or revisit at `path`, with its full `payload`, plus one per corrupt record.

    Segments are reassembled and chunked encoding is removed. `payload_digest` is the SHA-256 of the
    payload as read, and is checked against the declared digest if that is a hex SHA-256. A revisit gets
    the payload of the response it references, and that response's page ID as `refers_to`. Other record
    types are dropped, duplicates are preserved, and a directory without records returns no rows.
    """
    records = save(read_records(spark, path)).rows
    is_revisit = "record_type <=> 'revisit' AND problem IS NULL"
    responses = reassemble_segments(records.filter(f"NOT ({is_revisit})")).filter(
        "record_type = 'response' OR problem IS NOT NULL"
    )
    revisits = records.filter(is_revisit).select(*responses.drop("block").columns)
    referenced_ids = save(revisits.selectExpr("refers_to_id AS record_id").distinct())
    referenced = lookup_join(
        responses,
        referenced_ids.rows,
        ["record_id"],
        "inner",
        referenced_ids.count,
        measure_on=records,
    )
    originals = _with_payload(
        referenced.filter("problem IS NULL").dropDuplicates(["record_id"])
    ).selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", "payload", "payload_digest"
    )
    resolved_revisits = lookup_join(revisits, originals, ["refers_to_id"], "left")
    captures = _with_payload(responses).unionByName(
        resolved_revisits, allowMissingColumns=True
    )
    columns = "page_id url date record_id record_type refers_to payload payload_digest archive".split()
    return captures.selectExpr(*columns, f"{_PAYLOAD_ERROR_SQL} AS problem")
