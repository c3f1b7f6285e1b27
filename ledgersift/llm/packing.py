"""Pack tokenized documents into fixed-length sequences with little padding."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from ledgersift import settings
from ledgersift.llm.numbering import add_group_row_number
from ledgersift.llm.packing_plan import Layout, plan_layouts
from ledgersift.llm.texts import iter_byte_chunks
from ledgersift.llm.tokens import TextEncoder
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save

_PARTITIONS_PER_TASK = 4
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_id: int, context_length: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into chunks of at most `context_length` tokens.

    `lot` is a hash used to order chunks of equal length. It depends only on the document id and the start
    position, unless the id is duplicated.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        eos_bytes = encoder.pack([eos_id])
        chunk_size = context_length * encoder.width
        for batch in batches:
            _, first_occurrences = np.unique(
                batch["doc_id"].fill_null(0).to_numpy(), return_index=True
            )
            duplicate_salt = batch["row"].to_numpy() + 1
            duplicate_salt[first_occurrences] = 0
            for row_offset, texts in iter_byte_chunks(batch["text"]):
                encoded = [encoder.encode(text) + eos_bytes for text in texts]
                splits = [
                    (i, pos, len(ids))
                    for i, ids in enumerate(encoded)
                    for pos in range(0, len(ids), chunk_size)
                ]
                doc_index, start_byte, doc_bytes = np.array(splits, np.int64).T
                columns = {
                    "doc_id": batch["doc_id"].take(row_offset + doc_index),
                    "repeat": duplicate_salt[row_offset + doc_index],
                    "start": start_byte // encoder.width,
                    "length": np.minimum(doc_bytes - start_byte, chunk_size)
                    // encoder.width,
                    "doc_tokens": doc_bytes // encoder.width,
                    "ids": [encoded[i][pos : pos + chunk_size] for i, pos, _ in splits],
                }
                yield pa.record_batch(columns)

    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "monotonically_increasing_id() AS row",
    )
    schema = (
        "doc_id long, repeat long, start long, length long, doc_tokens long, ids binary"
    )
    sort_key = xxhash64("doc_id", "start", "repeat")
    return (
        texts_df.mapInArrow(tokenize_batches, schema)
        .withColumn("lot", sort_key)
        .drop("repeat")
    )


def _build_placement_table(layouts: Sequence[Layout]) -> pa.Table:
    """Build a lookup table that maps each chunk length and rank range to its sequences and offsets."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for repeats, _, contents in layouts:
        offset = 0
        for length, count in contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * count,
                    sequence_id,
                    offset,
                    count,
                )
            )
            next_rank[length] += repeats * count
            offset += length * count
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def pack_chunks(
    chunks: DataFrame, context_length: int, max_depth: int = 4, num_buckets: int = 256
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to materialized chunks with a `length` and a random sort key `lot`.

    Only the length histogram is collected to the driver. The solver considers combinations of up to `max_depth`
    lengths, rounded up into `num_buckets` buckets; see `packing_plan`. Each chunk is placed by its rank among
    chunks of the same length, and frequent lengths are ranked across multiple tasks to avoid skew.
    """
    spark = chunks.sparkSession
    histogram = [0] * (context_length + 1)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    placements = _build_placement_table(plan_layouts(histogram, max_depth, num_buckets))
    rows_per_split = max(
        sum(histogram) / (_PARTITIONS_PER_TASK * settings.shuffle_partitions(spark)), 1
    )
    num_splits = from_json(
        lit(str([math.ceil(count / rows_per_split) for count in histogram])),
        "array<long>",
    )
    ranked_df = add_group_row_number(
        chunks, "length", "lot", num_splits[col("length").cast("int")], "rank"
    )
    plan_df = spark.createDataFrame(
        placements, ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    )
    joined_df = lookup_join(
        ranked_df, plan_df, ["length"], "inner", len(placements), measure_on=chunks
    )
    return joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        *chunks.drop("lot").columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int, context_length: int = 4096
) -> DataFrame:
    """Return one row per packed chunk: `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `sequence_id`, `offset`.

    `tokenizer_path` points to a `tokenizers` JSON file, which is only needed on the driver. `ids` holds
    2-byte little-endian integers, or 4-byte ones if the vocabulary requires them. Every token belongs to
    exactly one chunk, and only documents longer than `context_length` are split. Sequence ids, and the
    offsets within each sequence, are contiguous from 0.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and rows with
    null ids. Empty input produces no chunks, and other columns are ignored regardless of name.
    """
    if context_length < 1:
        raise ValueError("The window must hold at least one token.")
    return pack_chunks(
        save(
            tokenize_and_chunk(documents, tokenizer_path, eos_id, context_length)
        ).rows,
        context_length,
    )


def _decode_token_ids(ids: pa.Array, lengths: pa.Array) -> Iterator[np.ndarray]:
    for packed, length in zip(ids, lengths.to_pylist()):
        data = packed.as_buffer()
        yield np.frombuffer(data, f"<u{data.size // length}").astype("<u4")


def ids_checksum(ids: Column, length: Column) -> Column:
    """Compute the CRC-32 of a chunk's token ids as little-endian 32-bit integers, regardless of storage width."""

    @arrow_udf("long")
    def ids_crc32(packed: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, _decode_token_ids(packed, lengths)), pa.int64())

    return ids_crc32(ids, length)


def assemble_sequences(
    chunks: DataFrame, context_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: `input_ids` padded to `context_length`, and its chunks' `doc_ids` and `lengths`."""

    @arrow_udf("array<int>")
    def pad_token_ids(packed: pa.Array, lengths: pa.Array) -> pa.Array:
        matrix = np.full((len(packed), context_length), pad_id, np.int32)
        for row, ids in zip(matrix, _decode_token_ids(packed, lengths)):
            row[: len(ids)] = ids
        return pa.ListArray.from_arrays(
            np.arange(len(packed) + 1) * context_length, matrix.ravel()
        )

    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("used")
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        pad_token_ids(concatenated_ids, "used").alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
