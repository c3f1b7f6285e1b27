"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.components import find_duplicate_groups
from ledgersift.llm.documents import (
    DOCUMENT_KEY,
    semi_join_keys,
    select_keyed_texts,
    anti_join_keys,
)
from ledgersift.llm.gray_index import GrayIndex, gray_rank
from ledgersift.llm.texts import iter_byte_chunks
from ledgersift.llm.tiles import SortedTiles
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, save

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 65_536

_HASH_SEED = 42
_VOTE_BATCH_SIZE = 65_535
_BUCKET_ROWS = 256
_EXTRA_BLOCKS = 3
_PREFIX_BITS = 48


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )


def _majority_bits(hashes: np.ndarray) -> bytes:
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a long, by bitwise majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    is counted. A text shorter than a shingle is treated as one shingle, and a null or blank text returns 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded_texts = (text for _, chunk in iter_byte_chunks(texts) for text in chunk)
        packed = b"".join(
            _majority_bits(_shingle_hashes(text, shingle_words))
            for text in encoded_texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text.cast("string"))


def generate_bucket_masks(max_distance: int, num_codes: int) -> Iterator[int]:
    """Yield bit masks such that any two codes within `max_distance` are equal under at least one mask.

    The bits are split into more than `max_distance` blocks, and each mask selects as many blocks as are
    guaranteed to match. More blocks mean more masks but smaller buckets, so the block count grows with `num_codes`.
    """
    extra_blocks = 1
    while extra_blocks < _EXTRA_BLOCKS and num_codes > _BUCKET_ROWS * 2 ** (
        64 * extra_blocks / (max_distance + extra_blocks)
    ):
        extra_blocks += 1
    num_blocks = max_distance + extra_blocks
    for selected_blocks in combinations(range(num_blocks), extra_blocks):
        mask = sum(
            1 << bit for bit in range(64) if bit * num_blocks // 64 in selected_blocks
        )
        yield mask - (mask >> 63 << 64)


def _permute_bits_sql(mask: int) -> str:
    """Build SQL that moves the `mask` bits of `node` to the front. This preserves Hamming distances."""
    bits = f"{mask % 2**64:064b}"
    bit_runs = sorted(
        re.finditer("1+|0+", bits), key=lambda run: run[0][0], reverse=True
    )
    terms, offset = [], 0
    for run in bit_runs:
        shift = 64 - len(run[0])
        terms.append(
            f"shiftleft(shiftrightunsigned(shiftleft(node, {run.start()}), {shift}), {shift - offset})"
        )
        offset += len(run[0])
    return " | ".join(terms)


def build_hamming_edges(
    codes: MaterializedFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> MaterializedFrame:
    """Build edges that give the same connected components as all pairs within `max_distance`.

    The distinct codes in `node` are sorted by Gray rank once per mask, with that mask's bits rotated to the
    front. The upper index nodes then hold those bits, which can be required to match exactly within a
    rotation, while the lower nodes accumulate the distance over the remaining bits. Each tile of the sorted
    data has its own index and emits at most one edge per code. Two tiles are compared only if they share
    their leading bits and nearly match on the rest.
    """

    def find_tile_edges(table: pa.Table, starts: np.ndarray, _: np.ndarray) -> pa.Table:
        nodes = table["node"].to_numpy()
        rotations = table["rotation"].to_numpy()
        prefix_masks = (-1 << 64 - table["leading"].to_numpy()).view(np.uint64)
        index = GrayIndex(table["code"].to_numpy().view(np.uint64))
        roots = nodes[
            index.components(
                max_distance,
                starts,
                np.searchsorted(rotations, rotations, "right"),
                prefix_masks,
            )
        ]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    rotation_exprs = (
        f"struct({i}L AS rotation, {(mask % 2**64).bit_count()}L AS leading, {_permute_bits_sql(mask)} AS code)"
        for i, mask in enumerate(generate_bucket_masks(max_distance, codes.count))
    )
    ranked_df = codes.rows.selectExpr(
        "node", f"inline(array({', '.join(rotation_exprs)}))"
    )
    ranked_df = ranked_df.withColumn("rank", gray_rank(col("code")))
    # The leading bits of a Gray rank depend only on the code's leading bits, so the prefix preserves rank order.
    prefix_expr = f"shiftleft(rotation, {_PREFIX_BITS}) + shiftright(rank, int(64 - least(`leading`, {_PREFIX_BITS})))"
    tiles = SortedTiles.cut(
        ranked_df.withColumn("prefix", expr(prefix_expr)),
        "prefix",
        col("rank"),
        tile_rows,
    )
    edges = tiles.search(
        find_tile_edges,
        "node long, root long",
        summary={"ones": "bit_and(code)", "zeros": "bit_and(~code)"},
        may_match=f"bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance}",
    )
    tiles.saved.discard()
    return edges


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `text_hash`, `fingerprint`, `component_id` and `kept`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits; the search is
    exact. `component_id` is the smallest id in the connected component, and `kept` flags the document
    with that id. Fingerprints are deduplicated before the search.

    Null and blank texts have fingerprint 0 and get no special handling. Null ids sort last, ties are
    broken by `text_hash`, and duplicate rows get identical results. Other columns are ignored regardless
    of their names, and empty input returns no rows.
    """
    simhash = fingerprint(col("text"), shingle_words).alias("node")
    fingerprints_df = save(
        select_keyed_texts(documents_df).select(*DOCUMENT_KEY, simhash)
    ).rows
    sort_key = "struct(doc_id IS NULL AS is_last, doc_id, text_hash)"
    codes = save(
        aggregate(
            fingerprints_df,
            ["node"],
            {"first": f"min({sort_key})", "copies": "count(*)"},
        )
    )
    edges = build_hamming_edges(codes, max_distance, tile_rows)
    groups = find_duplicate_groups(codes.rows, edges.rows)
    codes.discard()
    edges.discard()
    return lookup_join(
        fingerprints_df,
        groups.rows.select("node", "head"),
        ["node"],
        "left",
        groups.count,
    ).selectExpr(
        *DOCUMENT_KEY,
        "node AS fingerprint",
        "coalesce(head.doc_id, doc_id) AS component_id",
        f"head IS NULL OR head = {sort_key} AS kept",
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `kept` row of each group with all its columns, deduplicated if it occurs more than once."""
    groups_df = find_near_duplicate_groups(documents_df, shingle_words, max_distance)
    duplicate_keys = save(
        groups_df.groupBy(*DOCUMENT_KEY, "kept").count().filter("NOT kept OR count > 1")
    )
    unique_df = anti_join_keys(documents_df, duplicate_keys.rows, duplicate_keys.count)
    if not duplicate_keys.has("kept"):
        return unique_df
    repeated_df = semi_join_keys(
        documents_df, duplicate_keys.rows.filter("kept"), duplicate_keys.count
    )
    return unique_df.union(repeated_df.dropDuplicates(["doc_id", "text"]))
