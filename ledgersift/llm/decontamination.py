"""Detect benchmark contamination in training documents, allowing for word substitutions.

An overlap is a window of 16 aligned words with at most 3 mismatches. Positions past the end of either
text count as mismatches, so any 13 consecutive matching words are also an overlap. Case and punctuation are
ignored. A spaced seed hashes only the words selected by its mask, and the masks are chosen so that at least
one avoids every mismatch wherever they occur. The join on seeds therefore has no false negatives.
Scripts without spaces are aligned character by character, and an item too short for any mask is used whole
as its seed. `short_matches` then decides which of the resulting matches are long enough to count.

A seed shared by many items, such as one from a common instruction, is a frequent seed. The words around
such a hit that many items also share form a passage. The items overlapping a passage are computed and stored
once, however many documents contain it. A rare word is joined only to the few items that contain it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, struct, xxhash64

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.documents import DOCUMENT_KEY, select_keyed_texts, anti_join_keys
from ledgersift.llm.short_matches import ShortMatchPolicy, spaced, compute_item_weights
from ledgersift.llm.texts import TokenizedTexts, splitmix64, iter_text_chunks
from ledgersift.scaling.joins import lookup_join, tiled_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

_FILTER_BITS_PER_SEED = 256
_MOST_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (36, 8)
_CROWDED_PLACES = 16
_MATCH_COLUMNS = ("item_id", "item_position", "item_words", "matched")
_OVERLAP_AGGREGATES = {
    "n_overlaps": "sum(n_overlaps)",
    "longest_overlap": "max(longest_overlap)",
    "n_short_matches": "sum(n_short_matches)",
}


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps. In a mask, `#` marks a hashed word."""

    window: int = 16
    substitutions: int = 3
    masks: Sequence[str] = ("###-###", "##--#----###")
    shortest_item: int = 8
    short_matches: ShortMatchPolicy = ShortMatchPolicy()

    def __post_init__(self):
        if not 1 <= self.window <= 32:
            raise ValueError("The window must have 1 to 32 words.")
        if not self._is_lossless(self.window, self.substitutions):
            raise ValueError(
                "These masks would miss overlaps with that many substitutions."
            )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def shortest_mask(self) -> int:
        return min(mask[-1] for mask in self.offsets) + 1

    def _is_lossless(self, length: int, substitutions: int) -> bool:
        shifted_masks = [
            {p + shift for p in mask}
            for mask in self.offsets
            for shift in range(length - mask[-1])
        ]
        return all(
            any(seed.isdisjoint(mismatches) for seed in shifted_masks)
            for mismatches in combinations(range(length), substitutions)
        )

    def needed(self, item_words: int) -> int | None:
        """Return the number of words in a window that must match an item, or None if the item has no words.

        An item shorter than the window is matched in full, with as many substitutions as the masks allow.
        An item shorter than `shortest_item` must match exactly.
        """
        length = min(item_words, self.window)
        allowed = [
            k
            for k in range(min(self.substitutions, length) + 1)
            if self._is_lossless(length, k)
        ]
        return (
            length - max(allowed)
            if allowed and item_words >= self.shortest_item
            else length or None
        )


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A size-capped Bloom filter. A larger benchmark only lets more false positives through to the join."""

    bits: np.ndarray

    @classmethod
    def of(cls, seeds: MaterializedFrame) -> _SeedBloomFilter:
        n_bits = min(
            _FILTER_BITS_PER_SEED << seeds.count.bit_length(), _MOST_FILTER_BITS
        )
        probes = ", ".join(
            f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}"
            for shift in _PROBE_SHIFTS
        )
        bit_indices = seeds.rows.selectExpr(f"explode(array({probes})) AS place")
        blocks = bit_indices.groupBy(expr("place DIV 64")).agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        )
        block_table = blocks.toArrow()
        bits = np.zeros(n_bits // 64, "<i8")
        bits[block_table[0].to_numpy()] = block_table[1].to_numpy()
        return cls(bits.view(np.uint8))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the set."""
        first_shift, second_shift = _PROBE_SHIFTS
        candidates = np.flatnonzero(self._is_set(seeds >> first_shift))
        return candidates[self._is_set(seeds[candidates] >> second_shift)]

    def _is_set(self, probes: np.ndarray) -> np.ndarray:
        bit_indices = probes.view(np.int64) & 8 * len(self.bits) - 1
        return (
            self.bits[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


def _hash_seeds(hashes: np.ndarray, mask: Sequence[int]) -> np.ndarray:
    seeds = np.zeros(max(len(hashes) - mask[-1], 0), np.uint64)
    for offset, multiplier in zip(mask, splitmix64(np.array(mask, np.uint64) + 1) | 1):
        seeds += hashes[offset : offset + len(seeds)] * multiplier
    return seeds


def _explode_seeds(
    texts: DataFrame,
    spec: SpacedSeeds,
    short_lengths: Sequence[int],
    bloom: _SeedBloomFilter | None,
    filler: int,
) -> DataFrame:
    """Explode `text` into one row per `seed`, with its `position`, word count (`words`) and context hashes (`around`).

    `filler` pads the context past either end of the text. An n-gram whose length is in `short_lengths`
    is also a seed if it passes the `bloom` filter or, when there is no filter, if it is the entire text.
    """
    masks = [(mask, False) for mask in spec.offsets] + [
        (list(range(n)), bloom is None) for n in short_lengths
    ]
    offsets = np.arange(1 - spec.window, spec.window)

    def explode_chunk(
        keys: pa.RecordBatch, tokens: TokenizedTexts
    ) -> Iterator[pa.RecordBatch]:
        hashes = tokens.hashes()
        for mask, whole_text_only in masks:
            seeds = _hash_seeds(hashes, mask)
            if whole_text_only:
                starts = tokens.bounds[:-1][np.diff(tokens.bounds) == len(mask)]
            else:
                starts = (
                    np.arange(len(seeds)) if bloom is None else bloom.passing(seeds)
                )
            text_idx = np.searchsorted(tokens.bounds, starts, "right") - 1
            begin = tokens.bounds[text_idx]
            end = tokens.bounds[text_idx + 1]
            context_idx = starts[:, None] + offsets
            in_bounds = (context_idx >= begin[:, None]) & (context_idx < end[:, None])
            context = np.where(
                in_bounds, hashes.view(np.int64).take(context_idx, mode="clip"), filler
            )
            columns = {
                name: keys[name].take(text_idx) for name in keys.schema.names
            } | {
                "seed": seeds[starts].view(np.int64),
                "position": starts - begin,
                "words": end - begin,
                "around": pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1) * len(offsets), context.ravel()
                ),
            }
            yield pa.record_batch(columns).filter(starts + mask[-1] < end)

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in iter_text_chunks(batch["text"]):
                yield from explode_chunk(
                    batch.drop_columns("text").slice(start),
                    TokenizedTexts(list(map(spaced, chunk))),
                )

    seed_schema = "seed long, position long, words long, around array<long>"
    return texts.mapInArrow(
        explode_partition, f"{texts.drop('text').schema.toDDL()}, {seed_schema}"
    )


def _build_benchmark_seeds(
    benchmark: DataFrame, spec: SpacedSeeds
) -> MaterializedFrame:
    texts = benchmark.selectExpr("item_id", "string(text) AS text")
    unique_texts = aggregate(texts, ["text"], {"item_id": "min(item_id)"})
    seeds = _explode_seeds(
        unique_texts, spec, range(1, spec.shortest_mask), None, filler=1
    )
    max_length = max(spec.window, spec.shortest_item)
    thresholds = ", ".join(
        str(spec.needed(n_words) or "NULL") for n_words in range(max_length + 1)
    )
    item_seeds = seeds.selectExpr(
        "seed",
        "item_id",
        "position AS item_position",
        "words AS item_words",
        "around AS item_around",
        f"array({thresholds})[int(least(words, {max_length}))] AS needed",
    )
    return save(item_seeds)


def _compared(hits: DataFrame, window: int) -> DataFrame:
    """Add `matched`, a bitmask of the context words that are part of an overlap."""
    equal_bits = " + ".join(
        f"if(around[{i}] = item_around[{i}], {1 << i}L, 0L)"
        for i in range(2 * window - 1)
    )
    windows = (f"agreeing & {(1 << window) - 1 << shift}L" for shift in range(window))
    matched_bits = " | ".join(
        f"if(bit_count({bits}) >= needed, {bits}, 0L)" for bits in windows
    )
    # The stack() generator stops the optimizer from inlining these sums into every expression that uses them.
    with_equal_bits = hits.selectExpr("*", f"stack(1, {equal_bits}) AS agreeing")
    return with_equal_bits.selectExpr("*", f"stack(1, {matched_bits}) AS matched")


def _extend_hits_to_spans(
    compared_hits: DataFrame, window: int, key_cols: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return the start and end word offsets of the overlap around each hit that has one."""
    return compared_hits.filter("matched <> 0").selectExpr(
        *key_cols,
        "item_id",
        "item_words",
        "position - item_position AS shift",
        f"position - {window - 1} + bit_count((matched & -matched) - 1) AS first_word",
        f"position - {window - 1} + length(bin(matched)) AS end_word",
    )


def _merge_spans_by_alignment(
    spans: DataFrame, key_cols: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Merge spans into one per document (or passage), item and alignment shift."""
    bounds_aggs = {"first_word": "min(first_word)", "end_word": "max(end_word)"}
    return aggregate(spans, [*key_cols, "item_id", "item_words", "shift"], bounds_aggs)


def _explode_anchors(places: DataFrame, around: str) -> DataFrame:
    """Return one row per context word of each seed, with an `anchor` hash of the seed, offset and word."""
    words = places.selectExpr("*", f"posexplode({around}) AS (offset, word)")
    return words.withColumn("anchor", xxhash64("seed", "offset", "word")).drop("word")


def _select_rarest_anchors(
    contexts: DataFrame, frequencies: MaterializedFrame, window: int
) -> DataFrame:
    """Select the k + 1 least frequent anchors in each window of each context, where k mismatches are allowed."""
    anchors = _explode_anchors(contexts, "around").drop("seed", "around")
    with_frequency = lookup_join(
        anchors, frequencies.rows, ["anchor"], "left", frequencies.count
    )
    ranking_agg = {"ranked": "sort_array(collect_list(struct(places, offset, anchor)))"}
    in_window = f"filter(ranked, word -> word.offset >= start AND word.offset < start + {window})"
    rarest = f"transform(sequence(0, {window - 1}), start -> slice({in_window}, 1, {window + 1} - least_needed))"
    ranked = aggregate(with_frequency, ["context", "least_needed"], ranking_agg)
    selected = ranked.selectExpr(
        "context", f"inline(array_distinct(flatten({rarest})))"
    ).filter("places > 0")
    return selected.join(contexts, "context").select("context", "around", "anchor")


def _match_frequent_seeds(
    hits: DataFrame, places: DataFrame, window: int
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Return the hits on frequent seeds and the item occurrences (`places`) that each of their contexts overlaps.

    Each hit has two contexts. `own` contains all surrounding words and is compared with occurrences that share
    a rare anchor. `common` contains only the frequent words, the only ones any other occurrence can match.
    """
    hits = hits.withColumn("own", xxhash64("seed", "around"))
    postings = save(_explode_anchors(places, "item_around").drop("seed", "offset"))
    frequencies = save(aggregate(postings.rows, ["anchor"], {"places": "count(*)"}))
    group_cols = ["own", "seed", "around", "least_needed"]
    anchors = _explode_anchors(hits.select(*group_cols).distinct(), "around")
    frequent_words = f"collect_list(struct(offset, if(places > {_CROWDED_PLACES}, around[offset], 0) AS word))"
    aggs = {
        "shared": f"sort_array({frequent_words}).word",
        "rare": f"collect_list(if(places <= {_CROWDED_PLACES}, anchor, NULL))",
    }
    grouped = aggregate(
        lookup_join(anchors, frequencies.rows, ["anchor"], "left", frequencies.count),
        group_cols,
        aggs,
    )
    contexts = save(grouped.withColumn("common", xxhash64("shared", "seed")))
    common = contexts.rows.selectExpr(
        "common AS context", "seed", "shared AS around", "least_needed"
    ).distinct()
    rare = contexts.rows.selectExpr(
        "own AS context", "around", "explode(rare) AS anchor"
    )
    probes = advance(
        frequencies,
        _select_rarest_anchors(common, frequencies, window).unionByName(rare),
    )
    pairs = tiled_join(probes.rows, postings.rows, ["anchor"]).drop("anchor").distinct()
    matches = advance(
        probes,
        _compared(pairs, window)
        .filter("matched <> 0")
        .select("context", *_MATCH_COLUMNS),
    )
    hit_contexts = lookup_join(
        hits, contexts.rows.select("own", "common"), ["own"], "inner", contexts.count
    )
    postings.discard()
    return (
        advance(
            contexts, hit_contexts.select(*DOCUMENT_KEY, "position", "own", "common")
        ),
        matches,
    )


def _build_passages(
    hits: MaterializedFrame, found: MaterializedFrame, window: int
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Return each document's `passage` (its matched common contexts, relative to `origin`) and passage alignments."""
    common = hits.rows.selectExpr(*DOCUMENT_KEY, "position", "common AS context")
    overlapping = lookup_join(
        common,
        found.rows.select("context").distinct(),
        ["context"],
        "left_semi",
        found.count,
    )
    aggs = {
        "origin": "min(position)",
        "hits": "sort_array(collect_set(struct(position, context)))",
    }
    relative_hits = "transform(hits, hit -> struct(hit.position - origin AS position, hit.context AS context)) AS hits"
    document_hits = aggregate(overlapping, DOCUMENT_KEY, aggs).selectExpr(
        *DOCUMENT_KEY, "origin", relative_hits
    )
    passages = save(document_hits.withColumn("passage", xxhash64("hits")))
    passage_hits = passages.rows.select("passage", inline("hits")).distinct()
    spans = _extend_hits_to_spans(
        tiled_join(passage_hits, found.rows, ["context"]), window, ["passage"]
    )
    return passages, save(_merge_spans_by_alignment(spans, ["passage"]))


def _placed(passage_spans: DataFrame) -> DataFrame:
    """Convert spans relative to a passage's `origin` into document offsets."""
    offset_exprs = (
        f"{name} + origin AS {name}" for name in ("shift", "first_word", "end_word")
    )
    return passage_spans.selectExpr(
        *DOCUMENT_KEY, "item_id", "item_words", *offset_exprs
    )


def _merge_passage_alignments(
    spans: DataFrame, passages: MaterializedFrame, members: MaterializedFrame
) -> DataFrame:
    """Flag alignments that also belong to their document's passage, and extend them to cover its span."""
    text_passages = passages.rows.select("text_hash", "passage", "origin").distinct()
    join_key = "struct(passage, item_id, item_words, {} AS shift) AS alignment"
    with_passage = lookup_join(
        spans, text_passages, ["text_hash"], "left", passages.count
    )
    keyed = with_passage.selectExpr("*", join_key.format("shift - origin"))
    bounds = members.rows.selectExpr(
        join_key.format("shift"), "first_word AS shared_first", "end_word AS shared_end"
    )
    return lookup_join(keyed, bounds, ["alignment"], "left", members.count).selectExpr(
        *DOCUMENT_KEY,
        "item_id",
        "item_words",
        "shift",
        "least(first_word, shared_first + origin) AS first_word",
        "greatest(end_word, shared_end + origin) AS end_word",
        "shared_end IS NOT NULL AS is_member",
    )


def _format_alignments(alignments: DataFrame) -> DataFrame:
    return alignments.selectExpr("*", "first_word - shift AS item_first_word").drop(
        "shift", "is_member", "is_short"
    )


@dataclass
class Overlaps:
    """All overlaps, stored without materializing every document-item pair that shares a common passage.

    `passages` maps those documents to their `passage` and its `origin`. `members` holds every passage-item
    alignment, relative to that origin. Both are None if the benchmark has no frequent seeds.
    `unmatchable_items` is the number of items that contain no words and so can never match.
    """

    listed: MaterializedFrame
    passages: MaterializedFrame | None = None
    members: MaterializedFrame | None = None
    unmatchable_items: int = 0

    @property
    def rows(self) -> DataFrame:
        """Like `pairs`, but a common passage may be represented by only its smallest item ID."""
        return _format_alignments(self.listed.rows)

    @property
    def count(self) -> int:
        return self.listed.count

    def pairs(self) -> DataFrame:
        """Return one row per overlapping document, item and alignment."""
        if not self.passages:
            return self.rows
        shared = _placed(
            tiled_join(self.passages.rows.drop("hits"), self.members.rows, ["passage"])
        )
        return _format_alignments(
            _merge_spans_by_alignment(
                self.listed.rows.drop("is_member", "is_short").unionByName(shared)
            )
        )

    def totals(self) -> DataFrame:
        """Return `n_overlaps`, `longest_overlap` (in words) and `n_short_matches` for each document in `pairs`."""

        def metric_exprs(weight: str) -> list[str]:
            return [
                f"IF(is_short, 0L, {weight}) AS n_overlaps",
                "IF(is_short, 0L, end_word - first_word) AS longest_overlap",
                f"IF(is_short, {weight}, 0L) AS n_short_matches",
            ]

        metrics = self.listed.rows.selectExpr(
            *DOCUMENT_KEY, *metric_exprs("bigint(NOT is_member)")
        )
        if self.passages:
            passage_totals = aggregate(
                self.members.rows.selectExpr("passage", *metric_exprs("1L")),
                ["passage"],
                _OVERLAP_AGGREGATES,
            )
            shared = lookup_join(
                self.passages.rows,
                passage_totals,
                ["passage"],
                "inner",
                self.passages.count,
            )
            metrics = metrics.unionByName(shared.select(*metrics.columns))
        return aggregate(metrics, DOCUMENT_KEY, _OVERLAP_AGGREGATES)

    def discard(self) -> None:
        for frame in filter(None, (self.listed, self.passages, self.members)):
            frame.discard()


def _merge_frequent_seed_matches(
    direct_spans: DataFrame,
    hits: MaterializedFrame,
    found: MaterializedFrame,
    window: int,
) -> Overlaps:
    """Merge the matches on frequent seeds with the `direct_spans` from all other seeds."""
    passages, members = _build_passages(hits, found, window)
    own_hits = lookup_join(
        hits.rows.withColumnRenamed("own", "context"),
        found.rows,
        ["context"],
        "inner",
        found.count,
    )
    min_item_agg = {
        "item": "min(struct(item_id, item_words, shift, first_word, end_word))"
    }
    first_items = aggregate(members.rows, ["passage"], min_item_agg).select(
        "passage", "item.*"
    )
    examples = _placed(
        lookup_join(passages.rows, first_items, ["passage"], "inner", passages.count)
    )
    spans = advance(
        hits,
        _merge_spans_by_alignment(
            direct_spans.unionByName(
                _extend_hits_to_spans(own_hits, window)
            ).unionByName(examples)
        ),
    )
    found.discard()
    return Overlaps(
        advance(spans, _merge_passage_alignments(spans.rows, passages, members)),
        passages,
        members,
    )


def _mark_short_matches(
    overlaps: Overlaps, documents: DataFrame, benchmark: DataFrame, spec: SpacedSeeds
) -> None:
    weights = compute_item_weights(benchmark)
    if (
        weights.count
        or overlaps.listed.has(f"item_words < {spec.short_matches.telling_words}")
        or overlaps.members
    ):
        thresholds = {"full": spec.needed(spec.window), "slack": spec.substitutions}
        mark_short = partial(spec.short_matches.marked, weights=weights, **thresholds)
        overlaps.listed = advance(
            overlaps.listed,
            mark_short(overlaps.listed.rows, documents=documents.count()),
        )
        if overlaps.members:
            overlaps.members = advance(
                overlaps.members, mark_short(overlaps.members.rows, documents=None)
            )
    else:
        overlaps.listed.rows = overlaps.listed.rows.withColumn("is_short", lit(False))
    weights.discard()


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, spec: SpacedSeeds = SpacedSeeds()
) -> Overlaps:
    """Find every alignment at which a document overlaps a benchmark item.

    An overlap covers the zero-based word range [`first_word`, `end_word`) of the document and starts at
    `item_first_word` in an item of `item_words` words. Items with identical text are deduplicated to their
    smallest `item_id`, and duplicate documents are also reported once. Null and empty texts never match, extra
    columns are ignored regardless of name, and the result is empty if either input is empty.

    Documents are scanned once and never shuffled. Each task emits only the seeds that pass a Bloom filter
    of the benchmark's seeds, along with their context words.
    """
    item_seeds = _build_benchmark_seeds(benchmark, spec)
    short_items = (
        item_seeds.rows.select("item_words")
        .filter(f"item_words < {spec.shortest_mask}")
        .distinct()
    )
    short_lengths = [row.item_words for row in short_items.collect()]
    candidates = save(
        _explode_seeds(
            select_keyed_texts(documents),
            spec,
            short_lengths,
            _SeedBloomFilter.of(item_seeds),
            filler=0,
        )
    )
    seed_aggs = {"places": "count(*)", "least_needed": "min(needed)"}
    frequent_seeds = save(
        aggregate(item_seeds.rows, ["seed"], seed_aggs).filter(
            f"places > {_CROWDED_PLACES}"
        )
    )

    def join_frequent_seeds(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df,
            frequent_seeds.rows.select("seed", "least_needed"),
            ["seed"],
            how,
            frequent_seeds.count,
        )

    rare_seeds = join_frequent_seeds(item_seeds.rows, "left_anti")
    hits = lookup_join(
        candidates.rows, rare_seeds, ["seed"], "inner", item_seeds.count * spec.window
    )
    direct_spans = _extend_hits_to_spans(_compared(hits, spec.window), spec.window)
    if frequent_seeds.count:
        frequent_dfs = join_frequent_seeds(
            candidates.rows, "inner"
        ), join_frequent_seeds(item_seeds.rows, "left_semi")
        overlaps = _merge_frequent_seed_matches(
            direct_spans,
            *_match_frequent_seeds(*frequent_dfs, spec.window),
            spec.window,
        )
    else:
        overlaps = Overlaps(
            save(
                _merge_spans_by_alignment(direct_spans).withColumn(
                    "is_member", lit(False)
                )
            )
        )
    for frame in (item_seeds, candidates, frequent_seeds):
        frame.discard()
    _mark_short_matches(overlaps, documents, benchmark, spec)
    has_word = col("text").cast("string").rlike(r"[\p{L}\p{M}\p{N}]")
    overlaps.unmatchable_items = benchmark.filter(~has_word.eqNullSafe(True)).count()
    if overlaps.unmatchable_items:
        logging.getLogger(__name__).warning(
            "%d benchmark items have no word to match.", overlaps.unmatchable_items
        )
    return overlaps


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, spec: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document with `doc_id`, a `contaminated` flag and the metrics from `Overlaps.totals`.

    Short matches alone are not contamination. Edge cases and empty inputs are handled as in `find_benchmark_overlaps`.
    """
    overlaps = find_benchmark_overlaps(documents, benchmark, spec)
    key = struct(*DOCUMENT_KEY).alias("key")
    totals = overlaps.totals().select(key, *_OVERLAP_AGGREGATES)
    return lookup_join(
        select_keyed_texts(documents).select(key),
        totals,
        ["key"],
        "left",
        overlaps.count,
    ).selectExpr(
        "key.doc_id AS doc_id",
        "coalesce(longest_overlap, 0) > 0 AS contaminated",
        *(f"coalesce({name}, 0) AS {name}" for name in _OVERLAP_AGGREGATES),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, spec: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the uncontaminated documents with all their columns. An empty benchmark drops nothing."""
    overlaps = find_benchmark_overlaps(documents, benchmark, spec)
    contaminated_keys = save(
        overlaps.totals().filter("longest_overlap > 0").select(*DOCUMENT_KEY)
    )
    overlaps.discard()
    return anti_join_keys(documents, contaminated_keys.rows, contaminated_keys.count)
