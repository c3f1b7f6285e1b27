"""Detect and collapse periodic runs: spans of text in which the same word sequence repeats consecutively."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from ledgersift.llm.synchronizing import MIN_REPEATS, find_runs
from ledgersift.llm.texts import iter_byte_chunks

_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_CUTS_SCHEMA = "spans array<struct<start: long, stop: long>>, text string"


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and their offsets: each text's first word index, then the total word count."""
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), np.searchsorted(
        text_indices, np.arange(len(texts) + 1)
    )


def _find_runs(
    words: pa.Array, offsets: np.ndarray, min_words: int, min_repeats: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's runs and a mask of the words that fall inside a run after its first period.

    The texts are searched as one sequence, each terminated by a unique sentinel that no run can cross.
    """
    sentinels = len(words) + np.arange(len(offsets) - 1)
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy(), offsets[1:], sentinels
    )
    runs = find_runs(symbols, longest=np.diff(offsets).max())
    symbol_starts, lengths, periods = runs[
        runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])
    ].T.copy()
    text_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), symbol_starts, "right") - 1
    )
    starts = symbol_starts - text_indices

    size = len(words) + 1
    coverage_deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
        starts + lengths, minlength=size
    )
    structs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], lengths, periods],
        ["start", "length", "period"],
    )
    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(offsets))), structs
    )
    return runs_per_text, np.cumsum(coverage_deltas[:-1]) > 0


def _analyze_runs_batch(
    texts: list[bytes], min_words: int, min_repeats: int
) -> pa.StructArray:
    words, offsets = _split_words(texts)
    runs, is_repeat = _find_runs(words, offsets, min_words, min_repeats)
    keep_idx = np.flatnonzero(~is_repeat)
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(keep_idx, offsets), words.take(keep_idx)
        ),
        " ",
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), runs, collapsed], ["n_words", "runs", "collapsed"]
    )


def _cut_repeats_from_text(
    text: bytes, is_repeat: np.ndarray
) -> tuple[np.ndarray, bytes]:
    """Return the removed spans' boundaries in code points, and the remaining text. The first word is never a repeat."""
    if not is_repeat.any():
        return np.empty(0, np.int64), text
    byte_values = np.frombuffer(text + b" ", np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    word_stops = np.flatnonzero(~is_space[:-1] & is_space[1:]) + 1
    bounds = word_stops[is_repeat != np.r_[is_repeat[1:], False]]
    keep_spans = np.r_[0, bounds, len(text)].reshape(-1, 2).tolist()
    continuation_idx = np.flatnonzero(byte_values >> 6 == 0b10)
    return bounds - np.searchsorted(continuation_idx, bounds), b"".join(
        text[start:stop] for start, stop in keep_spans
    )


def _cut_repeats_batch(
    texts: list[bytes], min_words: int, min_repeats: int
) -> pa.StructArray:
    words, offsets = _split_words(texts)
    _, is_repeat = _find_runs(words, offsets, min_words, min_repeats)
    bounds, cleaned = zip(
        *map(_cut_repeats_from_text, texts, np.split(is_repeat, offsets[1:-1]))
    )
    pairs = pa.StructArray.from_arrays(
        list(np.concatenate(bounds).reshape(-1, 2).T.copy()), ["start", "stop"]
    )
    spans = pa.ListArray.from_arrays(np.cumsum([0, *map(len, bounds)]) // 2, pairs)
    return pa.StructArray.from_arrays(
        [spans, pa.array(cleaned, pa.binary()).view(pa.string())], ["spans", "text"]
    )


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"Runs of fewer than {MIN_REPEATS} periods cannot be found.")


def periodic_runs(
    text: Column, min_words: int = 6, min_repeats: int = MIN_REPEATS
) -> Column:
    """Return a struct with each full text's `n_words`, its periodic `runs`, and the `collapsed` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`, a `length`
    and a minimal `period`: words one period apart are equal, the run cannot be extended in either direction,
    and it spans at least `min_words` words and `min_repeats` periods. Runs may overlap or nest, and are sorted
    by start and then period. Collapsing drops every word that falls inside a run after its first period, and
    joins the remaining words with single spaces.

    A null or blank text has no words or runs and collapses to an empty string. A text of n words takes
    O(n log n) time and O(n) memory, regardless of its periods. Rows are processed independently: there is no
    shuffle, duplicate rows give equal results, other columns are ignored, and empty input gives empty output.
    """
    _validate_min_repeats(min_repeats)

    @arrow_udf(_RUNS_SCHEMA)
    def find_periodic_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _analyze_runs_batch(chunk, min_words, min_repeats)
                for _, chunk in iter_byte_chunks(texts)
            ]
        )

    return find_periodic_runs(text.cast("string"))


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse the runs in `text`, keeping all rows and columns. Texts without runs, including nulls, are unchanged."""
    result = periodic_runs(documents["text"], min_words, min_repeats)
    return documents.withColumn(
        "text",
        when(F.size(result["runs"]) > 0, result["collapsed"]).otherwise(col("text")),
    )


def repeat_cuts(
    text: Column, min_words: int = 6, min_repeats: int = MIN_REPEATS
) -> Column:
    """Return a struct with the `spans` of the words that collapsing drops, and the `text` with those spans removed.

    Each word is removed along with its leading whitespace. All other characters are kept, which preserves lines,
    paragraphs and indentation. Spans are sorted, never adjacent, and use zero-based code point offsets with an
    exclusive `stop`. A null text gives no spans and an empty string. See `periodic_runs` for complexity and
    other edge cases.
    """
    _validate_min_repeats(min_repeats)

    @arrow_udf(_CUTS_SCHEMA)
    def cut_repeats(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut_repeats_batch(chunk, min_words, min_repeats)
                for _, chunk in iter_byte_chunks(texts)
            ]
        )

    return cut_repeats(text.cast("string"))


def cut_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Remove repeats from `text`, preserving its formatting and all rows and columns. Null texts stay null."""
    result = repeat_cuts(documents["text"], min_words, min_repeats)
    return documents.withColumn("text", when(col("text").isNotNull(), result["text"]))
