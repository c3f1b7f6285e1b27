"""Language-independent composition and repetition statistics, computed over full texts."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence

import numpy as np

from ledgersift.llm.texts import TokenizedTexts, splitmix64

# Unicode category prefixes for each character class. The last class is the catch-all.
_CHAR_CLASSES = {
    "upper": ("Lu", "Lt"),
    "lower": ("L", "M"),
    "digit": "N",
    "punctuation": "P",
    "symbol": "S",
    "space": "",
}
_SENTENCE_TERMINATORS = ".!?…。！？"
_SHORT_WORD_LENGTH = 3
_NGRAM_SIZES = (1, 2, 3, 5)
_TEXT_INDEX_SHIFT = 47

STATISTIC_NAMES = (
    "characters",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "sentence_end_share",
    "words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    *(
        f"{metric}_{n}gram_share"
        for n in _NGRAM_SIZES
        for metric in ("repeated", "commonest")
    ),
    "lines",
    "mean_line_length",
    "finished_line_share",
    "repeated_line_share",
    "repeated_line_character_share",
)


def _classify_char(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    return next(
        index
        for index, prefixes in enumerate(_CHAR_CLASSES.values())
        if category.startswith(prefixes)
    )


def _max_per_text(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    maxima = np.zeros(num_texts, values.dtype)
    np.maximum.at(maxima, text_indices, values)
    return maxima


def _character_stats(texts: Sequence[str]) -> list[np.ndarray]:
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    distinct_codes = np.flatnonzero(np.bincount(code_points)).tolist()
    # A character's histogram bin is twice its class index, plus one if it is a sentence terminator.
    bin_by_code = np.zeros(max(distinct_codes, default=0) + 1, np.uint8)
    num_bins = 2 * len(_CHAR_CLASSES)
    bin_by_code[distinct_codes] = [
        2 * _classify_char(code) + (chr(code) in _SENTENCE_TERMINATORS)
        for code in distinct_codes
    ]
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_bins, lengths) + bin_by_code[code_points]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * num_bins).reshape(
        len(texts), len(_CHAR_CLASSES), 2
    )
    shares = counts / np.maximum(lengths, 1)[:, None, None]
    return [lengths, *shares.sum(axis=2).T, shares[:, :, 1].sum(axis=1)]


def _word_stats(words: TokenizedTexts) -> list[np.ndarray]:
    counts = np.diff(words.bounds)
    text_indices = words.owners
    lengths = words.sizes
    mean_length, short_share = (
        np.bincount(text_indices, weights, len(counts)) / np.maximum(counts, 1)
        for weights in (lengths, lengths <= _SHORT_WORD_LENGTH)
    )
    return [
        counts,
        mean_length,
        _max_per_text(text_indices, lengths, len(counts)),
        short_share,
    ]


def _ngram_stats(words: TokenizedTexts) -> list[np.ndarray]:
    """For each n-gram size, return the shares of n-grams that repeat any earlier one and the most frequent one."""
    word_counts = np.diff(words.bounds)
    text_indices = words.owners.astype(np.uint64)
    word_hashes = words.hashes()
    ngram_hashes, stats = word_hashes, []
    for n in range(1, max(_NGRAM_SIZES) + 1):
        if n in _NGRAM_SIZES:
            ngram_text_indices = text_indices[: len(ngram_hashes)]
            keys = (
                ngram_text_indices << _TEXT_INDEX_SHIFT
                | ngram_hashes >> 64 - _TEXT_INDEX_SHIFT
            )[ngram_text_indices == text_indices[n - 1 :]]
            distinct_keys, frequencies = np.unique(keys, return_counts=True)
            key_text_indices = (distinct_keys >> _TEXT_INDEX_SHIFT).astype(np.intp)
            ngram_counts = np.maximum(word_counts - n + 1, 1)
            stats.append(
                np.bincount(key_text_indices, frequencies - 1, len(word_counts))
                / ngram_counts
            )
            stats.append(
                _max_per_text(key_text_indices, frequencies - 1, len(word_counts))
                / ngram_counts
            )
        ngram_hashes = splitmix64(3 * ngram_hashes[:-1] + word_hashes[n:])
    return stats


def _line_stats(text: str) -> tuple[float, ...]:
    line_counts = Counter(filter(None, map(str.strip, text.split("\n"))))
    num_lines = line_counts.total()
    num_chars = sum(len(line) * count for line, count in line_counts.items())
    if not num_lines:
        return 0, 0, 0, 0, 0
    num_terminated = sum(
        count
        for line, count in line_counts.items()
        if line[-1] in _SENTENCE_TERMINATORS
    )
    return (
        num_lines,
        num_chars / num_lines,
        num_terminated / num_lines,
        1 - len(line_counts) / num_lines,
        1 - sum(map(len, line_counts)) / num_chars,
    )


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Return one row per text in a chunk, in `STATISTIC_NAMES` order. Shares with a zero denominator are 0."""
    words = TokenizedTexts(texts)
    line_stats = np.array([_line_stats(text) for text in texts])
    return np.column_stack(
        [
            *_character_stats(texts),
            *_word_stats(words),
            *_ngram_stats(words),
            line_stats,
        ]
    ).astype(np.float32)
