"""Texts as NumPy arrays, for use inside tasks.

Work is done on chunks of whole texts, so a task needs memory in proportion to one chunk or to its
longest text. A null text is an empty one, and bytes that are not UTF-8 separate words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

_CHUNK_BYTES = 1 << 20
_MAX_TEXTS_PER_CHUNK = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_HASH_BASE, -1, 1 << 64)


def iter_byte_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in UTF-8, about a megabyte at a time, with the index of the first."""
    first, chunk, size = 0, [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append(value.as_py() or b"")
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES or len(chunk) == _MAX_TEXTS_PER_CHUNK:
            yield first, chunk
            first, chunk, size = first + len(chunk), [], 0
    if chunk:
        yield first, chunk


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The same chunks, decoded."""
    for first, chunk in iter_byte_chunks(texts):
        yield first, [text.decode(errors="replace") for text in chunk]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Alphabet:
    """Maps characters to 16-bit symbols: lower case within some Unicode categories, else a space."""

    def __init__(self, categories: str):
        self._categories = categories
        self._table = np.array([self._symbol(code) for code in range(1 << 16)], "<u2")

    def _symbol(self, code: int) -> int:
        if unicodedata.category(chr(code))[0] not in self._categories:
            return SPACE
        code = ord(chr(code).lower()[0])
        # No text contains surrogates, so the rare letters beyond 16 bits share their 2,048 codes.
        return code if code < 1 << 16 else 0xD800 + code % 2048

    def symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = self._table.take(codes, mode="clip")
        wide = np.flatnonzero(codes >= 1 << 16)
        distinct, which = np.unique(codes[wide], return_inverse=True)
        symbols[wide] = np.array(
            [self._symbol(code) for code in distinct.tolist()], "<u2"
        )[which]
        return symbols


LETTERS = Alphabet("LM")
LETTERS_AND_DIGITS = Alphabet("LMN")


class TokenizedTexts:
    """The words of several texts: runs of letters and digits, with case ignored.

    The words of text `i` are those from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: Sequence[str]):
        symbols = LETTERS_AND_DIGITS.symbols(f" {' '.join(texts)} ")
        inside = symbols != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self._before, self._last = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(
            self._before, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        # A running polynomial, from which the hash of any stretch follows by one subtraction.
        self._running = _modular_powers(_HASH_BASE, len(symbols))
        self._running *= symbols
        np.cumsum(self._running, out=self._running)
        self._rebase = _modular_powers(_INVERSE_BASE, len(symbols))[self._before]

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @property
    def sizes(self) -> np.ndarray:
        return self._last - self._before

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return splitmix64(
            (self._running[self._last] - self._running[self._before]) * self._rebase
        )

    def stem_hashes(self, chosen: np.ndarray, letters: int) -> np.ndarray:
        """The hash of the first `letters` of each chosen word, which must have that many."""
        before = self._before[chosen]
        return splitmix64(
            (self._running[before + letters] - self._running[before])
            * self._rebase[chosen]
        )


def _modular_powers(base: int, count: int) -> np.ndarray:
    """The first powers of `base` modulo 2^64."""
    side = 1024
    low = np.cumprod(np.full(side, base, np.uint64))
    high = np.cumprod(np.r_[np.uint64(1), np.full(count // side, low[-1])])
    return np.outer(high, low).ravel()[:count]
